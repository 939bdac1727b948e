"""Directories for job outputs and for intermediate results that must survive executor loss."""

import atexit
import io
import shutil
import tempfile
import threading
import zipfile
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablegate.sources.files import delete_on_exit, generate_unique_name, write_bytes

OUTPUT_DIR_KEY = "spark.tablegate.output.dir"
_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_ARCHIVE_NAME = "tablegate-for-tasks.zip"
_checkpoint_dir_lock = threading.Lock()


class SharedDirNotConfiguredError(RuntimeError):
    """Raised when the cluster has no shared directory configured for intermediate results."""


def get_shared_dir(spark: SparkSession) -> str:
    """This application's checkpoint folder, below the one named by ``spark.checkpoint.dir``.

    Without the setting a session on a single machine gets a temporary folder, which is removed
    when Python exits. A cluster has to name one, since its machines share no disk.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (
            current_dir and _extract_uri_path(configured_dir) in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            sc.setCheckpointDir(_create_temp_dir(sc.master))
        return sc.getCheckpointDir()


def get_output_dir(spark: SparkSession, job_name: str) -> str:
    """Return the directory for a job's outputs and state, which outlive the application.

    If ``OUTPUT_DIR_KEY`` is set, every run uses the same directory under it, so the job overwrites
    its outputs and resumes from its state. Otherwise each run gets a new directory in the Spark
    warehouse.
    """
    if base_dir := spark.conf.get(OUTPUT_DIR_KEY, None):
        return f"{base_dir}/{job_name}"
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/tablegate/{generate_unique_name(job_name)}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize the DataFrame as Parquet, so that readers can prune columns and partitions."""
    path = f"{get_shared_dir(df.sparkSession)}/{generate_unique_name('staged')}"
    df.write.partitionBy(*partition_by).parquet(path)
    delete_on_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors as a zip archive in the shared directory."""
    package_dir = Path(__file__).parents[1]
    archive_path = f"{get_shared_dir(spark)}/{_ARCHIVE_NAME}"
    with _checkpoint_dir_lock:
        # If the package is not a directory, it was imported from an archive the executors have too.
        if not package_dir.is_dir() or any(
            _ARCHIVE_NAME in name for name in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        write_bytes(spark, archive_path, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path)


def _extract_uri_path(uri: str) -> str:
    return uri.rpartition(":")[2].strip("/") + "/"


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise SharedDirNotConfiguredError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tablegate-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
