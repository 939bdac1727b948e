"""Small-file I/O and listings on any file system Spark supports (local, HDFS, object stores)."""

import uuid
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import SparkSession


def generate_unique_name(prefix: str) -> str:
    """Return a directory name that is unique across runs and sorts chronologically."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def uri_to_path(uri: str) -> str:
    """Decode a percent-encoded URI reported by Spark into a path accepted by this module."""
    return unquote(uri)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a Parquet file, read from its footer."""
    reader = _get_jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(), _resolve_hadoop_path(spark, path)[1]
    )
    return footer.getBlocks().size()


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """The sorted names in a folder; none if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"no such file: {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically write a new file, creating parent directories as needed."""
    if exists(spark, path):
        raise FileExistsError(f"will not overwrite {path}")
    parent, separator, _ = path.rpartition("/")
    temp_path = f"{parent}{separator}_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, failing if the target already exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"will not overwrite {target}")
    fs.mkdirs(fs.makeQualified(target_path).getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def delete_on_exit(spark: SparkSession, temp_dir: str) -> None:
    """Mark a temporary directory created by this run for deletion when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
