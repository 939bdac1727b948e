"""SparkSession creation and helpers for querying parallelism and memory limits."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The plan description is regenerated after every stage, which is slow in the detailed mode.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full check suite generates more classes than the default codegen cache holds, and a
    # per-session class loader makes each of them slower to compile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. Leave ``master`` unset under ``spark-submit``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("tablegate").config(
        map={**_DEFAULT_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def shuffle_width(spark: SparkSession) -> int:
    """Return the shuffle parallelism: the larger of the shuffle partition and core counts.

    No group needs to be split into more partitions than this.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(
        int(shuffle_partitions) if shuffle_partitions.isdigit() else 0,
        get_core_count(spark),
    )


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes: 1/8 of the smallest driver or executor heap."""
    sc = spark.sparkContext
    memory_keys = ["spark.driver.memory"] + (
        [] if sc._jsc.isLocal() else ["spark.executor.memory"]
    )
    return (
        min(sc._jsc.getConf().getSizeAsMb(key, "1g") for key in memory_keys)
        * 2**20
        // 8
    )


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(0, 1, 1, 1).select()
