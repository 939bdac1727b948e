"""Adjust partition counts when the input has too few or too many splits for the workload."""

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame

from tablegate.session import get_core_count, shuffle_width
from tablegate.sources import files

_MIN_REPARTITION_BYTES = 2**17


def repartition_if_needed(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key if the input has too few splits to use half of the cores.

    A Parquet row group is read by a single task, which also does all the work up to the first
    shuffle. Large tables already have enough splits and are returned unchanged, as are tiny inputs.
    """
    spark = rows.sparkSession
    # Keep the file list in the JVM: a large table can have a million paths, which would be
    # transferred to Python one at a time.
    uris = rows._jdf.inputFiles()
    n_cores = get_core_count(spark)
    if 2 * len(uris) >= n_cores:
        return rows
    paths = [files.uri_to_path(uri) for uri in uris]
    if not _sum_reaches(
        _MIN_REPARTITION_BYTES, (files.get_file_size(spark, p) for p in paths)
    ):
        return rows
    split_counts = (
        files.count_row_groups(spark, p) if p.endswith(".parquet") else 1 for p in paths
    )
    return (
        rows
        if _sum_reaches(n_cores / 2, split_counts)
        else rows.repartition(n_cores, *keys)
    )


def for_sketching(rows: DataFrame) -> DataFrame:
    """Coalesce partitions, since each task builds a sketch and a single task merges them all."""
    return rows.coalesce(2 * shuffle_width(rows.sparkSession))


def _sum_reaches(threshold: float, values: Iterable[int]) -> bool:
    """Return whether the running total reaches ``threshold``.

    Short-circuits because each value costs a file system call.
    """
    return any(total >= threshold for total in accumulate(values))
