"""Top-k selection per table or per group, without shuffling or collecting the remaining rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.internal import InternalFunction

from tablegate.functions.columns import ColumnOrName, as_column


def collect_smallest(column: ColumnOrName, limit: int) -> Column:
    """Return an aggregate of a group's ``limit`` smallest non-null values, in ascending order.

    Each task keeps a bounded heap and emits at most ``limit`` values, regardless of group size.
    Unlike a ranking window, this can share its scan and shuffle with other aggregates.
    """
    return _collect_top_k(column, limit, reverse=True)


def collect_largest(column: ColumnOrName, limit: int) -> Column:
    """Like ``collect_smallest``, but for the largest values, in descending order."""
    return _collect_top_k(column, limit, reverse=False)


def merge_smallest(arrays: ColumnOrName, limit: int) -> Column:
    """Return an aggregate that merges the ``collect_smallest`` results of a group's subgroups."""
    # The k smallest values are all in the k arrays with the smallest first elements.
    return F.slice(sort_array(flatten(collect_smallest(arrays, limit))), 1, limit)


def first_rows(
    df: DataFrame, order: Sequence[ColumnOrName], limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``limit`` rows by ``order`` in each group, ranked from 1 in ``place``.

    Each task keeps only its local top rows before the shuffle, for limits of up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    if by:
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        return df.withColumn("place", row_number).filter(col("place") <= limit)
    entry = struct(struct(*order).alias("order"), struct(*df.columns).alias("row"))
    top_rows_df = (
        df.orderBy(*order).limit(limit).agg(collect_list(entry).alias("entries"))
    )
    ranked_df = top_rows_df.select(posexplode(sort_array("entries")))
    return ranked_df.select("col.row.*", (col("pos") + 1).alias("place"))


def deterministic_sample(
    df: DataFrame, id_column: str, size: int, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer.

    The sample consists of the rows with the smallest ID hashes, so it is independent of storage
    order. A prefilter on the hash keeps about twice ``size`` rows, so that the final selection does
    not grow with the number of input files.
    """
    id_hash = xxhash64(id_column, lit(seed))
    n_rows = df.count()
    fraction = (2 * size + 100) / max(n_rows, 1)
    while fraction < 1:
        candidates_df = df.filter(id_hash < int(fraction * 2**64) - 2**63)
        if candidates_df.count() >= size:
            return candidates_df.orderBy(id_hash, id_column).limit(size)
        fraction *= 2
    return df if n_rows <= size else df.orderBy(id_hash, id_column).limit(size)


def _collect_top_k(column: ColumnOrName, limit: int, reverse: bool) -> Column:
    # Spark 4.1 has this aggregate internally but does not yet expose it in pyspark.sql.functions.
    return InternalFunction.collect_top_k(as_column(column), limit, reverse)
