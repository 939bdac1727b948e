"""Skew-resistant joins for data in which one key accounts for a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
and it measures skew only in bytes. That does not cover joining an aggregate back to its source
rows, or a candidate join whose cost is the product of two moderately sized groups.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from tablegate.functions.columns import as_column, quoted
from tablegate.session import get_max_broadcast_bytes, shuffle_width
from tablegate.sources.workspace import materialize

HOT_ROWS = 10_000
MAX_HOT_KEYS = 10_000

# Hard limit on broadcast size, regardless of heap size. Row size is estimated as its JSON length,
# which overestimates the raw values, plus the overhead of a hash table entry.
MAX_BROADCAST_BYTES = 3 * 2**29
_HASHED_ROW_OVERHEAD = 64

# Buckets are split into tiles of about TILE_ROWS rows per side. Once there are enough tiles to keep
# all tasks busy, tiles grow instead to reduce row replication, by at most _MAX_TILE_GROWTH times.
TILE_ROWS = 2_000
_MAX_TILE_GROWTH = 250
_SAMPLES_PER_TILE = 20


def find_hot_keys(groups: DataFrame, size: Column, min_size: int) -> DataFrame:
    """Return the largest groups with at least ``min_size`` rows, marked for broadcast.

    Any group cut off by the MAX_HOT_KEYS limit holds less than 1/MAX_HOT_KEYS of the rows.
    """
    return broadcast(
        groups.filter(size >= min_size).orderBy(size.desc()).limit(MAX_HOT_KEYS)
    )


def skew_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    size: str,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join ``rows`` to the lookup table ``facts``, handling skewed keys. Null keys never match.

    ``facts`` must have one row per key, with that key's row count in the column named by ``size``.
    Hot keys are resolved with a broadcast join. Rows with hot or null keys are then salted to
    spread them across the shuffle join that handles the other keys. The salt is a hash of the row's
    contents, so include a unique id column for an even distribution.
    """
    keys = list(keys)
    value_columns = [name for name in facts.columns if name not in keys]
    has_key = reduce(operator.and_, (as_column(key).isNotNull() for key in keys))
    lookup = facts.filter(has_key).select(*keys, struct(*value_columns).alias("_facts"))
    hot = find_hot_keys(
        lookup.withColumnRenamed("_facts", "_hot"), col("_hot")[size], HOT_ROWS
    )

    input_columns = [as_column(name) for name in rows.columns]
    key_hash = xxhash64(*keys)
    salt = when(has_key & isnull("_hot"), key_hash).otherwise(_content_hash(rows))
    joined = (
        rows.join(hot, keys, "left")
        .withColumn("_route", salt)
        .join(lookup.withColumn("_route", key_hash), [*keys, "_route"], "left")
        .withColumn("_facts", coalesce("_hot", "_facts"))
    )
    result = joined if keep_unmatched else joined.filter(isnotnull("_facts"))
    return result.select(*input_columns, "_facts.*")


def adaptive_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    size: str,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Broadcast ``facts`` if it fits, to avoid shuffling wide rows; otherwise use ``skew_join``.

    ``facts`` is materialized first so that its size can be estimated.
    """
    facts = materialize(facts)
    return adaptive_join_with_size(
        rows, facts, keys, size, estimate_broadcast_bytes(facts), keep_unmatched
    )


def adaptive_join_with_size(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    size: str,
    n_bytes: int,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Like ``adaptive_join``, but with ``n_bytes`` as a known upper bound on the ``facts`` size."""
    if not fits_broadcast(rows.sparkSession, n_bytes):
        return skew_join(rows, facts, keys, size, keep_unmatched)
    joined = rows.join(
        broadcast(facts), list(keys), "left" if keep_unmatched else "inner"
    )
    return joined.select(
        [quoted(name) for name in dict.fromkeys(rows.columns + facts.columns)]
    )


def estimate_broadcast_bytes(rows: DataFrame) -> int:
    """Estimate the memory needed to broadcast the rows, erring on the high side."""
    row_bytes = octet_length(to_json(struct("*"))) + _HASHED_ROW_OVERHEAD
    return rows.agg(zeroifnull(F.sum(row_bytes))).first()[0]


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    return n_bytes <= min(get_max_broadcast_bytes(spark), MAX_BROADCAST_BYTES)


def look_up(rows: DataFrame, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a left ``skew_join``, computing the per-key row counts with an extra scan of ``rows``."""
    key_counts = rows.groupBy(*keys).agg(count("*").alias("_size"))
    facts_with_counts = key_counts.join(facts, list(keys), "left")
    return skew_join(rows, facts_with_counts, keys, "_size", keep_unmatched=True).drop(
        "_size"
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    condition: Column | None = None,
    how: str = "inner",
    largest: float = math.inf,
) -> DataFrame:
    """Join on a bigint bucket key, splitting skewed buckets into tiles that run in parallel.

    Each pair of rows with equal keys lands in exactly one tile, so the result matches a regular
    join, except that ``how="left_semi"`` may return duplicates. The two sides must have no column
    names in common other than the key. Sampling for skewed buckets costs an extra scan of each
    side, which is skipped if ``largest``, the maximum bucket size, fits in one tile.
    """
    tilings = _plan_tilings(key, left, right) if largest > TILE_ROWS else None
    on = [col(key) == col("_other_key")]
    if tilings is not None:
        left = _assign_tiles(left, key, tilings, "row")
        right = _assign_tiles(right, key, tilings, "column")
        on.append(col("tile") == col("_other_tile"))
    right = right.withColumnsRenamed({key: "_other_key", "tile": "_other_tile"})
    # Force a sort-merge join: the inputs are usually exploded, which Spark's size estimate ignores,
    # so they must never be broadcast.
    joined = left.hint("merge").join(
        right, on if condition is None else [*on, condition], how
    )
    return joined.drop("_other_key", "tile", "_other_tile")


def add_column_suffix(
    rows: DataFrame, suffix: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Append ``suffix`` to all column names not in ``keep``, e.g. for one side of a self-join."""
    return rows.toDF(
        *(name if name in keep else name + suffix for name in rows.columns)
    )


def _plan_tilings(key: str, left: DataFrame, right: DataFrame) -> DataFrame | None:
    """Return the tile grid dimensions for each skewed bucket, or None if no bucket is skewed."""
    spark = left.sparkSession
    fraction = min(1.0, _SAMPLES_PER_TILE / TILE_ROWS)
    tagged = left.selectExpr(key, "true AS is_left", "false AS is_right")
    tagged = tagged.union(right.select(key, lit(False), lit(True)))

    def estimate_splits(side_flag: str) -> Column:
        return greatest(count_if(side_flag) / (fraction * TILE_ROWS), lit(1.0))

    skewed = (
        tagged.sample(fraction, seed=1)
        .groupBy(key)
        .agg(
            estimate_splits("is_left").alias("down"),
            estimate_splits("is_right").alias("across"),
        )
        .filter("down * across >= 2")
        .orderBy(expr("-down * across"))
        .take(MAX_HOT_KEYS)
    )
    target_tiles = 16 * shuffle_width(spark)

    def cap_splits(splits: float, other_splits: float) -> int:
        capped = min(
            splits, math.sqrt(target_tiles * splits / other_splits), target_tiles
        )
        return math.ceil(max(capped, splits / _MAX_TILE_GROWTH))

    plan = [
        {"_bucket": k, "_n_row": cap_splits(a, b), "_n_column": cap_splits(b, a)}
        for k, a, b in skewed
    ]
    return (
        broadcast(spark.createDataFrame(pa.Table.from_pylist(plan))) if plan else None
    )


def _assign_tiles(
    df: DataFrame, key: str, tilings: DataFrame, split_axis: str
) -> DataFrame:
    """Hash-partition rows along ``split_axis`` of the grid and replicate them along the other."""
    other_axis = "column" if split_axis == "row" else "row"
    n_splits, n_replicas = (
        coalesce(f"_n_{axis}", lit(1)) for axis in (split_axis, other_axis)
    )
    # Cast so that both sides compute the same tile id, since int and bigint hash differently.
    tile = xxhash64(key, *(col(name).cast("bigint") for name in ("_row", "_column")))
    return (
        df.join(tilings, col(key) == col("_bucket"), "left")
        .withColumn(f"_{split_axis}", pmod(_content_hash(df), n_splits))
        .withColumn(f"_{other_axis}", explode(sequence(lit(0), n_replicas - 1)))
        .select(*df.columns, tile.alias("tile"))
    )


def _content_hash(rows: DataFrame) -> Column:
    """Hash the non-map columns to get a salt that, unlike a random one, is stable on task retry."""
    return xxhash64(
        *(quoted(name) for name, dtype in rows.dtypes if "map<" not in dtype)
    )
