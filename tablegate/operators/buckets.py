"""Recursive splitting of oversized buckets in a candidate join, without losing matching pairs.

A self-join on a bucket key is quadratic in the size of each bucket. If rows can be assigned
signatures such that every matching pair shares at least one, a bucket can be replaced by one
sub-bucket per signature, and sub-buckets that are still oversized can be split again. Only rows in
oversized buckets are replicated, so rare values stay cheap and frequent ones get as many signatures
as they need.

When even the replicated rows would be too expensive to shuffle, ``filter_bucket_pairs`` shuffles
coarse buckets once and filters the candidate pairs inside each task.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from tablegate.kernels.mates import PairBatches
from tablegate.operators.skew import adaptive_join_with_size
from tablegate.session import shuffle_width
from tablegate.sources.workspace import materialize, distribute_package

# A bucket is oversized if its row count exceeds both this and the replication factor of a split.
CROWDED_ROWS = 48

# Stop splitting once the oversized buckets total at most this many pairs per input row.
TOLERATED_PAIRS = 16

# Approximate rows per pair filter call. Each task gets few enough bucket groups to sort in memory.
MAX_PAIR_FILTER_ROWS = 100_000
_BUCKET_GROUPS_PER_TASK = 8

# Bucket sizes are estimated by sampling ids. A bucket at the threshold yields about this many rows.
_SAMPLED_ROWS = 12
_BYTES_PER_BUCKET = 100


class Buckets(NamedTuple):
    """Bucketed rows (``members``) and an estimated upper bound on bucket size (``largest``)."""

    members: DataFrame
    largest: int


def refined(
    members_df: DataFrame, add_signatures: Callable[[DataFrame, int], DataFrame]
) -> Buckets:
    """Recursively split oversized buckets, usually replicating a row into several sub-buckets.

    ``members_df`` has an ``id`` and a bigint ``bucket``. ``add_signatures(df, depth)`` receives the
    rows of oversized buckets with their bucket's ``size`` and adds ``signatures``, which should vary
    with the depth. Two rows in a bucket that share a signature at every depth still share a bucket
    in the result. A bucket is left unsplit if splitting would not reduce its pair count, as with a
    cluster of near-duplicates, which guarantees termination.
    """
    columns = members_df.columns
    finalized_dfs = []
    max_size = CROWDED_ROWS
    sample_weight = max(CROWDED_ROWS // _SAMPLED_ROWS, 1)
    is_sampled = f"xxhash64(id) % {sample_weight} = 0"
    pair_count_sql = f"size * (size - {sample_weight}D)"
    sizes_df = (
        members_df.filter(is_sampled)
        .groupBy("bucket")
        .agg((F.count("*") * sample_weight).alias("size"))
    )
    oversized_buckets_df = sizes_df.filter(f"size > {CROWDED_ROWS}")
    n_rows, n_oversized, n_pairs, max_pending_size = sizes_df.selectExpr(
        "sum(size)",
        f"count_if(size > {CROWDED_ROWS})",
        f"sum({pair_count_sql})",
        "max(size)",
    ).first()
    for depth in count():
        if not n_oversized or n_pairs <= TOLERATED_PAIRS * n_rows:
            break
        within_limit_df, to_split_df = split_by_buckets(
            members_df, oversized_buckets_df, n_oversized
        )
        signatures_df = materialize(add_signatures(to_split_df, depth))
        pair_counts_df = materialize(
            _estimate_pair_counts(signatures_df.filter(is_sampled), sample_weight)
        )
        split_stats_df = pair_counts_df.groupBy("bucket", "size").agg(
            expr(f"sum(n_pairs) < {pair_count_sql} AS pays"),
            F.count("part").alias("n_crowded"),
            expr("sum(nvl2(part, n_pairs, 0)) AS n_pairs"),
            expr("max(nvl2(part, n, 0)) AS most_crowded"),
            expr("max(nvl2(part, 0, n)) AS most_roomy"),
        )
        n_unsplittable, n_oversized, n_pairs, max_pending_size, max_finalized_size = (
            split_stats_df.selectExpr(
                "count_if(NOT pays)",
                "sum(n_crowded)",
                "sum(if(pays, n_pairs, 0))",
                "max(if(pays, most_crowded, 0))",
                "max(if(pays, most_roomy, size))",
            ).first()
        )
        finalized_dfs.append(within_limit_df)
        max_size = max(max_size, max_finalized_size or 0)
        if n_unsplittable:
            unsplittable_buckets_df = split_stats_df.filter("NOT pays").select(
                "bucket", "size"
            )
            signatures_df, unsplit_df = split_by_buckets(
                signatures_df.drop("size"), unsplittable_buckets_df, n_unsplittable
            )
            finalized_dfs.append(unsplit_df)
        members_df = (
            _explode_sub_buckets(signatures_df)
            .withColumn("bucket", col("part"))
            .select(columns)
        )
        oversized_buckets_df = pair_counts_df.filter("part IS NOT NULL").selectExpr(
            "part AS bucket", "n AS size"
        )
    result_df = reduce(
        DataFrame.union, (df.select(columns) for df in [*finalized_dfs, members_df])
    )
    return Buckets(result_df, max(max_size, max_pending_size or 0))


def filter_bucket_pairs(
    members_df: DataFrame, pair_filter: Callable[[pa.Table], PairBatches], largest: int
) -> DataFrame:
    """Return the within-bucket pairs (id_a < id_b) selected by ``pair_filter``.

    ``members_df`` has an ``id`` and a bigint ``bucket``. ``pair_filter`` receives the rows of one
    or more complete buckets and returns the row indices of the selected pairs. A bucket whose
    estimated size exceeds ``largest`` is sliced and replaced by one tile per pair of slices. The
    result may contain duplicate pairs.
    """

    def filter_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        for pair_indices in pair_filter(table):
            a, b = (table["id"].take(indices) for indices in pair_indices)
            is_ordered = pc.less(a, b)
            ids = {
                "id_a": pc.if_else(is_ordered, a, b),
                "id_b": pc.if_else(is_ordered, b, a),
            }
            yield from filter(
                len, pa.table(ids).filter(pc.not_equal(a, b)).to_batches()
            )

    spark = members_df.sparkSession
    sample_weight = max(largest // (10 * _SAMPLED_ROWS), 1)
    distribute_package(spark)
    sample_df = members_df.filter(f"xxhash64(id) % {sample_weight} = 0")
    sizes_df = materialize(
        sample_df.groupBy("bucket").agg((F.count("*") * sample_weight).alias("size"))
    )
    is_oversized = f"size > {largest}"
    n_rows, n_oversized = sizes_df.selectExpr(
        "sum(size)", f"count_if({is_oversized})"
    ).first()
    if n_oversized:
        members_df = _tile_buckets(
            members_df, sizes_df.filter(is_oversized), n_oversized, largest
        )

    n_tasks = max(
        math.ceil((n_rows or 0) / (MAX_PAIR_FILTER_ROWS * _BUCKET_GROUPS_PER_TASK)),
        shuffle_width(spark),
    )
    bucket_groups_df = members_df.withColumn(
        "lot", pmod("bucket", lit(n_tasks * _BUCKET_GROUPS_PER_TASK))
    )
    schema = members_df.selectExpr("id AS id_a", "id AS id_b").schema.toNullable()
    return (
        bucket_groups_df.repartition(n_tasks, "lot")
        .groupBy("lot")
        .applyInArrow(filter_group, schema)
    )


def _tile_buckets(
    members_df: DataFrame, buckets: DataFrame, n_buckets: int, largest: int
) -> DataFrame:
    """Slice each of the given buckets and replace it with one tile per pair of slices."""
    n_bytes = n_buckets * _BYTES_PER_BUCKET
    other_slices_sql = (
        "nvl2(size, array_remove(sequence(0, n_slices - 1), own), array(0))"
    )
    tile_key_sql = (
        "nvl2(size, xxhash64(bucket, least(own, other), greatest(own, other)), bucket)"
    )
    return (
        adaptive_join_with_size(
            members_df, buckets, ["bucket"], "size", n_bytes, keep_unmatched=True
        )
        .withColumn("n_slices", expr(f"ceil(2 * size / {largest})"))
        .withColumn("own", expr("pmod(xxhash64(bucket, id), n_slices)"))
        .withColumn("other", explode(expr(other_slices_sql)))
        .withColumn("bucket", expr(tile_key_sql))
        .select(members_df.columns)
    )


def split_by_buckets(
    rows: DataFrame, buckets: DataFrame, n_buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those outside ``buckets`` and those inside, with their bucket's ``size``."""
    n_bytes = n_buckets * _BYTES_PER_BUCKET
    joined_df = adaptive_join_with_size(
        rows, buckets, ["bucket"], "size", n_bytes, keep_unmatched=True
    )
    return joined_df.filter("size IS NULL"), joined_df.filter("size IS NOT NULL")


def _explode_sub_buckets(signed: DataFrame) -> DataFrame:
    exploded_df = signed.withColumn("n_copies", size("signatures"))
    exploded_df = exploded_df.withColumn("signature", explode("signatures"))
    return exploded_df.withColumn("part", xxhash64("bucket", "signature"))


def _estimate_pair_counts(sample_df: DataFrame, sample_weight: int) -> DataFrame:
    """Estimate the pair count of each oversized sub-bucket (``part``) of each bucket.

    A bucket's remaining sub-buckets are aggregated into one row with a null ``part``.
    """
    is_oversized = col("n") > greatest("n_copies", lit(CROWDED_ROWS))
    return (
        _explode_sub_buckets(sample_df)
        .groupBy("bucket", "size", "part")
        .agg(
            (F.count("*") * sample_weight).alias("n"),
            F.min("n_copies").alias("n_copies"),
        )
        .groupBy("bucket", "size", when(is_oversized, col("part")).alias("part"))
        .agg(F.max("n").alias("n"), expr(f"sum(n * (n - {sample_weight}D)) AS n_pairs"))
    )
