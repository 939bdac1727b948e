"""Prefix filtering on rare shingles, to split candidate groups that MinHash tokens cannot separate.

Pages generated from one template share most tokens without being near duplicates, so they stay in
the same group at every tree level. With shingles sorted by ascending frequency, however, the first
shingle that two similar sets share must be in a prefix of both, because enough shingles must follow
it to reach the required overlap (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection", 2008). Template shingles sort last, so they only group pages that have little
other content.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    floor,
    posexplode,
    size,
    sort_array,
    struct,
)

from tablegate.llm.frames import as_bytes, iter_chunk_slices, map_batches
from tablegate.llm.shingles import shingle_sets
from tablegate.operators.skew import adaptive_join
from tablegate.sources.workspace import stage

_SHINGLE_POSTINGS_SCHEMA = pa.schema(
    dict.fromkeys(["ref", "n_shingles", "shingle"], pa.int64())
)


def regroup_by_rare_shingles(
    texts: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return (group, ref) rows such that every pair of similar texts shares a group.

    ``texts`` must be materialized and have distinct refs. Each shingle that could be the first one
    shared by a pair defines a group. The group id is the ref of its smallest set, so shingles from
    the same passage usually collapse into a single group.
    """

    def build_overlap_predicate(other_size: str) -> str:
        """Build SQL that checks if enough shingles remain, from this one on, to match that set size."""
        numerator, denominator = threshold.as_integer_ratio()
        return f"{numerator + denominator}BD * n_left >= {numerator}BD * (n_shingles + {other_size})"

    postings = _explode_shingles(texts, shingle_words)
    doc_frequencies = postings.groupBy("shingle").count().filter("count > 1")
    # Shingles unique to one set sort first and cannot be shared by a pair, so they are omitted.
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    prefix_length = size("shared") - floor(col("n_shingles") * float(threshold)) + 1
    prefixes = stage(
        adaptive_join(postings, doc_frequencies, ["shingle"], "count")
        .groupBy("ref", "n_shingles")
        .agg(sorted_shingles.alias("shared"))
        .filter(prefix_length > 0)
        .select(
            "ref",
            "n_shingles",
            size("shared"),
            F.slice("shared", 1, prefix_length.cast("int")),
        )
        .toDF("ref", "n_shingles", "n_shared", "early")
    )
    prefix_postings = prefixes.select(
        "*", posexplode("early").alias("place", "shingle")
    ).selectExpr("ref", "n_shingles", "shingle", "n_shared - place AS n_left")
    # The smaller set of a pair needs enough remaining shingles to match a set of its own size.
    smallest = expr(
        f"min(if({build_overlap_predicate('n_shingles')}, struct(n_shingles, ref), NULL)) smallest"
    )
    groups = prefix_postings.groupBy("shingle").agg(smallest, count("*").alias("size"))
    groups = groups.filter("size > 1 AND smallest IS NOT NULL")
    return (
        adaptive_join(prefix_postings, groups, ["shingle"], "size")
        .filter(
            f"n_shingles >= smallest.n_shingles AND {build_overlap_predicate('smallest.n_shingles')}"
        )
        .selectExpr("smallest.ref AS group", "ref")
        .distinct()
    )


def _explode_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per distinct shingle of each text."""

    def explode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunk_slices(batch["text"]):
            sets = shingle_sets(as_bytes(batch["text"][chunk]), shingle_words)
            sizes = np.array([len(shingle_set) for shingle_set in sets])
            refs = batch["ref"][chunk].to_numpy()
            shingles = np.concatenate(sets).view(np.int64)
            yield pa.record_batch(
                [refs.repeat(sizes), sizes.repeat(sizes), shingles],
                _SHINGLE_POSTINGS_SCHEMA,
            )

    return map_batches(
        texts.select("ref", "text"), explode_batch, _SHINGLE_POSTINGS_SCHEMA
    )
