"""Pack document pieces into training sequences with little padding and no further splitting."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from tablegate.functions.columns import typed_literal
from tablegate.llm.frames import pack_row, create_lookup_table, unpack_row, with_rank
from tablegate.llm.packing_plan import Layout, plan_layouts
from tablegate.sources.workspace import stage

FEWEST_SLABS = 512


class _SlotRange(NamedTuple):
    """Slots for ``n_pieces`` of one length from ``first_rank`` on, contiguous in each sequence."""

    length: int
    first_rank: int
    n_pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def pack(pieces: DataFrame, capacity: int, max_pattern_pieces: int = 4) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and hold at most ``capacity`` tokens, contiguous from offset 0.
    The plan is built from the length histogram, so its size is bounded by the capacity and not by
    the data volume. Pieces of the same length are assigned to slots in hash order, which is
    independent of the storage layout and spreads even very common lengths across many tasks.

    Duplicate rows and rows with null ids each get their own slot. Raises ``ValueError`` if a length
    is null or outside 1 to ``capacity``; ``tokenize`` never produces such lengths. The input is
    evaluated once and staged in the shared directory. Empty input returns an empty DataFrame.
    """
    staged = stage(
        pack_row(pieces, **{name: col(name) for name in ("doc_id", "piece", "length")})
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(staged.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces do not have 1 to {capacity} tokens")
    slot_ranges = list(
        _iter_slot_ranges(plan_layouts(histogram, capacity, max_pattern_pieces))
    )
    bucket_counts = [
        rank_bucket_count(length * histogram.get(length, 0))
        for length in range(capacity + 1)
    ]
    n_buckets = get(
        typed_literal(bucket_counts, "array<int>"), col("length").cast("int")
    )

    assigned = (
        with_rank(staged, "length", ["doc_id", "piece"], n_buckets)
        .join(
            create_lookup_table(pieces.sparkSession, slot_ranges, _SlotRange._fields),
            "length",
        )
        .filter("rank >= first_rank AND rank < first_rank + n_pieces")
        .selectExpr(
            "row",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    return unpack_row(assigned, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    Null and duplicate ids are preserved, other columns are dropped, and empty input returns an
    empty DataFrame. Row size is bounded by the capacity used for packing.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def rank_bucket_count(n_tokens: int) -> int:
    """Return the number of buckets for ranking pieces of one length, regardless of cluster size.

    One task sorts each bucket and one task sums the bucket sizes, so both the size and the number
    of buckets scale with the square root of the token count.
    """
    return max(FEWEST_SLABS, math.isqrt(n_tokens) // 16)


def _iter_slot_ranges(layouts: Iterable[Layout]) -> Iterator[_SlotRange]:
    next_rank, sequence_id = Counter(), 0
    for pieces, repeats in layouts:
        offset = 0
        for length, count in pieces.items():
            yield _SlotRange(
                length, next_rank[length], count * repeats, count, sequence_id, offset
            )
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
