"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring, and a key maps to the next node clockwise. If that
shard is full, the key overflows clockwise to the first shard with spare capacity. The ring is split
into a fixed number of cells, so overflow placement can be computed from per-cell row counts alone.
"""

import math
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    pmod,
    row_number,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from tablegate.functions.columns import ColumnOrName, as_column
from tablegate.llm.frames import pack_row, create_lookup_table, unpack_row
from tablegate.session import shuffle_width

_CELL_BITS = 16
# A bucket (the ``slab`` column) holds at most about 1/N of all rows. N is fixed so that slots do
# not depend on the cluster size.
_MAX_RANGE_BUCKETS = 2**15
_TASKS_PER_PARTITION = 2
MIN_ROWS_PER_TASK = 128


class Placement(NamedTuple):
    """Maps ``n_rows`` rows of a cell, starting at ``first_rank``, to consecutive slots of a shard."""

    cell: int
    first_rank: int
    n_rows: int
    shard: int
    first_slot: int


class _PlacementSlice(NamedTuple):
    """One bucket's part of a placement. A bucket split across shards is replicated to each task."""

    slab: int
    n_skipped: int
    n_rows: int
    shard: int
    first_slot: int
    task: int


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: ColumnOrName = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 512,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Without ``slack``, shard row counts differ by at most one. With it, no shard exceeds the mean by
    more than that fraction, rounded up, and fewer rows move when rows or shards are added. Rows with
    the same key share a shard unless it reaches capacity, so a key may have any number of rows.

    Null is a valid key, and texts may be null, empty or of any length. Duplicate rows each get
    their own slot, and empty input gives empty output. The result is independent of the input's
    physical layout. Rows are shuffled once, after which each partition holds consecutive slots of a
    single shard.
    """
    if n_shards < 1 or slack < 0:
        raise ValueError("need at least one shard, and no negative slack")
    spark = docs.sparkSession
    rows = pack_row(docs, id=col("doc_id"), point=xxhash64(as_column(key)))
    rows = rows.withColumn("cell", shiftrightunsigned("point", 64 - _CELL_BITS))
    cell_counts = dict(rows.groupBy("cell").count().collect())
    rows, bucket_counts = _assign_range_buckets(rows, cell_counts)
    placements = place_cells(cell_counts, n_shards, slack, virtual_nodes)
    rows_per_task = sum(cell_counts.values()) // (
        _TASKS_PER_PARTITION * shuffle_width(spark)
    )
    slices = list(
        _split_placements(
            placements, bucket_counts, max(rows_per_task, MIN_ROWS_PER_TASK)
        )
    )

    bucket_window = Window.partitionBy("task", "slab").orderBy("point", "id")
    slice_offset = row_number().over(bucket_window) - 1 - col("n_skipped")
    assigned = (
        rows.join(create_lookup_table(spark, slices, _PlacementSlice._fields), "slab")
        .withColumns({name: col(name).cast("int") for name in ("task", "shard")})
        .repartitionById(slices[-1].task + 1 if slices else 1, "task")
        .withColumn("within", slice_offset)
        .filter("within >= 0 AND within < n_rows")
        .withColumn("slot", col("first_slot") + col("within"))
    )
    return unpack_row(assigned, "shard", "slot")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write each non-empty shard to a new Parquet partition directory, without another shuffle.

    Each file is sorted by slot, and its slots are consecutive if the input comes directly from
    ``assign_shards``. Nulls and duplicate rows are written unchanged.
    """
    sorted_rows = sharded.sortWithinPartitions("shard", "slot")
    sorted_rows.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def place_cells(
    cell_counts: Mapping[int, int], n_shards: int, slack: float, virtual_nodes: int
) -> list[Placement]:
    """Assign each cell's rows to shards, with at most one placement per (cell, shard) pair."""
    nodes = (
        (shard, node) for shard in range(n_shards) for node in range(virtual_nodes)
    )
    node_positions, node_shards = zip(
        *sorted((_ring_position(f"{shard}/{node}"), shard) for shard, node in nodes)
    )
    capacities = _shard_capacities(sum(cell_counts.values()), n_shards, slack)
    shard_counts = [0] * n_shards

    # Every cell tries its primary node before any overflow is placed. Hash order is deterministic,
    # so the same cells tend to overflow across runs, and pseudorandom, so overflow spreads evenly.
    cells = sorted(cell_counts, key=lambda cell: _ring_position(str(cell)))
    pending = deque(
        (cell, 0, bisect_left(node_positions, cell << 64 - _CELL_BITS))
        for cell in cells
    )
    placements = []
    while pending:
        cell, rank, node = pending.popleft()
        shard = node_shards[node % len(node_shards)]
        if n_rows := min(
            cell_counts[cell] - rank, capacities[shard] - shard_counts[shard]
        ):
            placements.append(Placement(cell, rank, n_rows, shard, shard_counts[shard]))
            shard_counts[shard] += n_rows
        if rank + n_rows < cell_counts[cell]:
            pending.append((cell, rank + n_rows, node + 1))
    return placements


def _assign_range_buckets(
    rows: DataFrame, cell_counts: Mapping[int, int]
) -> tuple[DataFrame, dict[int, int]]:
    """Add the ``slab`` bucket column and count rows per bucket. Only skewed cells get several."""
    max_bucket_rows = (
        sum(cell_counts.values()) // _MAX_RANGE_BUCKETS + MIN_ROWS_PER_TASK
    )
    skewed_cells = [
        (cell, math.ceil(n_rows / max_bucket_rows))
        for cell, n_rows in cell_counts.items()
        if n_rows > max_bucket_rows
    ]
    bucket_counts = {
        cell * _MAX_RANGE_BUCKETS: n_rows
        for cell, n_rows in cell_counts.items()
        if n_rows <= max_bucket_rows
    }
    rows = rows.join(
        create_lookup_table(rows.sparkSession, skewed_cells, ["cell", "n_slabs"]),
        "cell",
        "left",
    )
    salt = zeroifnull(pmod(xxhash64("point", "id"), "n_slabs"))
    rows = rows.withColumn("slab", col("cell") * _MAX_RANGE_BUCKETS + salt)
    if skewed_cells:
        bucket_counts |= dict(
            rows.filter("n_slabs IS NOT NULL").groupBy("slab").count().collect()
        )
    return rows, bucket_counts


def _split_placements(
    placements: Sequence[Placement],
    bucket_counts: Mapping[int, int],
    rows_per_task: int,
) -> Iterator[_PlacementSlice]:
    """Split placements by bucket, in (shard, slot) order. Each task gets a contiguous slot range."""
    buckets_by_cell, task_ids = defaultdict(list), {}
    for bucket in sorted(bucket_counts):
        buckets_by_cell[bucket // _MAX_RANGE_BUCKETS].append(bucket)
    for cell, rank, n_rows, shard, slot in sorted(
        placements, key=lambda placement: placement[-2:]
    ):
        for bucket in buckets_by_cell[cell]:
            if (n_assigned := min(bucket_counts[bucket] - rank, n_rows)) > 0:
                task = task_ids.setdefault(
                    (shard, slot // rows_per_task), len(task_ids)
                )
                yield _PlacementSlice(bucket, rank, n_assigned, shard, slot, task)
                n_rows = n_rows - n_assigned
                slot = slot + n_assigned
            rank = max(rank - bucket_counts[bucket], 0)


def _shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    base_capacity, remainder = divmod(n_rows, n_shards)
    return [base_capacity + (shard < remainder) for shard in range(n_shards)]


def _ring_position(name: str) -> int:
    return xxhash.xxh64_intdigest(name.encode())
