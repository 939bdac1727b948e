"""Ordered windows over groups too large for one task.

The order is cut into consecutive ranges, called slabs. A window runs within each (group, slab), and
a summary of the earlier slabs, which is one row per slab, carries the result across the cuts.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    desc,
    explode,
    expr,
    from_json,
    get,
    greatest,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from tablegate.functions.columns import typed_literal
from tablegate.session import shuffle_width

_RANGE_BUCKETS_PER_TASK = 8
_MAX_RANGE_BUCKETS = 2**16
_SAMPLES_PER_RANGE_BUCKET = 20


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that can be taken of parts of a group and then of those results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def lowest(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, least)


def max_aggregate(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, greatest)


class RangeBuckets:
    """Cuts along ``order`` that split some rows about evenly.

    They come from a sample of fixed size and are constants of the plan, so a task that is run again
    puts every row in the same slab.
    """

    def __init__(self, rows: DataFrame, order: Sequence[str], count: int | None = None):
        self.count = count or min(
            _RANGE_BUCKETS_PER_TASK * shuffle_width(rows.sparkSession),
            _MAX_RANGE_BUCKETS,
        )
        self._key = struct(*order) if len(order) > 1 else col(order[0])
        keys = rows.select(self._key.alias("key"))
        fraction = min(
            1.0, self.count * _SAMPLES_PER_RANGE_BUCKET / max(keys.count(), 1)
        )
        sample = keys.sample(fraction, seed=1).selectExpr(
            "sort_array(collect_list(key)) AS keys"
        )
        cuts = transform(
            typed_literal(
                [i / self.count for i in range(1, self.count)], "array<double>"
            ),
            lambda share: get("keys", (share * size("keys")).cast("int")),
        )
        text = sample.select(to_json(array_compact(cuts))).first()[0]
        # JSON may shorten a timestamp, which moves a cut harmlessly but may put two out of order.
        self._cuts = sort_array(from_json(lit(text), sample.schema["keys"].dataType))

    def assign(self, rows: DataFrame, name: str = "slab") -> DataFrame:
        """Add the slab's number from 0, which never falls along the order."""
        # A binary search, with one projection for each step so that it stays in generated code.
        rows = rows.withColumn(name, lit(0))
        slab = col(name)
        for power in reversed(range((self.count - 1).bit_length())):
            passed = self._key >= get(self._cuts, slab + (2**power - 1))
            rows = rows.withColumn(name, slab + when(passed, 2**power).otherwise(0))
        return rows


def with_range_bucket(
    rows: DataFrame, order: Sequence[str], count: int | None = None, name: str = "slab"
) -> DataFrame:
    """Add the number of each row's slab, with ``Slabs`` made for these rows."""
    return RangeBuckets(rows, order, count).assign(rows, name)


def with_window_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *,
    before: Mapping[str, MergeableAggregate] | None = None,
    after: Mapping[str, MergeableAggregate] | None = None,
    overall: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add aggregates over the rows before each row, the rows after it, or its whole group.

    ``by`` must not be null and ``order`` must have no ties within a group. The rows need a column
    ``slab`` that never falls along the order, such as ``with_slabs`` adds. They are read twice.
    """
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    overall = overall or {}
    running = {name: (fold, (start, -1)) for name, fold in (before or {}).items()}
    running |= {name: (fold, (1, end)) for name, fold in (after or {}).items()}
    folds = running | {name: (fold, (start, end)) for name, fold in overall.items()}

    def window(partition: Sequence[str], keys: Sequence[str], frame: tuple[int, int]):
        # A frame that shrinks is recomputed for every row, so "after" runs in reverse and grows.
        if frame == (1, end):
            keys, frame = [desc(key) for key in keys], (start, -1)
        return Window.partitionBy(*partition).orderBy(*keys).rowsBetween(*frame)

    per_slab = rows.groupBy(*by, "slab").agg(
        *(fold.aggregate(fold.value).alias(name) for name, (fold, _) in folds.items())
    )
    from_other_slabs = per_slab.withColumns(
        {
            name: fold.aggregate(col(name)).over(window(by, ["slab"], frame))
            for name, (fold, frame) in folds.items()
        }
    )
    # Listing the overall values in the partition lets a filter on them move below the window.
    within_slab = [*by, "slab", *overall]
    completed = {
        name: fold.merge(
            col(name),
            fold.aggregate(fold.value).over(window(within_slab, order, frame)),
        )
        for name, (fold, frame) in running.items()
    }
    return (
        rows.join(from_other_slabs, [*by, "slab"]).withColumns(completed).drop("slab")
    )


def join_by_position(
    first: DataFrame, second: DataFrame, order: str, how: str = "inner"
) -> DataFrame:
    """The k-th rows of two tables side by side; ``how="full"`` keeps the longer table's rest.

    The tables share only the column ``order``, which has no ties within either. Each task pairs one
    range of positions and is sent the slabs that reach into it, so the rows are shuffled only once.
    """
    slabs = RangeBuckets(first.select(order).union(second.select(order)), [order])
    tables = slabs.assign(first), slabs.assign(second)
    starts = _range_bucket_offsets(*tables, slabs.count)
    n_tasks = slabs.count // _RANGE_BUCKETS_PER_TASK
    per_task = -(-max(starts[0][-1], starts[1][-1], 1) // n_tasks)

    def positioned(rows: DataFrame, slab_starts: list[int]) -> DataFrame:
        bounds = typed_literal(slab_starts, "array<bigint>")
        within_slab = row_number().over(
            Window.partitionBy("task", "slab").orderBy(order)
        )
        tasks = expr(
            f"sequence(int(start DIV {per_task}), int((stop - 1) DIV {per_task}))"
        )
        return (
            rows.withColumn("start", get(bounds, "slab"))
            .withColumn("stop", get(bounds, col("slab") + 1))
            .withColumn("task", explode(tasks))
            .repartitionById(n_tasks, "task")
            .withColumn("position", get(bounds, "slab") + within_slab)
            .filter(f"(position - 1) DIV {per_task} = task")
            .drop(order, "slab", "start", "stop")
        )

    left, right = map(positioned, tables, starts)
    return left.hint("merge").join(right, ["task", "position"], how).drop("task")


def _range_bucket_offsets(
    first: DataFrame, second: DataFrame, n_slabs: int
) -> list[list[int]]:
    """For both tables, how many rows come before each slab, and last how many there are in all."""
    both = first.selectExpr("0 AS side", "slab").union(second.selectExpr("1", "slab"))
    sizes = [[0] * n_slabs, [0] * n_slabs]
    for side, slab, count in both.groupBy("side", "slab").count().collect():
        sizes[side][slab] = count
    return [[0, *accumulate(own)] for own in sizes]
