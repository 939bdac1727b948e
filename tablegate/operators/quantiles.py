"""Exact quantiles for groups of any size, and interquartile range (IQR) outlier detection."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tablegate.functions.columns import quoted, prevent_pushdown
from tablegate.functions.numbers import nan_as_null
from tablegate.operators.ordering import total, with_window_aggregates
from tablegate.operators.skew import skew_join, find_hot_keys
from tablegate.session import shuffle_width
from tablegate.sources.splits import for_sketching
from tablegate.sources.workspace import materialize

QUARTILES = {"q1": 0.25, "q3": 0.75}

# A sketch's relative rank error is at most 1/_SKETCH_ACCURACY. With _MIN_VALUES_FOR_SKETCH or more
# values, _BRACKET_MARGIN also covers the two ranks that a quantile is interpolated between.
_SKETCH_ACCURACY = 10_000
_MIN_VALUES_FOR_SKETCH = 10_000
_BRACKET_MARGIN = 0.0005
_RANGE_BUCKETS_PER_BRACKET = 4096

_Brackets = Sequence[tuple[Column, Column]]


def exact_quantiles(
    cells: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return ``n_values`` and the named quantiles of ``value`` per group and ``column_name``.

    Quantiles are linearly interpolated, ignoring null and NaN. Spark's ``percentile`` holds an
    entire group in one task's memory. To avoid that, a sketch first brackets each quantile of a
    large group, and values outside the brackets are snapped to a bracket bound. No value crosses a
    quantile, but all except about 0.1% per bracket are collapsed by partial aggregation before the
    shuffle. If the cluster is so large that even the remainder exceeds one task's share of the
    data, it is ranked in range buckets.
    """
    keys = [*by, "column_name"]
    values = cells.filter(nan_as_null("value").isNotNull()).select(*keys, "value")
    bracketed_df = values.join(
        _estimate_brackets(values, by, probabilities.values()), keys, "left"
    )
    brackets = _pair_bounds([get("_ends", i) for i in range(2 * len(probabilities))])
    snapped_df = bracketed_df.withColumns(
        {"value": _snap_to_brackets(brackets), "count": lit(1)}
    )
    return _compute_quantiles(snapped_df, keys, brackets, probabilities)


def bracket_bounds(value: Column, probabilities: Iterable[float]) -> Column:
    """Return an aggregate of each quantile's lower and upper bound; null for small groups."""
    percentages = [
        min(max(p + d, 0.0), 1.0)
        for p in sorted(probabilities)
        for d in (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    ]
    non_nan = nan_as_null(value)
    return when(
        count(non_nan) >= _MIN_VALUES_FOR_SKETCH,
        percentile_approx(non_nan, percentages, _SKETCH_ACCURACY),
    )


def _compute_quantiles(
    snapped_df: DataFrame,
    keys: Sequence[str],
    brackets: _Brackets,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute quantiles from values already snapped to their brackets, weighted by ``count``."""
    if 2 * _BRACKET_MARGIN * len(brackets) * shuffle_width(snapped_df.sparkSession) > 1:
        ranked_df = _rank_values_in_range_buckets(snapped_df, keys, brackets)
    else:
        ranked_df = _rank_values(snapped_df, keys)
    quantiles = (
        _interpolate_quantile(p).alias(name) for name, p in probabilities.items()
    )
    return ranked_df.groupBy(*keys, "n_values").agg(*quantiles)


def _estimate_brackets(
    values: DataFrame, by: Sequence[str], probabilities: Iterable[float]
) -> DataFrame:
    """Return the ``bracket_bounds`` of each large group in the ``_ends`` column."""
    keys = [*by, "column_name"]
    if by:
        # Counting first is much cheaper than sketching each of millions of small groups.
        large_groups = find_hot_keys(
            values.groupBy(keys).count(), col("count"), _MIN_VALUES_FOR_SKETCH
        )
        values = values.join(large_groups, keys, "left_semi")
    sketch = bracket_bounds(col("value"), probabilities).alias("_ends")
    sketches = for_sketching(values).groupBy(keys).agg(count("*").alias("_n"), sketch)
    return find_hot_keys(sketches, col("_n"), _MIN_VALUES_FOR_SKETCH)


def _pair_bounds(bounds: Sequence[Column]) -> _Brackets:
    return list(zip(bounds[::2], bounds[1::2]))


def _snap_to_brackets(brackets: _Brackets) -> Column:
    """Clamp the value to the last bracket that starts at or below it, or else to the first.

    ``least`` and ``greatest`` skip null bounds, leaving the value unchanged.
    """
    value, (low, high) = col("value"), brackets[0]
    snapped = least(greatest(value, low), high)
    for low, high in brackets[1:]:
        snapped = when(value >= low, least(value, high)).otherwise(snapped)
    return snapped


def _rank_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return distinct values with their cumulative count ``_up_to`` and group size ``n_values``."""
    window = Window.partitionBy(*keys).orderBy("value")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    ranks = {
        "_up_to": F.sum("count").over(window.rowsBetween(start, Window.currentRow)),
        "n_values": F.sum("count").over(window.rowsBetween(start, end)),
    }
    return (
        values.groupBy(*keys, "value")
        .agg(F.sum("count").alias("count"))
        .withColumns(ranks)
    )


def _rank_values_in_range_buckets(
    values: DataFrame, keys: Sequence[str], brackets: _Brackets
) -> DataFrame:
    """Like ``_rank_values``, but split each bracket into equal-width range buckets."""

    def get_bucket_index(low: Column, high: Column) -> Column:
        # Halve before subtracting so that the difference of two huge values does not overflow.
        clamped = least(greatest("value", low), high)
        fraction = nan_as_null(try_divide(clamped / 2 - low / 2, high / 2 - low / 2))
        return zeroifnull(floor(fraction * _RANGE_BUCKETS_PER_BRACKET))

    bucket_id = sum(get_bucket_index(*bracket) for bracket in brackets).alias("slab")
    counts = values.groupBy(*keys, bucket_id, "value").agg(
        F.sum("count").alias("count")
    )
    count_sum = total(col("count"))
    ranked_df = with_window_aggregates(
        counts,
        keys,
        ["value"],
        before={"_below": count_sum},
        overall={"n_values": count_sum},
    )
    return ranked_df.withColumn("_up_to", col("_below") + col("count"))


def _interpolate_quantile(probability: float) -> Column:
    rank = (col("n_values") - 1) * probability
    lower = F.min(when(col("_up_to") > floor(rank), col("value")))
    upper = F.min(when(col("_up_to") > ceil(rank), col("value")))
    return when(lower == upper, lower).otherwise(lower + (upper - lower) * (rank % 1))


def with_fences(quartiles: DataFrame, factor: float) -> DataFrame:
    """Add Tukey fences ``factor`` IQRs below q1 and above q3; null where undefined."""
    q1, q3 = col("q1"), col("q3")
    margin = (q3 - q1) * factor
    return quartiles.withColumns(
        {
            "lower_fence": nan_as_null(q1 - margin),
            "upper_fence": nan_as_null(q3 + margin),
        }
    )


def exact_fences(
    cells: DataFrame, by: Sequence[str] = (), factor: float = 3.0, min_values: int = 10
) -> DataFrame:
    """Return ``n_values`` and the fences for each group and ``column_name`` with enough values."""
    quartiles = exact_quantiles(cells, by, QUARTILES).filter(
        col("n_values") >= min_values
    )
    return with_fences(quartiles, factor).drop("q1", "q3")


def find_outlier_cells(
    cells: DataFrame, by: Sequence[str] = (), factor: float = 3.0, min_values: int = 10
) -> DataFrame:
    """Return the cells strictly outside the exact fences for their group and ``column_name``."""
    keys = [*by, "column_name"]
    fences = exact_fences(cells, by, factor, min_values)
    if by:
        # Materialize the fences because the skew join reads them twice: for hot keys and the rest.
        return skew_join(cells, materialize(fences), keys, "n_values").filter(
            _is_outside_fences()
        )
    # Without groups there is only one row of fences per column, so broadcast them.
    return cells.join(broadcast(fences), keys).filter(_is_outside_fences())


def find_outlier_cells_by_brackets(
    cells: DataFrame, bounds_df: DataFrame, factor: float = 3.0, min_values: int = 10
) -> DataFrame:
    """Return the distinct ``find_outlier_cells`` results for an ungrouped table in a single scan.

    ``bounds_df`` holds each ``column_name`` and the ``bracket_bounds`` of its ``QUARTILES``,
    computed by another scan. These give inner bounds on the fences, so the pass that ranks the
    values near the quartiles can also retain every outlier candidate. The candidates are then
    checked against the exact fences.
    """
    bound_cols = ["_low_q1", "_high_q1", "_low_q3", "_high_q3"]
    brackets = _pair_bounds(list(map(col, bound_cols)))
    (_, max_q1), (min_q3, _) = brackets
    margin = (min_q3 - max_q1) * factor
    is_inlier = col("value").between(
        *map(nan_as_null, (max_q1 - margin, min_q3 + margin))
    )
    candidate = when(~is_inlier.eqNullSafe(True), struct(*map(quoted, cells.columns)))

    renamed_df = bounds_df.toDF("column_name", "_ends")
    flat_bounds = renamed_df.select(
        "column_name", *(get("_ends", i).alias(n) for i, n in enumerate(bound_cols))
    )
    value_counts = prevent_pushdown(
        cells.filter(nan_as_null("value").isNotNull())
        .join(broadcast(flat_bounds), "column_name")
        .withColumns({"_suspect": candidate, "value": _snap_to_brackets(brackets)})
        .groupBy("column_name", *bound_cols, "value", "_suspect")
        .count()
    )
    quartiles = _compute_quantiles(value_counts, ["column_name"], brackets, QUARTILES)
    fences = with_fences(quartiles.filter(col("n_values") >= min_values), factor).drop(
        "q1", "q3"
    )
    candidates_df = value_counts.select("_suspect.*")
    return candidates_df.join(broadcast(fences), "column_name").filter(
        _is_outside_fences()
    )


def approximate_fences(
    cells: DataFrame, factor: float = 3.0, min_values: int = 10
) -> DataFrame:
    """Return approximate fences per ``column_name`` and the exact count of values outside them."""
    sketch = percentile_approx("value", list(QUARTILES.values()), _SKETCH_ACCURACY)
    quartiles = (
        for_sketching(cells)
        .groupBy("column_name")
        .agg(
            count("value").alias("n_values"),
            sketch[0].alias("q1"),
            sketch[1].alias("q3"),
        )
        .filter(col("n_values") >= min_values)
    )
    fences = with_fences(quartiles, factor)
    return (
        cells.join(broadcast(fences), "column_name")
        .groupBy(fences.columns)
        .agg(count_if(_is_outside_fences()).alias("n_outliers"))
    )


def _is_outside_fences() -> Column:
    value = nan_as_null("value")
    return (value < col("lower_fence")) | (value > col("upper_fence"))
