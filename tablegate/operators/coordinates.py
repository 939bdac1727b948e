"""Data quality checks on ``lat`` and ``lon``: out-of-range, duplicate, moved and outlier points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, isnotnull, when

from tablegate.functions.geo import WORLD_BOUNDS, BoundingBox, distance_km
from tablegate.functions.numbers import nan_as_null
from tablegate.operators.cells import unpivot_columns
from tablegate.operators.quantiles import exact_quantiles
from tablegate.operators.skew import skew_join, add_column_suffix
from tablegate.operators.spatial import distinct_points, filter_valid_coordinates
from tablegate.sources.workspace import materialize

_POINT_COLUMNS = ["lat", "lon"]


def outside_box(df: DataFrame, bbox: BoundingBox, keep: Sequence[str]) -> DataFrame:
    """Return the rows whose coordinates are missing or outside the bounding box.

    ``tier`` is ``absent`` (both missing), ``half`` (one missing), ``impossible`` (outside the world
    bounds) or ``implausible`` (outside ``bbox``). Also flags which coordinate is out of range, and
    gives corrected values if swapping the two puts the point inside the box.
    """
    lat, lon = map(nan_as_null, _POINT_COLUMNS)
    tier = (
        when(lat.isNull() & lon.isNull(), "absent")
        .when(lat.isNull() | lon.isNull(), "half")
        .when(~WORLD_BOUNDS.holds(), "impossible")
        .otherwise("implausible")
    )
    is_swapped = bbox.holds("lon", "lat")
    return df.filter(~bbox.holds().eqNullSafe(True)).select(
        *keep,
        tier.alias("tier"),
        (~bbox.holds_lat(lat)).alias("lat_outside"),
        (~bbox.holds_lon(lon)).alias("lon_outside"),
        when(is_swapped, lon).alias("repaired_lat"),
        when(is_swapped, lat).alias("repaired_lon"),
    )


def repeated_points(
    df: DataFrame, id_column: str, key: Column, report_limit: int = 10
) -> DataFrame:
    """Return exact duplicate points with n_rows, first_id and the distinct key count n_keys.

    ``in_report`` flags the first ``report_limit`` points in coordinate order.
    """
    duplicates_df = materialize(
        df.dropna(subset=_POINT_COLUMNS)
        .groupBy(*((col(name) + 0.0).alias(name) for name in _POINT_COLUMNS))
        .agg(
            count("*").alias("n_rows"),
            F.min(id_column).alias("first_id"),
            count_distinct(key).alias("n_keys"),
        )
        .filter("n_rows > 1")
    )
    reported_df = (
        duplicates_df.orderBy(_POINT_COLUMNS)
        .limit(report_limit)
        .selectExpr("first_id", "true AS listed")
    )
    flagged_df = duplicates_df.join(broadcast(reported_df), "first_id", "left")
    return flagged_df.select(
        *duplicates_df.columns, isnotnull("listed").alias("in_report")
    )


def find_duplicate_rounded_points(
    df: DataFrame, id_column: str, decimals: int
) -> DataFrame:
    """Return points that are duplicates after rounding, with n_rows, n_exact_points and first_id.

    Coordinates are returned as the integers lat_steps and lon_steps, scaled by ``10**decimals``.
    """

    def quantize(name: str) -> Column:
        # The cast uses the shortest decimal representation, so a trailing 5 is an exact tie.
        rounded = col(name).cast(f"decimal({decimals + 3}, {decimals})")
        return (rounded * 10**decimals).cast("bigint").alias(f"{name}_steps")

    return (
        distinct_points(df, id_column)
        .groupBy(*map(quantize, _POINT_COLUMNS))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_exact_points"),
            F.min("id").alias("first_id"),
        )
        .filter("n_rows > 1")
    )


def find_moved_points(
    old_df: DataFrame, new_df: DataFrame, key: str, limit_km: float
) -> DataFrame:
    """Return keys whose point moved more than ``limit_km``, with their _old and _new columns."""
    old_points_df = add_column_suffix(filter_valid_coordinates(old_df), "_old", [key])
    new_points_df = add_column_suffix(filter_valid_coordinates(new_df), "_new", [key])
    return (
        old_points_df.join(new_points_df, key)
        .filter("lat_old != lat_new OR lon_old != lon_new")
        .withColumn(
            "distance_km", distance_km("lat_old", "lon_old", "lat_new", "lon_new")
        )
        .filter(col("distance_km") > limit_km)
    )


def find_group_location_outliers(
    df: DataFrame, by: Sequence[str], limit_km: float, min_rows: int = 10
) -> DataFrame:
    """Return rows with valid coordinates more than ``limit_km`` from their group's exact median.

    Adds centre_lat, centre_lon, n_group_rows and distance_km. Groups with fewer than ``min_rows``
    valid points are skipped.
    """
    df = materialize(filter_valid_coordinates(df))
    unpivoted_df = unpivot_columns(df, ["lat", "lon"], by)
    medians_df = exact_quantiles(unpivoted_df, by, {"median": 0.5})

    def pivot_median(name: str) -> Column:
        return F.max(when(col("column_name") == name, col("median"))).alias(
            f"centre_{name}"
        )

    centres_df = (
        medians_df.filter(col("n_values") >= min_rows)
        .groupBy(*by)
        .agg(
            pivot_median("lat"),
            pivot_median("lon"),
            F.max("n_values").alias("n_group_rows"),
        )
    )
    return (
        skew_join(df, centres_df, by, "n_group_rows")
        .withColumn(
            "distance_km", distance_km("lat", "lon", "centre_lat", "centre_lon")
        )
        .filter(col("distance_km") > limit_km)
    )
