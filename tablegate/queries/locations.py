"""Geospatial jobs: coordinate ranges, outliers, duplicates and distances."""

from pyspark.sql import DataFrame, SparkSession

from tablegate.functions.numbers import is_finite
from tablegate.functions.text import folded, is_blank, without_white_space
from tablegate.operators import coordinates, spatial
from tablegate.operators.cells import unpivot_columns
from tablegate.operators.quantiles import approximate_fences, find_outlier_cells
from tablegate.plans.cleaning import predict_states_by_location
from tablegate.queries.tables import Tables
from tablegate.register import COORDINATES, PLAUSIBLE_BOX
from tablegate.sources.workspace import get_output_dir

# Points within this distance are treated as the same site.
_SITE_RADIUS_KM = 0.1


def coordinate_range_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify rows without plausible coordinates by severity, with a fix for swapped lat/lon."""
    return coordinates.outside_box(
        _load_release(spark, data_dir), PLAUSIBLE_BOX, keep=["row_id"]
    )


def coordinate_outliers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinates outside their state's IQR fences, computed from exact quartiles."""
    df = _load_release(spark, data_dir).filter("state_code IS NOT NULL")
    cells_df = unpivot_columns(df, COORDINATES, ["row_id", "state_code"]).filter(
        is_finite("value")
    )
    return find_outlier_cells(cells_df, ["state_code"]).selectExpr(
        "row_id",
        "column_name",
        "state_code",
        "value AS coordinate",
        "lower_fence",
        "upper_fence",
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lat and lon fences from approximate quartiles, with an exact count of outliers."""
    cells_df = unpivot_columns(_load_release(spark, data_dir), COORDINATES)
    return approximate_fences(cells_df.filter(is_finite("value")))


def repeated_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicate points and count the distinct unit codes at each."""
    code_key = without_white_space("unit_code")
    points_df = coordinates.repeated_points(
        _load_release(spark, data_dir), "row_id", code_key
    )
    return points_df.withColumnsRenamed(
        {"first_id": "first_row_id", "n_keys": "n_codes"}
    )


def repeated_locations_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate points after rounding coordinates to six decimal places."""
    points_df = coordinates.find_duplicate_rounded_points(
        _load_release(spark, data_dir), "row_id", decimals=6
    )
    return points_df.toDF(
        "lat_e6", "lon_e6", "n_rows", "n_exact_points", "first_row_id"
    )


def nearby_point_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of distinct points within 100 metres, which are likely duplicate records."""
    return spatial.find_pairs_within_radius(
        _load_release(spark, data_dir), "row_id", _SITE_RADIUS_KM
    )


def nearest_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each geocoded row's nearest neighbour and distance, to spot dense or isolated points."""
    return spatial.nearest_neighbours(_load_release(spark, data_dir), "row_id")


def site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of two or more rows, transitively linking points within 100 metres."""
    return spatial.cluster_sites(
        _load_release(spark, data_dir), "row_id", _SITE_RADIUS_KM
    ).filter("n_rows > 1")


def town_location_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows more than 100 km from the median point of their town."""
    town_key = ["state_code", "town"]
    valid_df = Tables(spark, data_dir).release.filter(
        ~is_blank("state_code") & ~is_blank("town")
    )
    df = valid_df.select(
        "row_id", *COORDINATES, *(folded(name).alias(name) for name in town_key)
    )
    return coordinates.find_group_location_outliers(
        df, town_key, limit_km=100
    ).selectExpr(
        "row_id",
        "centre_lat",
        "centre_lon",
        "distance_km",
        "n_group_rows AS n_town_rows",
    )


def moved_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities whose coordinates moved more than 1 km since the prior release."""
    tables = Tables(spark, data_dir, light=True)
    moved_df = coordinates.find_moved_points(
        tables.prior_release, tables.release, "row_id", limit_km=1
    )
    return moved_df.selectExpr(
        "row_id", "distance_km", "NOT town_old <=> town_new AS town_changed"
    )


def state_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the state of each geocoded row, using the prior release as training data."""
    tables = Tables(spark, data_dir, light=True)
    output = get_output_dir(spark, "state_agreement")
    return predict_states_by_location(
        tables.prior_release, tables.release, tables.rulebook, output
    )


def _load_release(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir, light=True).release
