"""Check for missing, out-of-bounds, default-looking, duplicate and outlier coordinates."""

from collections.abc import Iterator
from dataclasses import astuple, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from tablegate.checks.dataset import Dataset
from tablegate.checks.rules import (
    INFO_GRADE,
    Grade,
    HeaderCountRule,
    Key,
    KeyRule,
    OutlierRule,
    RowRule,
    Rule,
    TableRule,
)
from tablegate.operators.ranking import collect_smallest
from tablegate.rulebook import Rulebook, Settings

_MAX_REPORTED_VALUES = 5
_MAX_REPORTED_POINTS = 10


def rules(data: Dataset, rulebook: Rulebook) -> Iterator[Rule]:
    no_coords_kwargs = {
        "name": "no_coordinates",
        "grades": [INFO_GRADE],
        "message": "the table has no coordinate columns",
    }
    if not data.has(data.lat, data.lon):
        yield TableRule(**no_coords_kwargs, aggregate=lit(1))
        return
    coord_cols = [data.lat, data.lon]
    if data.lacking:
        yield HeaderCountRule(
            **no_coords_kwargs, count=arrays_overlap(data.lacking, lit(coord_cols))
        )
    yield from (
        replace(rule, needs=coord_cols)
        for rule in _coordinate_rules(data, rulebook.settings)
    )


def _coordinate_rules(data: Dataset, settings: Settings) -> Iterator[Rule]:
    lat = data.number(data.lat)
    lon = data.number(data.lon)
    is_lat_missing = data.is_missing(data.lat)
    is_lon_missing = data.is_missing(data.lon)
    is_incomplete = is_lat_missing | is_lon_missing
    yield RowRule(
        name="missing_coordinates",
        grades=[Grade("warning", "MAJOR", above_share=0.05), Grade("warning", "MINOR")],
        message="{n} rows lack a coordinate",
        broken=is_incomplete,
        details=_missing_coordinate_stats(
            count_if(is_lat_missing), count_if(is_lon_missing)
        ),
        samples=50,
    )
    yield RowRule(
        name="out_of_bounds",
        grades=[Grade("error", "MAJOR", above=10), Grade("error", "MINOR")],
        message="{n} points lie outside the national box",
        broken=~is_incomplete & ~settings.box.holds(lat, lon).eqNullSafe(True),
        details=struct(
            *_outside(data, "lat", lat, ~is_incomplete & ~settings.box.holds_lat(lat)),
            *_outside(data, "lon", lon, ~is_incomplete & ~settings.box.holds_lon(lon)),
        ),
        samples=50,
        expected=[str(bound) for bound in astuple(settings.box)],
    )
    yield RowRule(
        name="whole_degrees",
        grades=[Grade("error", "MINOR")],
        message="{n} points are given in whole degrees, as defaults like (0, 0) are",
        broken=(lat % 1 == 0) & (lon % 1 == 0),
        value=concat_ws(", ", lat, lon),
        samples=30,
    )

    decimals = settings.point_decimals
    point = (
        [lat, lon]
        if decimals is None
        else [F.round(lat, decimals), F.round(lon, decimals)]
    )
    if settings.report_repeated_points:
        yield KeyRule.repeats(
            Key(point, applies=~is_incomplete & lat.isNotNull() & lon.isNotNull()),
            name="repeated_points",
            grades=[INFO_GRADE],
            message="{n} rows share their point with another row",
            top_keys=0,
            first_keys=_MAX_REPORTED_POINTS,
        )
    yield OutlierRule(
        name="outliers",
        grades=[Grade("warning", "MINOR")],
        message="{n} rows have a coordinate far outside the interquartile range",
        values={"lat": lat, "lon": lon},
        factor=settings.outlier_factor,
        min_values=settings.outlier_min_values,
        samples=30,
    )


def _outside(
    data: Dataset, axis: str, value: Column, is_out_of_bounds: Column
) -> Iterator[Column]:
    """Yield the out-of-bounds count for one axis and, for a single table, the first few values."""
    yield count_if(is_out_of_bounds).alias(f"n_{axis}_outside")
    if not data.by:
        sample = when(is_out_of_bounds, struct(data.row_id, value.alias("value")))
        yield collect_smallest(sample, _MAX_REPORTED_VALUES)["value"].alias(
            f"first_{axis}s"
        )


def _missing_coordinate_stats(n_missing_lat: Column, n_missing_lon: Column) -> Column:
    """Return the missing count per axis and the percentage of all coordinate values missing."""
    missing_percent = try_divide(100 * (n_missing_lat + n_missing_lon), 2 * count("*"))
    counts = n_missing_lat.alias("n_without_lat"), n_missing_lon.alias("n_without_lon")
    return struct(*counts, missing_percent.alias("missing_percent"))
