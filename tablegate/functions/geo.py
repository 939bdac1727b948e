"""Geospatial expressions for bounding boxes, distances and coordinate conversion."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from tablegate.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude and longitude bounds in degrees. NaN is always out of bounds."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def holds_lat(self, lat: ColumnOrName = "lat") -> Column:
        return as_column(lat).between(self.lat_min, self.lat_max)

    def holds_lon(self, lon: ColumnOrName = "lon") -> Column:
        return as_column(lon).between(self.lon_min, self.lon_max)

    def holds(self, lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
        """Return true inside the box, false if either coordinate is out of bounds, otherwise null."""
        return self.holds_lat(lat) & self.holds_lon(lon)


WORLD_BOUNDS = BoundingBox(-90.0, 90.0, -180.0, 180.0)


def distance_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the great-circle distance in kilometres using the haversine formula."""
    lat_a, lon_a, lat_b, lon_b = map(as_column, (lat_a, lon_a, lat_b, lon_b))
    sin_lat = sin(radians(lat_b - lat_a) / 2)
    sin_lon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_lat * sin_lat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_lon * sin_lon
    )
    return asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine))) * (
        2 * EARTH_RADIUS_KM
    )


def to_cartesian_km(
    lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z, which are continuous at the poles and antimeridian."""
    lat = radians(as_column(lat))
    lon = radians(as_column(lon))
    xy_radius = cos(lat) * EARTH_RADIUS_KM
    return {
        "x": xy_radius * cos(lon),
        "y": xy_radius * sin(lon),
        "z": sin(lat) * EARTH_RADIUS_KM,
    }
