"""Geospatial distance joins, implemented as equi-joins on grid cells.

The grids use 3D Cartesian coordinates rather than latitude and longitude, so the poles and the
antimeridian need no special handling. Chord distance gives the same ordering as great-circle
distance and is much cheaper to compare.
"""

import math
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    conv,
    count,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    min_by,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tablegate.functions.geo import (
    EARTH_RADIUS_KM,
    WORLD_BOUNDS,
    distance_km,
    to_cartesian_km,
)
from tablegate.operators.components import connected_components, with_component
from tablegate.operators.ordering import with_range_bucket
from tablegate.operators.skew import skew_join, add_column_suffix, tiled_join
from tablegate.sources.workspace import materialize

# Maximum number of range searches to broadcast. Each one covers at most eight grid cells.
MAX_BROADCAST_SEARCHES = 100_000

_AXES = ("x", "y", "z")
_PATCH_COLUMNS = ["patch_x", "patch_y", "patch_z"]
_ROUNDING_TOLERANCE_KM = 1e-11


def filter_valid_coordinates(rows: DataFrame) -> DataFrame:
    """Keep rows with a valid lat and lon, normalizing -0.0 to 0.0."""
    valid_rows = rows.filter(WORLD_BOUNDS.holds())
    return valid_rows.withColumns({name: col(name) + 0.0 for name in ("lat", "lon")})


def distinct_points(rows: DataFrame, id_column: str) -> DataFrame:
    """Return one row per location with ``n_rows``, min ``id``, max id (``last_id``) and x, y, z."""
    points = filter_valid_coordinates(rows).groupBy("lat", "lon")
    return points.agg(
        F.min(id_column).alias("id"),
        F.max(id_column).alias("last_id"),
        count("*").alias("n_rows"),
    ).withColumns(to_cartesian_km())


def find_pairs_within_radius(
    rows: DataFrame, id_column: str, radius_km: float
) -> DataFrame:
    """Find all pairs of distinct points at most ``radius_km`` apart.

    Rows are deduplicated by location first, so a heavily repeated point increases ``n_row_pairs``
    but not the cost of the join.
    """
    points = materialize(distinct_points(rows, id_column).drop("last_id"))
    reach = _chord_km(radius_km) + _ROUNDING_TOLERANCE_KM
    cell_size = 5 * reach
    in_range = (col("id_a") < col("id_b")) & (_squared_chord() <= reach**2)
    pairs = tiled_join(
        add_column_suffix(_with_grid_cell(points, cell_size), "_a", ["cell"]),
        add_column_suffix(
            _explode_nearby_cells(points, reach, cell_size), "_b", ["cell"]
        ),
        "cell",
        in_range,
    )
    return pairs.select(
        "id_a",
        "id_b",
        _pair_distance().alias("distance_km"),
        (col("n_rows_a") * col("n_rows_b")).alias("n_row_pairs"),
    ).filter(col("distance_km") <= radius_km)


def nearest_neighbours(rows: DataFrame, id_column: str) -> DataFrame:
    """Return the exact ``nearest_id`` and ``distance_km`` for each row with valid coordinates.

    A point's neighbours on a Z-order curve give an upper bound on its nearest-neighbour distance.
    The point then searches a grid whose cell size is close to that bound, so dense areas use small
    cells and sparse areas use large ones, all in one join. Any one cell can contain only a few
    points that are isolated at its scale.
    """
    at_pole = F.abs("lat") == 90
    rows = filter_valid_coordinates(rows.select(id_column, "lat", "lon"))
    rows = rows.withColumn("lon", when(at_pole, 0.0).otherwise(col("lon")))
    points = materialize(
        distinct_points(rows, id_column).withColumn("curve", _z_order())
    )

    shared_points = points.filter("n_rows > 1").select(
        "lat", "lon", "id", "last_id", "n_rows"
    )
    colocated_id = when(col("_row") == col("id"), col("last_id")).otherwise(col("id"))
    colocated = skew_join(
        rows.toDF("_row", "lat", "lon"), shared_points, ["lat", "lon"], "n_rows"
    )

    # Every search matches its own point, so a point with no neighbours still gets an output row.
    neighbour_distance = when(col("id_a") != col("id_b"), _pair_distance())
    singleton_matches = (
        _find_points_in_range(points, materialize(_build_search_bounds(points)))
        .select("id_a", "id_b", neighbour_distance.alias("distance"))
        .groupBy("id_b")
        .agg(min_by("id_a", "distance"), F.min("distance"))
    )
    matches = singleton_matches.union(colocated.select("_row", colocated_id, lit(0.0)))
    return matches.toDF(id_column, "nearest_id", "distance_km")


def _build_search_bounds(points: DataFrame) -> DataFrame:
    """Compute the search radius (``reach``) and cell size (``side``) for each single-row point.

    The radius is large enough to include another point, if there is one.
    """
    window = Window.partitionBy("slab").orderBy("curve", "lat", "lon")

    def squared_distance(offset: int) -> Column:
        return sum((lag(axis, offset).over(window) - col(axis)) ** 2 for axis in _AXES)

    bound = sqrt(
        least(squared_distance(1), squared_distance(-1), lit(4 * EARTH_RADIUS_KM**2))
    )
    return (
        with_range_bucket(points, ["curve"])
        .withColumn("reach", bound + _ROUNDING_TOLERANCE_KM)
        .filter("n_rows = 1")
        .select("id", "lat", "lon", *_AXES, "reach")
        .withColumn("side", F.pow(4.0, ceil(log(4.0, col("reach") * 2))))
    )


def _find_points_in_range(points: DataFrame, searches: DataFrame) -> DataFrame:
    """Join each search (suffix _b) to the points (suffix _a) within its radius.

    Most grid resolutions have few searches. Those searches are broadcast to avoid shuffling all
    points again for each resolution; the heavily used resolutions go through a shuffle join.
    """
    grid_counts = sorted(
        searches.groupBy("side").count().collect(), key=lambda row: row["count"]
    )
    running_totals = accumulate(row["count"] for row in grid_counts)
    n_broadcast = sum(total <= MAX_BROADCAST_SEARCHES for total in running_totals)
    sizes = [row["side"] for row in grid_counts]
    in_range = _squared_chord() <= col("reach_b") ** 2

    def build_inputs(cell_sizes: list[float]) -> tuple[DataFrame, DataFrame]:
        grids = explode(lit(cell_sizes).cast("array<double>")).alias("side")
        targets = _with_grid_cell(
            points.select("id", "lat", "lon", *_AXES, grids), col("side")
        )
        grid_searches = searches.filter(col("side").isin(cell_sizes))
        probes = _explode_nearby_cells(grid_searches, col("reach"), col("side"))
        return (
            add_column_suffix(targets.drop("side"), "_a", ["cell"]),
            add_column_suffix(probes.drop("side"), "_b", ["cell"]),
        )

    targets, probes = build_inputs(sizes[:n_broadcast])
    pairs = targets.join(broadcast(probes), "cell").filter(in_range)
    if sizes[n_broadcast:]:
        pairs = pairs.unionByName(
            tiled_join(*build_inputs(sizes[n_broadcast:]), "cell", in_range)
        )
    return pairs


def cluster_sites(rows: DataFrame, id_column: str, radius_km: float) -> DataFrame:
    """Cluster rows by single linkage within ``radius_km``, returning site_id, n_rows and n_points.

    Points are grouped into patches: grid cells small enough that all their points are within the
    radius of each other. The join runs on patches, which have a bounded number of neighbours
    regardless of point density. Individual points are compared only when two patches may be in
    range and are not already in the same connected component.
    """
    reach = _chord_km(radius_km)
    patch_size = reach / math.sqrt(3)
    patch_keys = {
        name: floor(col(axis) / patch_size) for name, axis in zip(_PATCH_COLUMNS, _AXES)
    }
    points = distinct_points(rows, id_column).withColumns(patch_keys)
    patches = materialize(
        points.groupBy(_PATCH_COLUMNS).agg(
            F.min("id").alias("id"),
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_points"),
            *(min_by(axis, "id").alias(axis) for axis in _AXES),
            struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
            struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
        )
    )

    bounding_boxes = patches.select("id", *_AXES, "low", "high")
    targets = _with_grid_cell(bounding_boxes, 8 * reach)
    probes = _explode_nearby_cells(bounding_boxes, reach + 2 * patch_size, 8 * reach)
    boxes_in_range = (
        _squared_box_distance("low_a", "high_a", "low_b", "high_b") <= reach**2
    )
    neighbours = materialize(
        add_column_suffix(targets, "_a", ["cell"])
        .hint("merge")
        .join(add_column_suffix(probes, "_b", ["cell"]), "cell")
        .filter((col("id_a") < col("id_b")) & boxes_in_range)
        .select("id_a", "id_b", (_squared_chord() <= reach**2).alias("linked"))
    )

    labels = connected_components(neighbours.filter("linked"))
    candidates = materialize(
        _filter_cross_component_pairs(neighbours.filter("NOT linked"), labels)
    )
    if not candidates.isEmpty():
        confirmed = _filter_connected_patches(candidates, patches, points, reach)
        labels = connected_components(confirmed.union(labels))
    return (
        with_component(patches, "id", labels)
        .groupBy("component")
        .agg(
            F.min("id").alias("site_id"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_points").alias("n_points"),
        )
        .drop("component")
    )


def _filter_cross_component_pairs(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = with_component(pairs, "id_a", labels).withColumnRenamed(
        "component", "first"
    )
    return (
        with_component(labelled, "id_b", labels)
        .filter("component != first")
        .select("id_a", "id_b")
    )


def _filter_connected_patches(
    pairs: DataFrame, patches: DataFrame, points: DataFrame, reach: float
) -> DataFrame:
    """Keep the patch pairs in which a point of one is within ``reach`` of a point of the other."""
    edges = pairs.toDF("own", "id").union(pairs.select("id_b", "id_a"))
    adjacency = (
        edges.join(patches, "id")
        .groupBy(col("own").alias("id"))
        .agg(collect_list(struct("id", "low", "high")).alias("partners"))
        .join(patches.select("id", "n_points", *_PATCH_COLUMNS), "id")
    )
    boundary_points = (
        skew_join(
            points.select(*_PATCH_COLUMNS, *_AXES),
            adjacency,
            _PATCH_COLUMNS,
            "n_points",
        )
        .select(
            "id",
            *_AXES,
            struct(*_AXES).alias("at"),
            explode("partners").alias("partner"),
        )
        .filter(
            _squared_box_distance("at", "at", "partner.low", "partner.high") <= reach**2
        )
        .select("id", col("partner.id").alias("partner"), *_AXES)
        .withColumn("pair", xxhash64(least("id", "partner"), greatest("id", "partner")))
    )
    boundary_points = materialize(boundary_points)
    same_pair = (col("id_a") == col("partner_b")) & (col("partner_a") == col("id_b"))
    return tiled_join(
        add_column_suffix(boundary_points.filter("id < partner"), "_a", ["pair"]),
        add_column_suffix(boundary_points.filter("id > partner"), "_b", ["pair"]),
        "pair",
        same_pair & (_squared_chord() <= reach**2),
        "left_semi",
    ).select("id_a", col("partner_a").alias("id_b"))


def _chord_km(arc_km: float) -> float:
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def _squared_chord() -> Column:
    return expr(" + ".join(f"({a}_a - {a}_b) * ({a}_a - {a}_b)" for a in _AXES))


def _squared_box_distance(low_a: str, high_a: str, low_b: str, high_b: str) -> Column:
    """Return the squared minimum distance between two bounding boxes, or 0 if they overlap."""
    gaps = (
        f"greatest(0, {low_a}.{a} - {high_b}.{a}, {low_b}.{a} - {high_a}.{a})"
        for a in _AXES
    )
    return expr(" + ".join(f"{gap} * {gap}" for gap in gaps))


def _pair_distance() -> Column:
    return distance_km("lat_a", "lon_a", "lat_b", "lon_b")


def _with_grid_cell(points: DataFrame, cell_size: Column | float) -> DataFrame:
    indexes = (floor(col(axis) / cell_size) for axis in _AXES)
    return points.withColumn("cell", xxhash64(lit(cell_size), *indexes))


def _explode_nearby_cells(
    points: DataFrame, reach: Column | float, cell_size: Column | float
) -> DataFrame:
    """Explode each point into one row per grid cell that is within ``reach`` on every axis."""

    def explode_axis(rows: DataFrame, axis: str) -> DataFrame:
        first = floor((col(axis) - reach) / cell_size)
        last = floor((col(axis) + reach) / cell_size)
        return rows.withColumn(f"_{axis}", explode(sequence(first, last)))

    cell = xxhash64(lit(cell_size), *(f"_{axis}" for axis in _AXES))
    return reduce(explode_axis, _AXES, points).select(
        *points.columns, cell.alias("cell")
    )


def _z_order() -> Column:
    """Return a point's Z-order (Morton) code, at a resolution of about a centimetre."""

    def spread_bits(column: str) -> Column:
        quantized = floor((col(column) + 180) * ((2**31 - 1) / 360))
        # Parsing the binary digits as base 4 inserts a zero bit between each pair of bits.
        return conv(F.bin(quantized), 4, 10).cast("bigint")

    return spread_bits("lat") * 2 + spread_bits("lon")
