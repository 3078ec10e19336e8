"""Exact geospatial k-nearest-neighbour search without a cross join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    get,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
)

from stationlake.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    chord_distance_m,
    to_ecef,
    haversine_distance_m,
    z_order_key,
)
from stationlake.operators.combine import skew_safe_lookup, disable_broadcast
from stationlake.operators.dedupe import top_n_per_key
from stationlake.operators.segments import with_segments
from stationlake.sources.storage import materialize

_COORDINATE_COLUMNS = ["lat", "lon"]
# Distances that round to the same metre are ties, so pad the search radius to include them.
_TIE_MARGIN_M = 1.01
# 16 m cells cover the globe with 20 bits per axis; the next 20 bits order the points within a cell.
_CURVE_CELL_SIZES_M = {"curve_coarse": 2.0**4, "curve_fine": 2.0**-16}


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` nearest neighbours of each (id, lat, lon) point, ordered by distance in whole metres, then id.

    Returns (id, neighbour_rank, neighbour_id, distance_m). Algorithm:

    1. Group points with identical coordinates into one location. Each location is searched once, and only its
       ``k + 1`` lowest ids are neighbour candidates.
    2. Derive an upper bound on each location's search radius from the adjacent points on a Z-order curve.
    3. Join each location to the points in the grid cells that its radius overlaps, using a grid whose cell
       size is comparable to the radius.

    Points in a cell are contiguous on the curve, so only a few locations per cell can have a radius as large as
    the cell. Each point therefore joins to a bounded number of locations per grid level, even with spatial skew.
    """
    candidates = top_n_per_key(points, _COORDINATE_COLUMNS, ["id"], k + 1, "turn")
    points_with_radius = materialize(_with_search_radius(candidates, k), "search-radii")

    sort_columns = ["distance_m", "neighbour_id"]
    nearest_by_location = (
        top_n_per_key(
            _join_within_radius(points_with_radius),
            _COORDINATE_COLUMNS,
            sort_columns,
            k + 1,
            "turn",
        )
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(sort_array(collect_list(struct(*sort_columns))).alias("shortlist"))
    )
    neighbours = F.slice(
        F.filter("shortlist", lambda candidate: candidate["neighbour_id"] != col("id")),
        1,
        k,
    )
    return (
        skew_safe_lookup(points, nearest_by_location, _COORDINATE_COLUMNS)
        .select("id", posexplode(neighbours).alias("index", "near"))
        .select(
            "id",
            (col("index") + 1).alias("neighbour_rank"),
            "near.neighbour_id",
            "near.distance_m",
        )
    )


def _with_search_radius(candidates: DataFrame, k: int) -> DataFrame:
    """Add the ECEF ``position``, a ``radius_m`` covering at least ``k + 1`` points, and the matching grid ``level``."""
    position = col("position")
    indexed = candidates.withColumn(
        "position", to_ecef(col("lat"), col("lon"))
    ).withColumns(
        {
            name: z_order_key(position, cell_m)
            for name, cell_m in _CURVE_CELL_SIZES_M.items()
        }
    )
    curve_window = (
        Window.partitionBy("segment").orderBy(*_CURVE_CELL_SIZES_M).rowsBetween(-k, k)
    )
    distances = sort_array(
        transform("alongside", lambda other: chord_distance_m(position, other))
    )
    radius = coalesce(get(distances, k), lit(2.0 * EARTH_RADIUS_M)) + _TIE_MARGIN_M
    return (
        with_segments(indexed, list(_CURVE_CELL_SIZES_M))
        .withColumn("alongside", collect_list(position).over(curve_window))
        .select(*candidates.columns, position, radius.alias("radius_m"))
        .withColumn("level", ceil(log2(2 * col("radius_m"))).cast("int"))
    )


def _join_within_radius(points: DataFrame) -> DataFrame:
    """Join each location to the points within its search radius, returning (lat, lon, neighbour_id, distance_m)."""
    position = col("position")
    radius = col("radius_m")

    def cell_index(coordinate: Column) -> Column:
        return floor(coordinate / expr("shiftleft(1, level)"))

    # Cells are at least as wide as the search sphere, so it overlaps at most two cells per axis.
    query_cells = points.filter(col("turn") == 1)
    for axis in AXES:
        cell_range = sequence(
            cell_index(position[axis] - radius), cell_index(position[axis] + radius)
        )
        query_cells = query_cells.withColumn(axis, explode(cell_range))

    levels_in_use = points.agg(collect_set("level")).scalar()
    candidate_cells = points.withColumn("level", explode(levels_in_use)).select(
        "level",
        *(cell_index(position[axis]).alias(axis) for axis in AXES),
        *(
            col(name).alias(f"neighbour_{name}")
            for name in ("id", *_COORDINATE_COLUMNS, "position")
        ),
    )
    distance = haversine_distance_m(
        col("lat"), col("lon"), col("neighbour_lat"), col("neighbour_lon")
    )
    return (
        query_cells.join(disable_broadcast(candidate_cells), ["level", *AXES])
        .filter(chord_distance_m(position, col("neighbour_position")) <= radius)
        .select(
            *_COORDINATE_COLUMNS,
            "neighbour_id",
            F.round(distance).cast("bigint").alias("distance_m"),
        )
    )
