"""Build map polygons for the catchments of a growth run.

Catchments interlock, because a point stays assigned to the first hub that reached it, so hulls
would overlap. The map is divided into quadtree tiles instead, and each tile has one owner:

* a tile whose places all belong to one catchment is assigned to that catchment;
* a tile with places from several catchments is subdivided until they are separated. If it is still
  mixed at the smallest size, it is split midway between their exact coordinates;
* an empty tile within ``MARGIN_KM`` of a place is assigned to that place's catchment;
* any other empty tile is assigned to the best hub for a place at its centre, if there is one.

A tile is ``(shift, x, y)``: a square of ``2 ** shift`` units whose corner is at ``x << shift``
units east of longitude -180 and ``y << shift`` units north of the south pole.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns, total
from hinterland.functions.geo import (
    EARTH_RADIUS_KM,
    vector_to_lat_lon,
    is_located,
    to_unit_vector,
)
from hinterland.functions.polygons import corners_to_wkt
from hinterland.operators.assignment import best_hubs
from hinterland.operators.growth import Catchments
from hinterland.operators.joins import join_lookup
from hinterland.runtime import materialize, union_all

MARGIN_KM = 3.0
# A power of two, so that tile edges are exact. Such a tile is under 5 km across, so a place's
# margin never extends more than 10 km from it.
TILE_DEGREES = 2.0**-5
# Number of quadtree levels between a full-size tile and the smallest, which is about 20 cm wide.
FULL_TILE_SHIFT = 14

_UNIT_DEGREES = TILE_DEGREES / 2**FULL_TILE_SHIFT
_HALF_DIAGONAL_KM = EARTH_RADIUS_KM * math.radians(TILE_DEGREES) / math.sqrt(2)
_TILE_KEY = ["shift", "x", "y"]


def catchment_outlines(run: Catchments) -> DataFrame:
    """Build a WKT multipolygon per catchment that contains its places and overlaps no other.

    It also covers all area within ``MARGIN_KM`` of those places that is over 10 km from the places
    of other catchments. Shapes are split at the antimeridian. Where places of different catchments
    share coordinates, the lowest hub id owns the position and the others count their places there
    as ``places_outside``. A catchment left with no area has an empty ``outline``.
    """
    if run.by:
        raise ValueError(
            "outlines need a run whose catchments all compete with each other"
        )
    positions = materialize(_aggregate_positions(run)).frame
    place_counts = positions.groupBy("metro_id").agg(
        F.sum("count").alias("places"),
        total(F.when(~F.col("is_held"), F.col("count"))).alias("places_outside"),
    )
    hub_names = run.seeds.frame.select(F.col("geonameid").alias("metro_id"), "name")
    shapes = _dissolve(_build_owned_boxes(run, positions.filter("is_held")))
    outline = corners_to_wkt(F.coalesce("corners", F.array()))
    catchments = hub_names.join(place_counts, "metro_id").join(
        shapes, "metro_id", "left"
    )
    return (
        catchments.fillna(0, ["area_km2"])
        .withColumn("outline", outline)
        .drop("corners")
    )


def _normalize_coordinates() -> list[Column]:
    """Return ``lat`` and ``lon`` wrapped into their valid ranges.

    Only positions beyond a pole are subject to rounding error.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    wrapped_lon = F.when(F.abs(lon) > 180, lon - 360 * F.rint(lon / 360)).otherwise(lon)
    return [
        F.when(F.abs(lat) > 90, pole_wrapped).otherwise(default).alias(name)
        for pole_wrapped, default, name in zip(
            vector_to_lat_lon(*to_unit_vector()), (lat, wrapped_lon), ("lat", "lon")
        )
    ]


def _aggregate_positions(run: Catchments) -> DataFrame:
    """Count places per catchment and position, and add the indices of the smallest tile.

    ``is_held`` marks the catchment that owns the position: the one with the lowest ``metro_id``.
    """
    hubs = run.seeds.frame.filter(is_located()).select(
        *alias_columns(metro_id="geonameid"), *_normalize_coordinates()
    )
    points = run.points.join(run.assignments, "geonameid").select(
        "metro_id", *_normalize_coordinates()
    )

    def to_tile_index(column: str, extent_degrees: int) -> Column:
        num_units = round(extent_degrees / _UNIT_DEGREES)
        return F.least(
            F.floor(F.col(column) / _UNIT_DEGREES) + num_units // 2,
            F.lit(num_units - 1),
        )

    is_owner = F.col("metro_id") == F.min("metro_id").over(
        Window.partitionBy("lat", "lon")
    )
    counts = hubs.unionByName(points).groupBy("metro_id", "lat", "lon").count()
    return counts.withColumns(
        {
            "x": to_tile_index("lon", 360),
            "y": to_tile_index("lat", 180),
            "is_held": is_owner,
        }
    )


def _build_owned_boxes(run: Catchments, positions: DataFrame) -> DataFrame:
    """Build disjoint boxes in degrees, each with the ``metro_id`` of its owner."""
    hubs = materialize(
        run.hubs.select("geonameid", "latitude", "longitude", "radius_km")
    )
    full_tiles = materialize(_compute_tile_occupancy(positions, [FULL_TILE_SHIFT]))
    mixed_tiles = full_tiles.frame.filter("is_mixed").select(
        *alias_columns(whole_x="x", whole_y="y")
    )
    tiled_positions = positions.withColumns(
        {f"whole_{axis}": F.shiftright(axis, FULL_TILE_SHIFT) for axis in "xy"}
    )
    mixed_positions = join_lookup(
        tiled_positions,
        full_tiles.derive(mixed_tiles),
        mixed_tiles.columns,
        "left_semi",
    )
    occupied = full_tiles.frame.unionByName(
        materialize(
            _compute_tile_occupancy(mixed_positions, range(FULL_TILE_SHIFT))
        ).frame
    )

    buffer_tiles = _rasterize_circles(positions, F.lit(MARGIN_KM + _HALF_DIAGONAL_KM))
    margin_tiles = materialize(
        buffer_tiles.join(full_tiles.frame, _TILE_KEY, "left_anti")
    ).frame

    circles = hubs.frame.filter(is_located()).select(
        "*", *_normalize_coordinates(), *alias_columns(metro_id="geonameid")
    )
    splittable = occupied.filter("is_mixed AND shift > 0")
    quadrants = splittable.selectExpr("*", "explode(sequence(0, 3)) AS n")
    candidates = (
        _rasterize_circles(circles, F.col("radius_km"))
        .select(*_TILE_KEY)
        .unionByName(
            quadrants.selectExpr(
                "shift - 1 AS shift", "2 * x + n % 2 AS x", "2 * y + n DIV 2 AS y"
            )
        )
    )
    covered_tiles = occupied.select(*_TILE_KEY).unionByName(
        margin_tiles.select(*_TILE_KEY)
    )
    empty_tiles = candidates.join(covered_tiles, _TILE_KEY, "left_anti").select(
        F.struct(*_TILE_KEY).alias("tile"),
        *alias_columns(
            latitude=_index_to_degrees("y + 0.5D") - 90,
            longitude=_index_to_degrees("x + 0.5D") - 180,
        ),
    )
    assigned_tiles = best_hubs(empty_tiles, hubs, run.model, key="tile").select(
        "tile.*", "metro_id"
    )

    # Below full size, keep only single-owner tiles whose parent tile is mixed.
    mixed_parents = occupied.filter("is_mixed").selectExpr(
        "shift - 1 AS shift", "x AS up_x", "y AS up_y"
    )
    leaf_tiles = (
        occupied.filter("NOT is_mixed")
        .withColumns({f"up_{axis}": F.shiftright(axis, 1) for axis in "xy"})
        .join(mixed_parents, mixed_parents.columns, "left_semi")
    )
    owned_tiles = (
        assigned_tiles,
        margin_tiles,
        full_tiles.frame.filter("NOT is_mixed"),
        leaf_tiles,
    )
    boxes = union_all(
        tiles.select("metro_id", *_tile_bounds()) for tiles in owned_tiles
    )
    smallest_mixed = occupied.filter("is_mixed AND shift = 0").select(*_TILE_KEY)
    return boxes.unionByName(
        _split_tiles_by_position(positions.join(smallest_mixed, ["x", "y"]))
    )


def _index_to_degrees(index: str) -> Column:
    return F.expr(f"({index}) * shiftleft(1, shift)") * _UNIT_DEGREES


def _tile_bounds() -> list[Column]:
    return alias_columns(
        west=_index_to_degrees("x") - 180,
        east=_index_to_degrees("x + 1") - 180,
        south=_index_to_degrees("y") - 90,
        north=_index_to_degrees("y + 1") - 90,
    )


def _split_tiles_by_position(positions: DataFrame) -> DataFrame:
    """Split each tile into one box per position: into strips by longitude, then by latitude."""

    def midpoint(low: Column, high: Column) -> Column:
        middle = (low + high) / 2
        return F.when(middle == low, high).otherwise(middle)

    def split_along_axis(
        df: DataFrame, keys: list[str], axis: str, low: str, high: str
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(axis)
        current = F.col(axis)
        previous = F.lag(current).over(window)
        following = F.lead(current).over(window)
        edges = {low: midpoint(previous, current), high: midpoint(current, following)}
        return df.withColumns(
            {name: F.coalesce(edge, name) for name, edge in edges.items()}
        )

    strip_keys = ["x", "y", "lon"]
    strips = split_along_axis(
        positions.select(*strip_keys, *_tile_bounds()).distinct(),
        ["x", "y"],
        "lon",
        "west",
        "east",
    )
    boxes = split_along_axis(
        positions.join(strips, strip_keys), strip_keys, "lat", "south", "north"
    )
    return boxes.select("metro_id", "west", "east", "south", "north")


def _compute_tile_occupancy(
    positions: DataFrame, shifts: range | list[int]
) -> DataFrame:
    """Return the occupied tiles of the given sizes, each with its lowest ``metro_id``.

    ``is_mixed`` marks tiles that contain more than one catchment.
    """
    return (
        positions.withColumn("shift", F.explode(F.lit(list(shifts))))
        .groupBy(
            "shift", *(F.expr(f"shiftright({axis}, shift) AS {axis}") for axis in "xy")
        )
        .agg(
            *alias_columns(
                metro_id=F.min("metro_id"),
                is_mixed=F.min("metro_id") != F.max("metro_id"),
            )
        )
    )


def _rasterize_circles(circles: DataFrame, radius_km: Column) -> DataFrame:
    """Return full-size tiles whose centre may lie in a circle, with the lowest such ``metro_id``.

    Each circle becomes one span of tiles per grid row, and identical spans are deduplicated before
    being exploded.
    """
    angular_radius = radius_km / EARTH_RADIUS_KM
    num_columns = round(360 / TILE_DEGREES)

    def index_bounds(centre: Column, half_width: Column) -> list[Column]:
        return [
            F.floor((centre + sign * F.degrees(half_width)) / TILE_DEGREES)
            for sign in (-1, 1)
        ]

    centre_lat = F.radians("lat")
    row_lat = F.radians((F.col("y") + 0.5) * TILE_DEGREES - 90)
    cosine = F.try_divide(
        F.cos(angular_radius) - F.sin(centre_lat) * F.sin(row_lat),
        F.cos(centre_lat) * F.cos(row_lat),
    )
    half_width = F.acos(F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0)))
    first_x, last_x = index_bounds(
        F.when(cosine > -1, F.col("lon")).otherwise(0) + 180, half_width
    )
    owner = F.min("metro_id").alias("metro_id")
    return (
        circles.withColumn(
            "y", F.explode(F.sequence(*index_bounds(F.col("lat") + 90, angular_radius)))
        )
        .filter(F.col("y").between(0, num_columns // 2 - 1))
        .groupBy("y", *alias_columns(first=first_x, last=last_x))
        .agg(owner)
        .withColumn("x", F.explode(F.sequence("first", "last")))
        .groupBy(F.pmod("x", F.lit(num_columns)).alias("x"), "y")
        .agg(owner)
        .withColumn("shift", F.lit(FULL_TILE_SHIFT))
    )


def _dissolve(boxes: DataFrame) -> DataFrame:
    """Merge each owner's boxes, collecting only the ``corners`` of its outline into one row."""
    height_sql = "2 * cos(radians(north + south) / 2) * sin(radians(north - south) / 2)"
    area = F.expr(f"radians(east - west) * {height_sql}") * EARTH_RADIUS_KM**2
    corners_sql = (
        "stack(4, west, south, 1, east, north, 1, west, north, -1, east, south, -1)"
    )
    outline_corner = F.when(F.col("weight") != 0, F.array("lon", "lat", "weight"))
    return (
        boxes.selectExpr("*", f"{corners_sql} AS (lon, lat, weight)")
        .groupBy("metro_id", "lon", "lat")
        .agg(*alias_columns(weight=F.sum("weight"), area_km2=F.sum(area / 4)))
        .groupBy("metro_id")
        .agg(
            *alias_columns(
                area_km2=F.sum("area_km2"), corners=F.collect_list(outline_corner)
            )
        )
    )
