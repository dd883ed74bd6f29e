"""A 3D grid index that turns distance predicates into equi-joins.

Positions are Earth-centred Cartesian coordinates (x, y, z) in km, given as three column names or
SQL expressions. All points within r km of a place lie on a spherical cap, and therefore in one of
the few cubic cells covering that cap. The poles, the antimeridian and out-of-range coordinates need
no special handling.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hinterland.functions.columns import ColumnOrName, as_column
from hinterland.functions.geo import EARTH_RADIUS_KM, is_located

Position = Sequence[str]

CELL = "_cell"
POINT = ("_point_x", "_point_y", "_point_z")
SITE = ("_site_x", "_site_y", "_site_z")
BOX_LOW = ("_low_x", "_low_y", "_low_z")
BOX_HIGH = ("_high_x", "_high_y", "_high_z")

# Floating-point tolerance for pruning. Final matches are always decided by the exact distance.
TOLERANCE_KM = 1e-6


def to_cartesian(lat: str = "latitude", lon: str = "longitude") -> list[str]:
    """Return SQL expressions that convert latitude and longitude to Cartesian coordinates.

    Null coordinates are coalesced to 0, which keeps Spark from repeating the trigonometry inside
    inferred null checks. Callers filter out such rows by their coordinates or exact distance.
    """
    phi, lam = (f"radians(coalesce({name}, 0D))" for name in (lat, lon))
    unit_vector = f"cos({phi}) * cos({lam})", f"cos({phi}) * sin({lam})", f"sin({phi})"
    return [f"({axis} * {EARTH_RADIUS_KM}D)" for axis in unit_vector]


def with_position(
    df: DataFrame, axes: Sequence[str] = POINT, *lat_lon_columns: str
) -> DataFrame:
    """Add each row's position from :func:`to_cartesian` as the columns ``axes``."""
    return df.withColumns(dict(zip(axes, map(F.expr, to_cartesian(*lat_lon_columns)))))


def with_valid_position(df: DataFrame, axes: Sequence[str] = POINT) -> DataFrame:
    """Filter to rows with finite coordinates and add their position as the columns ``axes``."""
    return with_position(df.filter(is_located()), axes)


def with_cell(df: DataFrame, edge_km: Column | float) -> DataFrame:
    """Return the rows with valid coordinates and their ``CELL`` key, reusing existing ``POINT`` columns."""
    located = df if POINT[0] in df.columns else with_valid_position(df)
    return located.withColumn(CELL, cell_key(POINT, edge_km))


def cube_indices(axes: Position, edge_km: Column | float) -> list[Column]:
    """Return the three grid indices of the cube that contains a position."""
    return [F.floor(F.expr(axis) / edge_km) for axis in axes]


def cell_key(axes: Position, edge_km: Column | float) -> Column:
    """Return the join key of the cube that contains a position. Hash collisions only add candidates."""
    return F.xxhash64(*cube_indices(axes, edge_km))


def edge_for_diameter(diameter_km: float) -> float:
    """Return a cube edge length that bounds great-circle distances within a cube by ``diameter_km``."""
    half_angle = min(diameter_km / (2 * EARTH_RADIUS_KM), math.pi / 2)
    return 0.999 * 2 * EARTH_RADIUS_KM * math.sin(half_angle) / math.sqrt(3)


def explode_covering_cells(
    df: DataFrame,
    axes: Position,
    radius_km: ColumnOrName | float,
    edge_km: Column | float,
) -> DataFrame:
    """Explode each row into one row per ``CELL`` in the bounding box of its spherical cap.

    A cap is nearly flat, so its extent along an axis is its radius times the sine of the angle
    between its normal and that axis, plus a small correction for the Earth's curvature.
    """
    size_columns = {
        "_radius": F.greatest(as_column(radius_km), F.lit(0.0)),
        "_edge": F.lit(edge_km),
    }
    index_columns = ("_index_x", "_index_y", "_index_z")
    df = df.withColumns(size_columns)
    for axis, index in zip(axes, index_columns):
        axis_distance = _norm(other for other in axes if other != axis)
        extent = f"_radius * least(({axis_distance} + _radius / 2) / {EARTH_RADIUS_KM}D, 1) + {TOLERANCE_KM}D"
        first, last = (f"floor(({axis} {sign} ({extent})) / _edge)" for sign in "-+")
        df = df.selectExpr("*", f"explode(sequence({first}, {last})) AS {index}")
    return df.withColumn(CELL, F.xxhash64(*index_columns)).drop(
        *index_columns, *size_columns
    )


def chord_km(left: Position, right: Position) -> Column:
    """Return the Euclidean distance, a cheap lower bound on the great-circle distance."""
    return F.expr(_norm(f"({a} - {b})" for a, b in zip(left, right)))


def bounding_box(axes: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for a group's bounding box, as ``BOX_LOW`` and ``BOX_HIGH``."""
    return [
        *(F.expr(f"min({axis}) AS {name}") for axis, name in zip(axes, BOX_LOW)),
        *(F.expr(f"max({axis}) AS {name}") for axis, name in zip(axes, BOX_HIGH)),
    ]


def min_distance_to_box(axes: Position) -> Column:
    """Return the Euclidean distance to the nearest point of the row's bounding box, or 0 inside it."""
    bounds = zip(axes, BOX_LOW, BOX_HIGH)
    return F.expr(
        _norm(
            f"greatest({low} - {axis}, {axis} - {high}, 0D)"
            for axis, low, high in bounds
        )
    )


def max_distance_to_box(axes: Position) -> Column:
    """Return the Euclidean distance to the farthest corner of the row's bounding box."""
    bounds = zip(axes, BOX_LOW, BOX_HIGH)
    return F.expr(
        _norm(
            f"greatest({axis} - {low}, {high} - {axis})" for axis, low, high in bounds
        )
    )


def _norm(components: Iterable[str]) -> str:
    return (
        f"sqrt({' + '.join(f'{component} * {component}' for component in components)})"
    )
