"""Spatial joins on great-circle distance.

One side contains *points*: any rows with ``latitude`` and ``longitude``. The other contains
*sites*, created by :func:`as_sites`, each with its own radius.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hinterland.functions.columns import (
    ColumnOrName,
    as_column,
    with_pushdown_barrier,
    alias_columns,
)
from hinterland.functions.geo import haversine_km
from hinterland.operators import grid
from hinterland.operators.grid import CELL, POINT, SITE, TOLERANCE_KM
from hinterland.operators.joins import join_cells
from hinterland.runtime import Measured, materialize, ensure_measured


def as_sites(
    places: DataFrame,
    radius_km: ColumnOrName | float,
    *passthrough_cols: str,
    **aliased_cols: ColumnOrName
) -> DataFrame:
    """Convert places to sites with ``site_id``, ``site_lat``, ``site_lon`` and ``radius_km``.

    Places without valid coordinates are dropped. ``passthrough_cols`` and ``aliased_cols`` are
    carried through to the join output.
    """
    site_cols = alias_columns(
        site_id="geonameid", site_lat="latitude", site_lon="longitude"
    )
    radius = as_column(radius_km).cast("double").alias("radius_km")
    return grid.with_valid_position(places, SITE).select(
        *site_cols, radius, *SITE, *passthrough_cols, *alias_columns(**aliased_cols)
    )


def distance_to_site() -> Column:
    """Return the great-circle distance between the point and the site of a joined row."""
    return haversine_km("latitude", "longitude", "site_lat", "site_lon")


def find_pairs_within_radius(
    points: DataFrame,
    sites: DataFrame | Measured,
    max_km: Column | float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each point to every site whose radius covers it, and add ``distance_km``.

    No radius may exceed ``max_km``. The ``by`` columns are additional equi-join keys,
    and ``max_km`` may be an expression over those columns.
    """
    return (
        find_candidate_pairs(
            points, replicate_sites_to_cells(ensure_measured(sites), max_km), max_km, by
        )
        .drop(CELL, *POINT, *SITE)
        .withColumn("distance_km", with_pushdown_barrier(distance_to_site()))
        .filter(F.col("distance_km") <= F.col("radius_km"))
    )


def replicate_sites_to_cells(
    sites: Measured, max_km: Column | float, subdivisions: int = 1
) -> Measured:
    """Replicate each site to the cells of edge ``max_km / subdivisions`` its radius intersects."""
    max_cells_per_site = (2 * subdivisions + 1) ** 3
    replicated = sites.derive(
        grid.explode_covering_cells(
            sites.frame, SITE, "radius_km", max_km / subdivisions
        ),
        max_cells_per_site,
    )
    # Most sites cover far fewer cells than the upper bound, so the actual size may allow a broadcast.
    should_materialize = sites.fits_broadcast and not replicated.fits_broadcast
    return materialize(replicated.frame) if should_materialize else replicated


def find_candidate_pairs(
    points: DataFrame,
    replicated_sites: Measured,
    max_km: Column | float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join points to the output of :func:`replicate_sites_to_cells`, filtering on chord distance.

    Each point maps to a single cell, so points are not replicated and each pair appears once.
    """
    return join_cells(
        grid.with_cell(points, max_km), replicated_sites, [*by, CELL]
    ).filter(grid.chord_km(POINT, SITE) <= F.col("radius_km") + TOLERANCE_KM)
