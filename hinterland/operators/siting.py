"""Hub site selection: aggregate the population within reach of candidate sites."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns
from hinterland.functions.geo import EARTH_RADIUS_KM, chord_to_arc_km, haversine_km
from hinterland.model import DEFAULT_MODEL, CatchmentModel
from hinterland.operators import grid
from hinterland.operators.assignment import select_point_positions
from hinterland.operators.competition import find_uncovered_points
from hinterland.operators.crowding import SUBCELL, Level
from hinterland.operators.grid import CELL, POINT, SITE, TOLERANCE_KM
from hinterland.operators.joins import join_cells, join_lookup
from hinterland.operators.spatial import as_sites, distance_to_site
from hinterland.runtime import Measured, materialize, create_small_dataframe, union_all

# Voxels along each cell edge. This makes a cell up to three times as wide as the radii at its level.
VOXELS_PER_CELL = 24


def approx_population_in_reach(
    places: DataFrame, model: CatchmentModel = DEFAULT_MODEL, tolerance: float = 0.1
) -> DataFrame:
    """Estimate the population each inhabited place with valid coordinates would reach as a hub.

    The estimate is bounded by the exact totals for the radius scaled by ``1 - tolerance`` and
    ``1 + tolerance``. Places are pre-aggregated into voxels that are small relative to the radius,
    with one voxel size per doubling of the radius, so each place sums a bounded number of voxels
    regardless of local density.
    """
    max_level = math.floor(math.log2(model.max_km / model.min_km))

    # Chord length grows more slowly than arc length with distance, so the allowed error shrinks too.
    chord_slope = math.cos((1 + tolerance) * model.max_km / (2 * EARTH_RADIUS_KM))
    if tolerance <= 0 or chord_slope <= 0:
        raise ValueError(
            "need a positive tolerance and a reach well short of the antipode"
        )
    voxel_km = grid.edge_for_diameter(2 * tolerance * model.min_km * chord_slope)
    cell_km = F.expr(f"shiftleft({VOXELS_PER_CELL}L, level)") * voxel_km

    inhabited = grid.with_valid_position(places.filter(F.col("population") > 0))
    materialized = materialize(inhabited.select("geonameid", "population", *POINT))
    points = materialized.over_all_cores("geonameid").frame

    level = F.least(
        F.floor(F.log2(F.col("radius_km") / model.min_km)), F.lit(max_level)
    )
    chord_km = F.sin(F.col("radius_km") / (2 * EARTH_RADIUS_KM)) * (2 * EARTH_RADIUS_KM)
    candidates = points.select(
        "geonameid", *POINT, model.reach().alias("radius_km")
    ).withColumns({"level": level.cast("int"), "chord_km": chord_km})
    probes = grid.explode_covering_cells(candidates, POINT, "radius_km", cell_km)
    coarse_cells = probes.filter("level > 0").select("level", CELL).distinct()
    voxels = _aggregate_voxels(materialized.frame, voxel_km, max_level, coarse_cells)
    return (
        join_cells(probes, voxels, ["level", CELL])
        .filter(grid.chord_km(POINT, SITE) <= F.col("chord_km"))
        .groupBy("geonameid", "radius_km")
        .agg(F.sum("population").alias("pop_in_reach"))
    )


def _aggregate_voxels(
    points: DataFrame, base_voxel_km: float, max_level: int, coarse_cells: DataFrame
) -> DataFrame:
    """Sum population per voxel and ``level``, positioned at its points' bounding-box center.

    Few places have a large radius, so voxels above level 0 are built only for ``coarse_cells``.
    """
    indices = ("i", "j", "k")
    voxel_indices = alias_columns(
        **dict(zip(indices, grid.cube_indices(POINT, base_voxel_km)))
    )
    cell_indices = (
        F.expr(f"floor({index} / shiftleft({VOXELS_PER_CELL}L, level))")
        for index in indices
    )
    points_by_level = points.select(
        "population",
        *POINT,
        *voxel_indices,
        F.explode(F.lit(list(range(max_level + 1)))).alias("level"),
    ).withColumn(CELL, F.xxhash64(*cell_indices))
    required_cells = coarse_cells.withColumn("is_wanted", F.lit(True))
    center = ((F.min(axis) + F.max(axis)) / 2 for axis in POINT)
    return (
        join_lookup(points_by_level, required_cells, ["level", CELL], "left")
        .filter("level = 0 OR is_wanted")
        .groupBy(
            "level", CELL, *(F.expr(f"shiftright({index}, level)") for index in indices)
        )
        .agg(*alias_columns(population=F.sum("population"), **dict(zip(SITE, center))))
        .select("level", CELL, "population", *SITE)
    )


def select_new_hubs_greedily(
    places: DataFrame,
    model: CatchmentModel = DEFAULT_MODEL,
    num_hubs: int = 10,
    min_population: int = 20_000,
) -> DataFrame:
    """Greedily select new hubs, each time choosing the town that reaches the most uncovered people.

    Selecting a hub only changes the gains of overlapping candidates. Each iteration therefore
    takes the top candidates up to the first overlap and recomputes gains only for their neighbors.
    """
    points = select_point_positions(places, model)
    uncovered = find_uncovered_points(places, model)
    demand_by_position = uncovered.groupBy("latitude", "longitude").agg(
        *alias_columns(towns=F.count("*"), population=F.sum("population"))
    )
    demand = materialize(
        grid.with_valid_position(demand_by_position), least=F.min("population")
    )
    gains_are_monotonic = (demand.metrics["least"] or 0) >= 0

    candidates = as_sites(
        points.filter(F.col("population") >= min_population), model.reach()
    )
    gains = sum_demand_within_radius(candidates, demand, model.max_km)
    selected: list[Row] = []
    while len(selected) < num_hubs:
        gains = materialize(gains).frame
        ranked = gains.filter(F.col("population") > 0).orderBy(
            F.desc("population"), "site_id"
        )
        batch = _take_until_first_overlap(
            ranked.take(num_hubs - len(selected) if gains_are_monotonic else 1)
        )
        selected += batch
        if not batch or len(selected) == num_hubs:
            break
        demand = demand.derive(
            demand.frame.filter(~reduce(or_, map(_is_covered_by, batch)))
        )
        is_affected = reduce(or_, map(_may_overlap, batch))
        affected = gains.filter(is_affected).select(*candidates.columns)
        gains = gains.filter(~is_affected).unionByName(
            sum_demand_within_radius(affected, demand, model.max_km)
        )

    rows = [
        (rank, site.site_id, site.towns, site.population)
        for rank, site in enumerate(selected, 1)
    ]
    schema = "pick_no int, geonameid long, gained_towns long, gained_pop long"
    return create_small_dataframe(places.sparkSession, rows, schema)


def sum_demand_within_radius(
    sites: DataFrame, demand: Measured, max_km: float
) -> DataFrame:
    """Compute exact ``towns`` and ``population`` totals of the demand within each site's radius.

    Subcells of a dense cell that lie entirely inside the radius contribute one pre-aggregated row.
    Only boundary subcells are expanded, so the cost per site scales with perimeter, not area.
    """
    radius = F.col("radius_km")
    measures = ("towns", "population")
    sums = [F.sum(measure).alias(measure) for measure in measures]
    intersects_radius = grid.min_distance_to_box(SITE) <= radius + TOLERANCE_KM
    is_contained = (
        chord_to_arc_km(grid.max_distance_to_box(SITE) + TOLERANCE_KM) <= radius
    )
    is_within_radius = (grid.chord_km(POINT, SITE) <= radius + TOLERANCE_KM) & (
        distance_to_site() <= radius
    )

    level = Level.of(demand, POINT, max_km / 2)
    probes = grid.explode_covering_cells(sites, SITE, radius, level.edge_km)
    matches = [join_cells(probes, level.sparse_rows(), [CELL]).filter(is_within_radius)]
    while level.crowded_cells is not None:
        subcells, level = level.split(*sums)
        intersecting = materialize(
            join_cells(probes, subcells, [CELL]).filter(intersects_radius)
        ).frame
        probes = intersecting.filter(~is_contained).select(
            *sites.columns, F.col(SUBCELL).alias(CELL)
        )
        matches.append(intersecting.filter(is_contained))
        matches.append(
            join_cells(probes, level.sparse_rows(), [CELL]).filter(is_within_radius)
        )
    all_matches = union_all(df.select(*sites.columns, *measures) for df in matches)
    return all_matches.groupBy(*sites.columns).agg(*sums)


def _take_until_first_overlap(ranked_sites: Sequence[Row]) -> list[Row]:
    selected: list[Row] = []
    for site in ranked_sites:
        for other in selected:
            chord_km = math.dist(
                [site[axis] for axis in SITE], [other[axis] for axis in SITE]
            )
            if chord_km <= site.radius_km + other.radius_km + TOLERANCE_KM:
                return selected
        selected.append(site)
    return selected


def _is_covered_by(site: Row) -> Column:
    distance = haversine_km(
        "latitude", "longitude", F.lit(site.site_lat), F.lit(site.site_lon)
    )
    return distance <= site.radius_km


def _may_overlap(site: Row) -> Column:
    chord_km = grid.chord_km(SITE, [f"({site[axis]}D)" for axis in SITE])
    return chord_km <= F.col("radius_km") + (site.radius_km + TOLERANCE_KM)
