"""Analyse hub competition at the initial reach: overlaps, runners-up, shares and coverage gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns, size_sort_key
from hinterland.functions.coverage import OVERLAP_TOTALS_SCHEMA, common_totals
from hinterland.functions.geo import EARTH_RADIUS_KM, haversine_km, is_located
from hinterland.model import DEFAULT_MODEL, CatchmentModel
from hinterland.operators import grid
from hinterland.operators.assignment import (
    select_hub_positions,
    select_point_positions,
    radius_join,
)
from hinterland.operators.grid import CELL, POINT, SITE
from hinterland.operators.hub_search import HubSearch
from hinterland.operators.joins import join_lookup
from hinterland.operators.nearest import find_nearest_sites
from hinterland.operators.spatial import as_sites, find_pairs_within_radius
from hinterland.runtime import CELL_CAPACITY, ROWS_PER_TASK, materialize

# Approximate hub block size, as a multiple of the cell capacity. Each tile pairs two blocks.
CELLS_PER_BLOCK = 16


def compute_distance_matrix(
    places: DataFrame, model: CatchmentModel = DEFAULT_MODEL, top_n: int = 10
) -> DataFrame:
    """Compute the distance and score from every point to the ``top_n`` largest hubs, in long format.

    The hubs are collected into a small array by a scalar subquery, so the points are scanned once
    and never shuffled.
    """
    hub_columns = [
        "radius_km",
        *alias_columns(metro_id="geonameid", hub_lat="latitude", hub_lon="longitude"),
    ]
    top_hubs = (
        select_hub_positions(places, model).orderBy(size_sort_key().desc()).limit(top_n)
    )
    return (
        select_point_positions(places, model)
        .withColumn(
            "hubs", top_hubs.agg(F.collect_list(F.struct(*hub_columns))).scalar()
        )
        .select("*", F.inline("hubs"))
        .withColumn(
            "distance_km", haversine_km("latitude", "longitude", "hub_lat", "hub_lon")
        )
        .select("geonameid", "metro_id", "distance_km", model.score().alias("impact"))
    )


def find_uncovered_points(
    places: DataFrame, model: CatchmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Return the points with valid coordinates that no hub reaches."""
    points = select_point_positions(places, model).filter(is_located())
    return HubSearch(select_hub_positions(places, model), model).uncovered(points)


def find_nearest_hubs(
    places: DataFrame, model: CatchmentModel = DEFAULT_MODEL, k: int = 3
) -> DataFrame:
    """Return the ``k`` nearest hubs, at any distance, for each uncovered point with valid coordinates."""
    hubs = materialize(select_hub_positions(places, model))
    uncovered = HubSearch(hubs, model).uncovered(
        select_point_positions(places, model).drop("population")
    )
    sites = hubs.derive(as_sites(hubs.frame, "radius_km", reach_km="radius_km"))
    return find_nearest_sites(uncovered, sites, k, first_km=2 * model.max_km).select(
        "geonameid",
        F.col("site_rank").alias("rank_no"),
        F.col("site_id").alias("metro_id"),
        "distance_km",
        F.col("reach_km").alias("radius_km"),
    )


def find_contested_points(
    places: DataFrame, model: CatchmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Return the points that multiple hubs reach, each with its best hub and runner-up.

    With few hubs, all matches come from a lookup on the point's grid cell. Otherwise the point-hub
    pairs are counted first, which shuffles at most one row per point.
    """
    points = select_point_positions(places, model)
    hubs = materialize(select_hub_positions(places, model))
    search = HubSearch(hubs, model)
    if (matched := search.every_match(points)) is not None:
        contested = matched.withColumn("count", F.size("matches").cast("long")).filter(
            "count > 1"
        )
    else:
        hub_counts = radius_join(points, hubs, model).groupBy(*points.columns).count()
        contested = search.ranked(hub_counts.filter("count > 1"), k=2)
    best, runner_up = (F.get("matches", rank) for rank in (0, 1))
    return contested.select(
        "geonameid",
        "population",
        *alias_columns(
            hubs_in_reach="count", metro_id=best.metro_id, impact=best.impact
        ),
        *alias_columns(rival_id=runner_up.metro_id, rival_impact=runner_up.impact),
    )


def apportion_population(
    places: DataFrame, model: CatchmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Split each point's population by score among the hubs that reach it, and sum it per hub.

    Point-hub pairs are never shuffled. With few hubs, all matches come from a lookup on the point's
    grid cell. Otherwise the join runs twice and is aggregated immediately, per point and then per hub.
    """
    points = select_point_positions(places, model)
    hubs = materialize(select_hub_positions(places, model))
    if (matched := HubSearch(hubs, model).every_match(points)) is not None:
        total_impact_expr = (
            "aggregate(matches, 0D, (sum, hub) -> sum + hub.impact) AS total_impact"
        )
        pairs = matched.selectExpr("*", total_impact_expr).selectExpr(
            "*", "inline(matches)"
        )
    else:
        per_point = radius_join(points, hubs, model).groupBy(*points.columns)
        pairs = radius_join(
            per_point.agg(F.sum("impact").alias("total_impact")), hubs, model
        )
    totals = pairs.groupBy("metro_id").agg(
        F.count("*").alias("points_in_reach"),
        F.sum("population").alias("pop_in_reach"),
        F.sum(F.expr("impact / total_impact * population")).alias("shared_pop"),
    )
    hub_ids = hubs.frame.select(F.col("geonameid").alias("metro_id"))
    return hub_ids.join(hubs.derive(totals).join_side, "metro_id", "left").fillna(0)


def compute_hub_closure_impact(
    places: DataFrame, model: CatchmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Aggregate each hub's points by their fallback if only that hub closed: the runner-up, or null."""
    best_id, runner_up_id = (F.get("matches", rank).metro_id for rank in (0, 1))
    return (
        HubSearch(select_hub_positions(places, model), model)
        .ranked(select_point_positions(places, model), k=2)
        .filter(F.isnotnull(best_id))
        .groupBy(*alias_columns(metro_id=best_id, fallback_id=runner_up_id))
        .agg(*alias_columns(moved_towns=F.count("*"), moved_pop=F.sum("population")))
    )


def find_hub_reach_overlaps(
    places: DataFrame, model: CatchmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Return the hub pairs whose reaches overlap, with the count and population of shared points."""
    hubs = materialize(select_hub_positions(places, model))
    left_hubs = hubs.frame.select(
        "latitude", "longitude", *alias_columns(metro_id="geonameid", km="radius_km")
    )
    right_hubs = as_sites(
        hubs.frame, F.col("radius_km") + model.max_km, other_km="radius_km"
    )
    overlaps = (
        find_pairs_within_radius(left_hubs, hubs.derive(right_hubs), 2 * model.max_km)
        .filter("metro_id < site_id AND distance_km <= km + other_km")
        .select("metro_id", F.col("site_id").alias("other_id"), "distance_km")
    )
    shared_totals = _aggregate_shared_points(
        select_point_positions(places, model), hubs.frame, model.max_km
    )
    return overlaps.join(shared_totals, ["metro_id", "other_id"], "left").fillna(0)


def _aggregate_shared_points(
    points: DataFrame, hubs: DataFrame, edge_km: float
) -> DataFrame:
    """Aggregate the shared points per hub pair, without exploding each point into hubs or hub pairs.

    Only grid cells that multiple hubs reach are processed. Each cell is partitioned into tiles of one
    slice of its points and two blocks of its hubs, and each tile is aggregated by matrix multiplication.
    """
    spark = points.sparkSession
    block_size = CELLS_PER_BLOCK * CELL_CAPACITY.get(spark)
    slice_size = ROWS_PER_TASK.get(spark)
    sites = grid.explode_covering_cells(
        as_sites(hubs, "radius_km"), SITE, "radius_km", edge_km
    )
    shared_cells = sites.groupBy(CELL).count().filter("count > 1")
    shared_cells = shared_cells.select(
        CELL, F.ceil(F.col("count") / max(block_size, 1)).alias("blocks")
    )
    candidates = materialize(
        join_lookup(grid.with_cell(points, edge_km), shared_cells, [CELL]),
        columnar=True,
    )
    num_slices = F.ceil(F.count("*") / max(slice_size, 1)).alias("slices")
    cells = materialize(candidates.frame.groupBy(CELL, "blocks").agg(num_slices))

    def explode_range(count_column: str, start: Column | int = 0) -> Column:
        return F.explode(F.sequence(F.lit(start), F.col(count_column) - 1))

    def to_unit_vector(axes: grid.Position) -> list[Column]:
        return [
            (F.col(axis) / EARTH_RADIUS_KM).alias(name)
            for axis, name in zip(axes, "xyz")
        ]

    tile_key = (CELL, "slice", "low", "high")
    tiled_points = (
        join_lookup(candidates.derive(candidates.frame.drop("blocks")), cells, [CELL])
        .withColumn("slice", F.pmod(F.xxhash64("geonameid"), "slices"))
        .withColumn("low", explode_range("blocks"))
        .withColumn("high", explode_range("blocks", F.col("low")))
        .select(*tile_key, "population", *to_unit_vector(POINT))
    )
    hub_block = F.pmod(F.xxhash64("site_id"), "blocks")
    tiled_hubs = (
        join_lookup(sites, cells, [CELL])
        .withColumn("slice", explode_range("slices"))
        .withColumn("other", explode_range("blocks"))
        .withColumns(
            {"low": F.least(hub_block, "other"), "high": F.greatest(hub_block, "other")}
        )
        .select(
            *tile_key,
            *to_unit_vector(SITE),
            *alias_columns(
                site_id=F.col("site_id").cast("long"),
                side=(hub_block > F.col("low")).cast("int"),
            ),
            F.cos(F.col("radius_km") / EARTH_RADIUS_KM).alias("least_cosine"),
        )
    )
    return (
        tiled_points.groupBy(*tile_key)
        .cogroup(tiled_hubs.groupBy(*tile_key))
        .applyInArrow(common_totals, OVERLAP_TOTALS_SCHEMA)
        .groupBy("metro_id", "other_id")
        .agg(
            *alias_columns(
                common_towns=F.sum("common_towns"), common_pop=F.sum("common_pop")
            )
        )
    )
