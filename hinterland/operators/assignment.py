"""Single-pass catchment assignment: match each point to the highest-scoring hub in range."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns
from hinterland.functions.reach import growth_pct
from hinterland.model import DEFAULT_MODEL, CatchmentModel
from hinterland.operators.hub_search import MATCH_COLUMNS, HubSearch
from hinterland.operators.joins import join_lookup
from hinterland.operators.spatial import as_sites, find_pairs_within_radius
from hinterland.runtime import Measured, materialize, ensure_measured

# Names and types of the columns populated when a point is assigned to a hub.
ASSIGNMENT_COLUMNS = {
    "metro_id": "long",
    "metro_name": "string",
    "distance_km": "double",
    "impact": "double",
    "iteration_captured": "int",
}

_WEIGHTED_POSITION_COLUMNS = ("geonameid", "population", "latitude", "longitude")


def seed_hubs(places: DataFrame, model: CatchmentModel = DEFAULT_MODEL) -> DataFrame:
    """Return places at or above the threshold, with their initial radius and zero gains."""
    zero = F.lit(0).cast("long")
    return places.filter(model.is_hub()).withColumns(
        {
            "added_towns": zero,
            "added_pop": zero,
            "current_pop": F.col("population"),
            "growth_pct": F.lit(0.0),
            "radius_km": model.reach(),
        }
    )


def seed_points(places: DataFrame, model: CatchmentModel = DEFAULT_MODEL) -> DataFrame:
    """Return places below the threshold, with null assignment columns."""
    null_columns = {
        name: F.lit(None).cast(dtype) for name, dtype in ASSIGNMENT_COLUMNS.items()
    }
    return places.filter(~model.is_hub()).withColumns(null_columns)


def select_point_positions(
    places: DataFrame, model: CatchmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Return points with only the columns needed for a spatial join."""
    return places.filter(~model.is_hub()).select(*_WEIGHTED_POSITION_COLUMNS)


def select_hub_positions(
    places: DataFrame, model: CatchmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Return hubs with their initial radius and only the columns needed for a spatial join."""
    radius = model.reach().alias("radius_km")
    return places.filter(model.is_hub()).select(*_WEIGHTED_POSITION_COLUMNS, radius)


def split_by_assignment(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split points into assigned and unassigned DataFrames."""
    return points.filter(F.isnotnull("metro_id")), points.filter(F.isnull("metro_id"))


def radius_join(
    points: DataFrame, hubs: DataFrame | Measured, model: CatchmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Join each point to every hub whose ``radius_km`` covers it.

    Adds ``metro_id``, ``radius_km``, ``distance_km`` and ``impact`` to the point's columns.
    """
    hubs = ensure_measured(hubs)
    pairs = find_pairs_within_radius(
        points, hubs.derive(as_sites(hubs.frame, "radius_km")), model.max_km
    )
    scored = pairs.withColumns({"metro_id": F.col("site_id"), "impact": model.score()})
    return scored.select(*points.columns, *MATCH_COLUMNS)


def best_hubs(
    points: DataFrame,
    hubs: DataFrame | Measured,
    model: CatchmentModel = DEFAULT_MODEL,
    *,
    key: str = "geonameid",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each point's highest-scoring :func:`radius_join` match; see :class:`HubSearch`."""
    return HubSearch(hubs, model, by).winners(points, key)


def attach_hub_columns(
    assignments: DataFrame,
    hubs: DataFrame | Measured,
    by: Sequence[str] = (),
    **columns: str,
) -> DataFrame:
    """Join hub columns onto each assignment under new names, as in ``metro_name="name"``."""
    hubs = ensure_measured(hubs)
    hub_lookup = hubs.frame.select(*by, *alias_columns(metro_id="geonameid", **columns))
    return join_lookup(assignments, hubs.derive(hub_lookup), [*by, "metro_id"], "left")


def assign_once(
    points: DataFrame,
    hubs: DataFrame,
    model: CatchmentModel = DEFAULT_MODEL,
    round_no: int = 1,
) -> DataFrame:
    """Assign each unassigned point to its best hub and return only the new assignments.

    The radius is computed from each hub's ``current_pop``; any existing ``radius_km`` is ignored.
    """
    if "metro_id" in points.columns:
        points = split_by_assignment(points)[1].drop(*ASSIGNMENT_COLUMNS)
    radius = model.reach("current_pop").alias("radius_km")
    hubs_with_radius = materialize(
        hubs.select("geonameid", "name", "latitude", "longitude", radius)
    )
    return (
        attach_hub_columns(
            best_hubs(points, hubs_with_radius, model),
            hubs_with_radius,
            metro_name="name",
        )
        .withColumn("iteration_captured", F.lit(round_no))
        .select(*points.columns, *ASSIGNMENT_COLUMNS)
    )


def aggregate_hub_gains(assignments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate each hub's assigned points into ``gained_towns`` and ``gained_pop``."""
    return assignments.groupBy(*by, "metro_id").agg(
        *alias_columns(gained_towns=F.count("*"), gained_pop=F.sum("population"))
    )


def apply_gains(hubs: DataFrame | Measured, gains: DataFrame) -> DataFrame:
    """Add the output of :func:`aggregate_hub_gains` to the running totals of :func:`seed_hubs`."""
    hubs = ensure_measured(hubs)
    gained_towns = F.expr("coalesce(gained_towns, 0)")
    gained_pop = F.expr("coalesce(gained_pop, 0)")
    totals = {
        "added_towns": F.col("added_towns") + gained_towns,
        "added_pop": F.col("added_pop") + gained_pop,
        "current_pop": F.col("current_pop") + gained_pop,
        "growth_pct": growth_pct(F.col("added_pop") + gained_pop, "population"),
    }
    gains_by_hub = hubs.derive(gains.withColumnRenamed("metro_id", "geonameid"))
    hubs_with_gains = hubs.frame.join(gains_by_hub.join_side, "geonameid", "left")
    return hubs_with_gains.withColumns(totals).select(*hubs.frame.columns)


def compute_single_pass_hubs(
    places: DataFrame, model: CatchmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Return every hub with its gains from one pass and the resulting ``next_radius_km``."""
    hubs = materialize(seed_hubs(places, model))
    gains = aggregate_hub_gains(
        best_hubs(select_point_positions(places, model), hubs, model)
    )
    return apply_gains(hubs, gains).withColumn(
        "next_radius_km", model.reach("current_pop")
    )
