"""Grow catchments under many parameter sets, and compare the results.

Scenarios are batched to share scans of the places: each batch is a single run in which
``scenario_id`` is part of every key. A place's position is computed once per batch, and the place
is replicated only for the scenarios that have a hub near it.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hinterland.functions.columns import alias_columns
from hinterland.model import DEFAULT_MODEL, CatchmentModel
from hinterland.operators import grid, growth
from hinterland.operators.cleaning import MEASURE_COLUMNS
from hinterland.operators.grid import CELL, POINT
from hinterland.operators.growth import Catchments, Rules
from hinterland.operators.joins import join_lookup
from hinterland.operators.reports import compute_catchment_status
from hinterland.runtime import materialize, create_small_dataframe, union_all
from hinterland.schemas import SCENARIOS_SCHEMA

log = logging.getLogger(__name__)

SCENARIOS_PER_BATCH = 16


@dataclass(frozen=True)
class ScenarioBatch:
    """A batch of scenario ids, in ascending order, and their shared growth run."""

    scenario_ids: Sequence[int]
    run: Catchments


def grow_scenarios(
    places: DataFrame,
    scenarios: DataFrame,
    base_model: CatchmentModel = DEFAULT_MODEL,
    page_size: int = SCENARIOS_PER_BATCH,
) -> list[ScenarioBatch]:
    """Grow catchments for every valid scenario; invalid ones are logged and skipped.

    ``scenarios`` has a ``scenario_id``, ``threshold``, ``min_km``, ``max_km`` and ``max_rounds``;
    ``base_model`` supplies the remaining parameters. At least one batch is always returned, so
    reports keep their schema.
    """
    batches = map(dict, batched(_iter_valid_models(scenarios, base_model), page_size))
    return [_grow_batch(places, batch, base_model) for batch in batches] or [
        _grow_batch(places, {}, base_model)
    ]


def get_scenario_hubs(batches: Sequence[ScenarioBatch]) -> DataFrame:
    """Return the final hubs of every scenario."""
    return union_all(batch.run.hubs for batch in batches).select(
        "scenario_id",
        F.col("geonameid").alias("metro_id"),
        "added_towns",
        "added_pop",
        "current_pop",
        "radius_km",
    )


def compute_scenario_status(batches: Sequence[ScenarioBatch]) -> DataFrame:
    """Compute each scenario's coverage, number of rounds and convergence status."""

    def compute_batch_status(batch: ScenarioBatch) -> DataFrame:
        rows = [(scenario_id,) for scenario_id in batch.scenario_ids]
        all_scenarios = create_small_dataframe(
            batch.run.points.sparkSession, rows, "scenario_id long"
        )
        return all_scenarios.join(
            compute_catchment_status(batch.run), "scenario_id", "left"
        )

    return union_all(map(compute_batch_status, batches)).fillna(0).fillna(True)


def count_scenario_switches(batches: Sequence[ScenarioBatch]) -> DataFrame:
    """Count the places and people that change catchment relative to the first scenario."""
    baseline_ids = batches[0].scenario_ids[:1]
    is_baseline = F.col("scenario_id").isin(list(baseline_ids))
    baseline = _get_catchment_members(batches[0].run, "from_metro_id").filter(
        is_baseline
    )

    def join_with_baseline(batch: ScenarioBatch) -> DataFrame:
        other_ids = F.lit(
            [i for i in batch.scenario_ids if i not in baseline_ids]
        ).cast("array<long>")
        before = baseline.withColumn("scenario_id", F.explode(other_ids))
        after = _get_catchment_members(batch.run, "to_metro_id").filter(~is_baseline)
        return before.join(after, ["scenario_id", "geonameid", "population"], "full")

    return (
        union_all(map(join_with_baseline, batches))
        .filter("from_metro_id IS DISTINCT FROM to_metro_id")
        .groupBy("scenario_id", "from_metro_id", "to_metro_id")
        .agg(*alias_columns(moved_towns=F.count("*"), moved_pop=F.sum("population")))
    )


def _get_catchment_members(run: Catchments, id_column: str) -> DataFrame:
    """Return the hubs and assigned points, with their catchment id in ``id_column``."""
    place_columns = ("scenario_id", "geonameid", "population")
    hubs = run.seeds.frame.select(*place_columns, F.col("geonameid").alias(id_column))
    return hubs.unionByName(
        run.assignments.select(*place_columns, F.col("metro_id").alias(id_column))
    )


def _iter_valid_models(
    scenarios: DataFrame, base_model: CatchmentModel
) -> Iterator[tuple[int, CatchmentModel]]:
    """Yield each valid scenario's id and model in id order, collecting one batch at a time."""
    remaining = scenarios
    while True:
        rows = remaining.orderBy("scenario_id").take(SCENARIOS_PER_BATCH)
        for row in rows:
            try:
                model = replace(
                    base_model, **{name: row[name] for name in Rules._fields}
                )
            except ValueError as exc:
                log.warning("Skipped invalid scenario %d: %s", row.scenario_id, exc)
            else:
                yield row.scenario_id, model
        if len(rows) < SCENARIOS_PER_BATCH:
            return
        remaining = scenarios.filter(F.col("scenario_id") > rows[-1].scenario_id)


def _grow_batch(
    places: DataFrame, models: Mapping[int, CatchmentModel], base_model: CatchmentModel
) -> ScenarioBatch:
    scenario_ids = F.lit(list(models)).cast("array<long>")

    def lookup_parameter(parameter: str) -> Column:
        values = F.lit([getattr(model, parameter) for model in models.values()])
        typed_values = values.cast(ArrayType(SCENARIOS_SCHEMA[parameter].dataType))
        return F.map_from_arrays(scenario_ids, typed_values)[F.col("scenario_id")]

    scenario_places = places.select(
        "geonameid", *MEASURE_COLUMNS, F.explode(scenario_ids).alias("scenario_id")
    )
    max_radius_model = max(
        models.values(), key=lambda model: model.max_km, default=base_model
    )
    rules = Rules(*map(lookup_parameter, Rules._fields))
    run = growth.start(scenario_places, max_radius_model, ["scenario_id"], rules)
    pruned_run = replace(run, reachable=_get_reachable_points(places, run))
    return ScenarioBatch(list(models), growth.run_remaining_rounds(pruned_run))


def _get_reachable_points(places: DataFrame, run: Catchments) -> DataFrame:
    """Return each point with its position, once per scenario in which a hub can reach its cell."""
    edge_km = run.model.max_km
    hub_cells = grid.explode_covering_cells(
        grid.with_valid_position(run.seeds.frame), POINT, run.rules.max_km, edge_km
    )
    scenarios_by_cell = hub_cells.groupBy(CELL).agg(
        F.collect_set("scenario_id").alias("scenario_id")
    )
    indexed_places = grid.with_cell(
        places.select("geonameid", *MEASURE_COLUMNS), edge_km
    )
    reachable = materialize(
        join_lookup(indexed_places, scenarios_by_cell, [CELL]).drop(CELL), columnar=True
    ).frame
    scenario_places = reachable.withColumn("scenario_id", F.explode("scenario_id"))
    return scenario_places.filter(F.col("population") < run.rules.threshold)
