"""Assign places to a fixed set of hubs as changes arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns
from hinterland.model import DEFAULT_MODEL, CatchmentModel
from hinterland.operators.assignment import select_hub_positions, select_point_positions
from hinterland.operators.changes import get_latest_values, update_by_key
from hinterland.operators.cleaning import MEASURE_COLUMNS, filter_inhabited
from hinterland.operators.hub_search import HubSearch
from hinterland.runtime import Measured, materialize, union_all
from hinterland.sources.stored import IdSet, StoredTable
from hinterland.streaming.job import StreamJob, for_each_batch, get_result_table

_POINT_COLUMNS = ("geonameid", *MEASURE_COLUMNS)


def assign_changes(
    changes: DataFrame,
    hubs: DataFrame | Measured,
    target: str,
    model: CatchmentModel = DEFAULT_MODEL,
) -> StreamJob:
    """Append each change to an inhabited non-hub place once, with its best hub (null if none)."""
    search = HubSearch(hubs, model)
    table = get_result_table(changes, target)

    def assign_batch(batch: DataFrame, batch_id: int) -> None:
        assigned = search.best(materialize(batch).frame, key="change_id")
        columns = ("change_id", "geonameid", "metro_id", "distance_km", "impact")
        table.append(assigned.select(*columns), batch_id)

    deduplicated = (
        filter_inhabited(changes)
        .filter(~model.is_hub())
        .select("change_id", "geonameid", "latitude", "longitude")
        .dropDuplicates(["change_id"])
    )
    return StreamJob(for_each_batch(deduplicated, assign_batch), target, table.read)


def keep_hub_gains(
    updates: DataFrame,
    places: DataFrame,
    target: str,
    model: CatchmentModel = DEFAULT_MODEL,
) -> StreamJob:
    """Maintain per-hub totals as updates change the coordinates or population of points.

    The sets of hubs and points are fixed by ``places``. Each batch reassigns only the points it
    updates, subtracting them from the old hub's totals and adding them to the new hub's. Points
    are stored once, range-partitioned by id, so a batch scans only the ranges covering its ids.
    """
    hubs = materialize(select_hub_positions(places, model))
    search = HubSearch(hubs, model)
    totals = get_result_table(updates, target, ["metro_id"], sorted_by="metro_id")
    points = StoredTable(
        places.sparkSession,
        f"{target}/points",
        _POINT_COLUMNS[:1],
        sorted_by="geonameid",
    )

    def assign_to_hubs(df: DataFrame) -> DataFrame:
        return materialize(
            search.best(df).select(*_POINT_COLUMNS, "metro_id"), columnar=True
        ).frame

    if not totals.exists():
        points.replace(assign_to_hubs(select_point_positions(places, model)))
        zero_rows = hubs.frame.select(
            *alias_columns(metro_id="geonameid", population=F.lit(0))
        )
        totals.replace(
            _sum_hub_deltas(
                _build_hub_deltas(zero_rows, 0), _build_hub_deltas(points.read(), 1)
            )
        )

    def reassign_batch(batch: DataFrame, batch_id: int) -> None:
        latest_values = materialize(batch)
        old_points = materialize(
            points.rows_of(IdSet.of(latest_values.frame, "geonameid"))
        ).frame
        new_points = assign_to_hubs(
            update_by_key(old_points.select(*_POINT_COLUMNS), latest_values.join_side)
        )
        deltas = _sum_hub_deltas(
            _build_hub_deltas(new_points, 1), _build_hub_deltas(old_points, -1)
        )

        # Commit the totals first: they are derived from the state of the points before this batch.
        totals.merge(
            _sum_hub_deltas(totals.rows_of(IdSet.of(deltas, "metro_id")), deltas),
            batch_id,
        )
        points.merge(new_points, batch_id)

    writer = for_each_batch(get_latest_values(updates, MEASURE_COLUMNS), reassign_batch)
    return StreamJob(writer.outputMode("update"), target, totals.read)


def _build_hub_deltas(points: DataFrame, sign: int) -> DataFrame:
    """Return each assigned point's signed contribution to its hub's totals."""
    town_delta = F.lit(sign).cast("long")
    population_delta = F.col("population") * sign
    assigned = points.filter(F.isnotnull("metro_id"))
    return assigned.select(
        "metro_id", *alias_columns(added_towns=town_delta, added_pop=population_delta)
    )


def _sum_hub_deltas(*deltas: DataFrame) -> DataFrame:
    sums = alias_columns(added_towns=F.sum("added_towns"), added_pop=F.sum("added_pop"))
    return union_all(deltas).groupBy("metro_id").agg(*sums)
