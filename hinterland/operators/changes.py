"""Apply modification feeds, deletion feeds and corrections, regardless of arrival order.

An *event* is either a change, which contains the full new record, or a delete. Events are applied
in ``file_date`` order; within a date, changes are ordered by ``change_id`` and deletes come last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from hinterland.functions.columns import alias_columns, size_sort_key
from hinterland.functions.numbers import nan_to_null
from hinterland.model import DEFAULT_MODEL, CatchmentModel
from hinterland.operators.assignment import select_hub_positions
from hinterland.operators.cities import ListedCities
from hinterland.operators.cleaning import (
    CLEANING_COLUMNS,
    DISTRICT_KEY,
    MEASURE_COLUMNS,
    dedup_by_key,
    drop_duplicate_records,
    drop_incomplete,
    filter_inhabited,
    is_inhabited,
    is_unsuppressed,
)
from hinterland.operators.hub_search import HubSearch
from hinterland.operators.joins import join_lookup
from hinterland.operators.ordering import with_previous_value
from hinterland.runtime import materialize
from hinterland.schemas import PLACE_COLUMNS

EVENT_ORDER = ("file_date", "deleted", "change_id")
UPDATE_ORDER = ("updated_at", "update_id")

# Versions of one record are compared in blocks of at most 2^16 consecutive change ids.
_BLOCK_BITS = 16


def union_change_feeds(changes: DataFrame, deletes: DataFrame) -> DataFrame:
    """Union the change and delete feeds, batch or streaming. Deletes have null record columns."""
    tombstones = deletes.select("geonameid", "file_date", F.lit(True).alias("deleted"))
    upserts = changes.drop("received_at").withColumn("deleted", F.lit(False))
    return upserts.unionByName(tombstones, allowMissingColumns=True)


def get_latest_events(events: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return the latest event for each combination of ``geonameid`` and ``extra_keys``."""
    return dedup_by_key(
        events, ["geonameid", *extra_keys], [F.desc(name) for name in EVENT_ORDER]
    )


def build_record_history(
    gazetteer: DataFrame, events: DataFrame, columns: Sequence[str] = PLACE_COLUMNS[1:]
) -> DataFrame:
    """Build an SCD Type 2 history, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    A null ``valid_from`` marks the snapshot version, and a null ``valid_to`` the current one.
    Events are first deduplicated to one per record and day, which bounds each window partition by
    the number of days. The much larger snapshot bypasses the window and is only joined to the date
    of each record's first event.
    """
    history_cols = ("geonameid", "valid_from", "valid_to", *columns)
    next_date = F.lead("file_date").over(
        Window.partitionBy("geonameid").orderBy("file_date")
    )
    event_versions = (
        get_latest_events(
            events.select("geonameid", *EVENT_ORDER, *columns), ["file_date"]
        )
        .withColumns({"valid_from": F.col("file_date"), "valid_to": next_date})
        .filter("NOT deleted")
    )
    first_events = events.groupBy("geonameid").agg(F.min("file_date").alias("valid_to"))
    snapshot = drop_duplicate_records(gazetteer.select("geonameid", *columns))
    snapshot_versions = snapshot.join(
        materialize(first_events).join_side, "geonameid", "left"
    )
    return event_versions.select(*history_cols).unionByName(
        snapshot_versions, allowMissingColumns=True
    )


def filter_as_of(history: DataFrame, as_of_date: Column) -> DataFrame:
    """Return the versions from :func:`build_record_history` that were valid on ``as_of_date``."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of_date)
    has_not_ended = F.isnull("valid_to") | (F.col("valid_to") > as_of_date)
    return history.filter(has_started & has_not_ended).drop("valid_from", "valid_to")


def compute_clean_places_delta(
    gazetteer: DataFrame, events: DataFrame, cities: ListedCities
) -> DataFrame:
    """Return the clean places that the events add, remove or change, as ``old``/``new`` structs.

    Adding or removing an anchor affects its whole district, including records with no events.
    Both states are evaluated in one pass, and only rows that are clean in exactly one are shuffled.
    """
    latest_events = materialize(
        get_latest_events(events.select(*EVENT_ORDER, *CLEANING_COLUMNS))
    )
    superseded_ids = latest_events.derive(
        latest_events.frame.select("geonameid", F.lit(False).alias("is_new"))
    )
    snapshot = filter_inhabited(gazetteer).select(
        *CLEANING_COLUMNS, F.lit(True).alias("is_old")
    )
    upserts = filter_inhabited(latest_events.frame).select(
        *CLEANING_COLUMNS, *alias_columns(is_old=F.lit(False), is_new=F.lit(True))
    )
    versions = upserts.unionByName(
        join_lookup(snapshot, superseded_ids, ["geonameid"], "left").fillna(
            True, ["is_new"]
        )
    )

    def anchor_id(state: str) -> Column:
        sort_key = F.when(F.col(f"is_{state}"), size_sort_key())
        return F.max_by("geonameid", sort_key).alias(f"{state}_anchor")

    def struct_if_clean(state: str) -> Column:
        is_clean = F.col(f"is_{state}") & is_unsuppressed(f"{state}_anchor")
        return F.when(is_clean, F.struct(*PLACE_COLUMNS[1:])).alias(state)

    anchors = (
        cities.candidates(versions)
        .groupBy(*DISTRICT_KEY)
        .agg(anchor_id("old"), anchor_id("new"))
    )
    places = drop_incomplete(versions).drop("asciiname", "alternatenames")
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return (
        join_lookup(places, anchors, DISTRICT_KEY, "left")
        .select("geonameid", struct_if_clean("old"), struct_if_clean("new"))
        .filter(F.isnull("old") != F.isnull("new"))
        .groupBy("geonameid")
        .agg(*alias_columns(old=F.any_value("old", True), new=F.any_value("new", True)))
        .filter("old IS DISTINCT FROM new")
        .withColumn("change_kind", change_kind)
    )


def select_hub_versions(
    records: DataFrame, model: CatchmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Project gazetteer records or changes to the columns for :func:`find_threshold_crossings`."""
    order_cols = [
        name for name in ("file_date", "change_id") if name in records.columns
    ]
    is_hub = (is_inhabited() & model.is_hub()).eqNullSafe(True)
    return records.select(
        "geonameid", *order_cols, "population", is_hub.alias("is_hub")
    )


def find_threshold_crossings(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the changes that flip a place's hub status, given :func:`select_hub_versions` rows."""
    versions = changes.unionByName(snapshot, allowMissingColumns=True).distinct()
    with_previous = with_previous_value(
        versions,
        by=["geonameid"],
        order=F.struct("file_date", "change_id"),
        block=F.struct("file_date", F.shiftright("change_id", _BLOCK_BITS)),
        value=F.struct("is_hub", "population"),
    )
    was_hub = F.coalesce("previous.is_hub", F.lit(False))
    return with_previous.filter(
        F.isnotnull("change_id") & (F.col("is_hub") != was_hub)
    ).select(
        "change_id",
        "geonameid",
        "file_date",
        F.when(F.col("is_hub"), "promoted").otherwise("demoted").alias("direction"),
        *alias_columns(
            old_population="previous.population", new_population="population"
        ),
    )


def _value_or_null(df: DataFrame, column: str) -> Column:
    is_float = isinstance(df.schema[column].dataType, DoubleType | FloatType)
    return nan_to_null(column) if is_float else F.col(column)


def get_latest_values(
    updates: DataFrame,
    columns: Sequence[str],
    key: str = "geonameid",
    order_by: Sequence[str] = UPDATE_ORDER,
) -> DataFrame:
    """Return the latest value of each column per key, from batch or streaming updates.

    Null and NaN mean "unchanged", so one output row can combine values from several updates.
    """
    sort_key = F.struct(*order_by)
    latest = {
        c: F.max_by(c, F.when(F.isnotnull(_value_or_null(updates, c)), sort_key))
        for c in columns
    }
    return updates.groupBy(key).agg(*alias_columns(**latest))


def update_by_key(
    target: DataFrame,
    updates: DataFrame,
    key: str = "geonameid",
    touched_only: bool = False,
) -> DataFrame:
    """Overwrite target columns with values from ``updates``, which must have one row per key.

    Null and NaN values are skipped, and unmatched keys are not inserted. With ``touched_only``,
    only target rows with a matching update are returned.
    """
    columns = [name for name in updates.columns if name != key]
    renamed = updates.select(
        key, *(_value_or_null(updates, c).alias(f"_new_{c}") for c in columns)
    )
    return (
        target.join(renamed, key, "inner" if touched_only else "left")
        .withColumns({name: F.coalesce(f"_new_{name}", name) for name in columns})
        .select(*target.columns)
    )


def find_reassignments(
    places: DataFrame, updates: DataFrame, model: CatchmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Return the places whose single-pass catchment changes after applying the updates.

    Each row is matched, updated and matched again, which avoids joining the old and new states.
    """

    def with_catchment(
        df: DataFrame, snapshot: DataFrame, output_col: str
    ) -> DataFrame:
        catchment_id = F.when(model.is_hub(), F.col("geonameid")).when(
            ~model.is_hub(), F.col("metro_id")
        )
        matched = HubSearch(select_hub_positions(snapshot, model), model).best(df)
        return matched.select(*df.columns, catchment_id.alias(output_col))

    original = places.select("geonameid", *MEASURE_COLUMNS)
    latest_values = materialize(get_latest_values(updates, MEASURE_COLUMNS)).join_side
    updated = update_by_key(
        with_catchment(original, original, "old_metro_id"), latest_values
    )
    return (
        with_catchment(updated, update_by_key(original, latest_values), "new_metro_id")
        .filter("old_metro_id IS DISTINCT FROM new_metro_id")
        .drop(*MEASURE_COLUMNS)
    )
