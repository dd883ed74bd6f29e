"""Batch queries that apply place updates and daily change feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns
from hinterland.operators.changes import (
    union_change_feeds,
    find_reassignments,
    build_record_history,
)
from hinterland.operators.cleaning import clean_gazetteer
from hinterland.plans import sync
from hinterland.queries import inputs
from hinterland.runtime import new_scratch_path
from hinterland.sources.replay import iter_batch_filters
from hinterland.sources.stored import StoredTable
from hinterland.sources.tables import read_table


def update_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Write the places table, apply all updates by key, and return the updated table."""
    table = sync.get_places_table(spark, new_scratch_path(spark, "places"))
    table.replace(inputs.places(spark, folder))
    sync.correct_places(table, read_table(spark, folder, "place_updates"))
    return table.read()


def reassign_after_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the places whose catchment changes after the updates are applied."""
    return find_reassignments(
        inputs.places(spark, folder), read_table(spark, folder, "place_updates")
    )


def gazetteer_daily_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Load the gazetteer snapshot, merge the change feeds in arrival order, and return the result."""
    changes, deletes = inputs.read_change_feeds(spark, folder)
    store = sync.GazetteerStore(spark, new_scratch_path(spark, "gazetteer"))
    store.load_snapshot(inputs.read_gazetteer(spark, folder))
    for batch_filter in iter_batch_filters(changes, F.unix_seconds("received_at")):
        store.merge(changes.filter(batch_filter), deletes.filter(batch_filter))
    return store.read()


def gazetteer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the SCD Type 2 history: every record version with its validity dates."""
    events = union_change_feeds(*inputs.read_change_feeds(spark, folder))
    table = StoredTable(spark, new_scratch_path(spark, "history"))
    table.replace(build_record_history(inputs.read_gazetteer(spark, folder), events))
    return table.read()


def clean_places_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned places, refresh them from the change feeds, and return the delta."""
    gazetteer = inputs.read_gazetteer(spark, folder)
    cities = inputs.cities(spark, folder)
    table = sync.get_places_table(spark, new_scratch_path(spark, "places"))
    table.replace(clean_gazetteer(gazetteer, cities).distinct())
    events = union_change_feeds(*inputs.read_change_feeds(spark, folder))
    return sync.refresh_clean_places(table, gazetteer, events, cities).select(
        "geonameid",
        "change_kind",
        *alias_columns(
            old_population="old.population", new_population="new.population"
        ),
    )
