"""Incremental table update jobs. Each writes only the changed rows, in a single commit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns
from hinterland.operators.changes import (
    EVENT_ORDER,
    union_change_feeds,
    compute_clean_places_delta,
    get_latest_events,
    get_latest_values,
    update_by_key,
)
from hinterland.operators.cities import ListedCities
from hinterland.operators.cleaning import drop_duplicate_records
from hinterland.runtime import materialize
from hinterland.schemas import GAZETTEER_SCHEMA, PLACE_COLUMNS, PLACES_SCHEMA
from hinterland.sources.stored import TOMBSTONE_COLUMN, StoredTable


class GazetteerStore:
    """A gazetteer table that supports idempotent, out-of-order merges of daily change batches.

    Each row stores the ordering key of the event that wrote it, and deleted records are kept as
    tombstones, so a late-arriving batch can never overwrite newer data.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, f"{path}/records", key=["geonameid"])

    def exists(self) -> bool:
        return self._table.exists()

    def load_snapshot(self, gazetteer: DataFrame) -> None:
        """Overwrite the table with a full snapshot, which is treated as older than any event."""
        event_defaults = alias_columns(
            file_date=F.lit(None).cast("date"),
            deleted=F.lit(False),
            change_id=F.lit(None).cast("long"),
        )
        self._table.replace(
            drop_duplicate_records(gazetteer.select(*GAZETTEER_SCHEMA.names)).select(
                "*", *event_defaults
            )
        )

    def merge(self, changes: DataFrame, deletes: DataFrame) -> None:
        """Upsert the change and delete events that are newer than the stored rows."""
        event_order = F.struct(*EVENT_ORDER)
        modified_records = self._table.read().filter(F.isnotnull("file_date"))
        newer_events = (
            get_latest_events(union_change_feeds(changes, deletes))
            .join(
                modified_records.select("geonameid", event_order.alias("stored")),
                "geonameid",
                "left",
            )
            .filter(F.isnull("stored") | (event_order > F.col("stored")))
        )
        self._table.merge(newer_events.select(*GAZETTEER_SCHEMA.names, *EVENT_ORDER))

    def read(self) -> DataFrame:
        """Return the current records, excluding tombstones."""
        return self._table.read().filter("NOT deleted").select(*GAZETTEER_SCHEMA.names)


def get_places_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the places table at ``path``, keyed by ``geonameid``."""
    return StoredTable(spark, path, ["geonameid"], PLACES_SCHEMA)


def correct_places(table: StoredTable, updates: DataFrame) -> None:
    """Apply field-level corrections to a places table."""
    latest_values = get_latest_values(updates, PLACE_COLUMNS[1:])
    table.merge(update_by_key(table.read(), latest_values, touched_only=True))


def refresh_clean_places(
    table: StoredTable, gazetteer: DataFrame, events: DataFrame, cities: ListedCities
) -> DataFrame:
    """Incrementally update the table of cleaned ``gazetteer`` places and return the delta."""
    delta = materialize(compute_clean_places_delta(gazetteer, events, cities)).frame
    table.merge(
        delta.select("geonameid", "new.*", F.isnull("new").alias(TOMBSTONE_COLUMN))
    )
    return delta
