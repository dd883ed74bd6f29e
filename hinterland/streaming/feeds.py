"""Consume the gazetteer's modification and deletion feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns
from hinterland.functions.geo import is_out_of_range
from hinterland.model import DEFAULT_MODEL, CatchmentModel
from hinterland.operators.changes import (
    EVENT_ORDER,
    union_change_feeds,
    select_hub_versions,
    find_threshold_crossings,
)
from hinterland.operators.cleaning import MEASURE_COLUMNS
from hinterland.runtime import materialize
from hinterland.sources.stored import TOMBSTONE_COLUMN, IdSet, StoredTable
from hinterland.streaming.job import (
    StreamJob,
    for_each_batch,
    get_result_table,
    build_upsert_job,
)

SECONDS_PER_HOUR = 3600


def keep_latest_records(
    changes: DataFrame, deletes: DataFrame, target: str
) -> StreamJob:
    """Maintain the latest event per record, including deletes, regardless of arrival order."""
    event = F.max_by(
        F.struct(*EVENT_ORDER, "name", *MEASURE_COLUMNS), F.struct(*EVENT_ORDER)
    )
    latest = (
        union_change_feeds(changes, deletes)
        .groupBy("geonameid")
        .agg(event.alias("event"))
    )
    return build_upsert_job(
        latest.select("geonameid", "event.*"), target, ["geonameid"]
    )


def count_daily_changes(
    changes: DataFrame, target: str, late_hours: int = 48
) -> StreamJob:
    """Count changes, late arrivals and invalid coordinates per day and country.

    A change is late if received ``late_hours`` or more after the start of its day in UTC.
    """
    key = ["file_date", "country_code"]
    deadline = (
        F.unix_date("file_date").cast("long") * 24 + late_hours
    ) * SECONDS_PER_HOUR
    flags = alias_columns(
        is_late=F.unix_seconds("received_at") >= deadline,
        is_misplaced=~is_out_of_range().eqNullSafe(False),
    )
    counts = (
        changes.select("change_id", *key, "received_at", *flags)
        .dropDuplicates(["change_id"])
        .groupBy(*key)
        .agg(
            F.count("*").alias("changes"),
            F.count_if("is_late").alias("late_changes"),
            F.count_if("is_misplaced").alias("bad_coordinates"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return build_upsert_job(counts, target, key)


def flag_threshold_crossings(
    changes: DataFrame,
    gazetteer: DataFrame,
    target: str,
    model: CatchmentModel = DEFAULT_MODEL,
) -> StreamJob:
    """Maintain a table of the changes that promote a place to a hub or demote it.

    A late change can fall between any two versions, so all versions are logged. Each batch
    recomputes the flags of the affected records and deletes the stale ones. The gazetteer is
    read once. Its snapshot, the log and the flags are range-partitioned by record id, so a
    batch scans only the ranges covering its ids.
    """
    flags = get_result_table(changes, target, ["change_id"], sorted_by="geonameid")
    snapshot, version_log = (
        StoredTable(changes.sparkSession, f"{target}/{name}", sorted_by="geonameid")
        for name in ("snapshot", "versions")
    )
    if not snapshot.exists():
        snapshot.replace(select_hub_versions(gazetteer, model))

    def update_flags(batch: DataFrame, batch_id: int) -> None:
        version_log.append(batch, batch_id)
        ids = IdSet.of(batch, "geonameid")
        crossings = materialize(
            find_threshold_crossings(snapshot.rows_of(ids), version_log.rows_of(ids))
        )
        patch = crossings.frame.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        if flags.exists():
            stale = flags.rows_of(ids).join(
                crossings.join_side, "change_id", "left_anti"
            )
            patch = patch.unionByName(stale.withColumn(TOMBSTONE_COLUMN, F.lit(True)))
        flags.merge(patch, batch_id)

    return StreamJob(
        for_each_batch(select_hub_versions(changes, model), update_flags),
        target,
        flags.read,
    )
