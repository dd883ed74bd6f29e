"""Queries that replay archived tables through the streaming jobs and return the final result."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland.functions.columns import ColumnOrName
from hinterland.operators.cleaning import CLEANING_COLUMNS
from hinterland.operators.enrichment import select_gazetteer_hubs
from hinterland.queries import inputs
from hinterland.runtime import new_scratch_path
from hinterland.schemas import PLACE_COLUMNS
from hinterland.sources.replay import ReplaySource, iter_batch_filters
from hinterland.sources.tables import read_table
from hinterland.streaming import assignment, cleaning, feeds
from hinterland.streaming.job import StreamJob

# Replayed batches are written to storage, so select only the columns that the jobs read.
_CHANGE_COLUMNS = (
    "change_id",
    "file_date",
    "received_at",
    "country_code",
    *PLACE_COLUMNS,
)


def _replay_stream(
    job_factory: Callable[..., StreamJob],
    arrival_column: ColumnOrName,
    *archive_dfs: DataFrame
) -> DataFrame:
    """Replay the archives in batches, stopping the job after each and resuming from its checkpoint."""
    target = new_scratch_path(archive_dfs[0].sparkSession, "stream")
    sources = [ReplaySource(archive_df) for archive_df in archive_dfs]
    job = None
    for batch_filter in iter_batch_filters(archive_dfs[0], arrival_column):
        for source in sources:
            source.deliver(batch_filter)
        job = job or job_factory(
            *(source.stream() for source in sources), target=target
        )
        job.catch_up()
    return job.read()


def _replay_changes(
    spark: SparkSession,
    folder: str,
    job_factory: Callable[..., StreamJob],
    *other_dfs: DataFrame
) -> DataFrame:
    changes_df = read_table(spark, folder, "gazetteer_changes").select(*_CHANGE_COLUMNS)
    return _replay_stream(
        job_factory, F.unix_seconds("received_at"), changes_df, *other_dfs
    )


def stream_inhabited_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw lines as they arrive and append the inhabited places."""
    lines_df = read_table(spark, folder, "gazetteer_lines").select("line_no", "line")
    return _replay_stream(cleaning.ingest_inhabited, "line_no", lines_df)


def stream_clean_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally maintain the cleaned places as records arrive in arbitrary order."""
    job_factory = partial(cleaning.keep_clean, cities=inputs.cities(spark, folder))
    records_df = inputs.read_gazetteer(spark, folder).select(*CLEANING_COLUMNS)
    return _replay_stream(job_factory, F.hash("geonameid"), records_df)


def stream_assign_points(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each new or updated place below the hub threshold to its highest-scoring hub."""
    hubs = select_gazetteer_hubs(inputs.read_gazetteer(spark, folder))
    return _replay_changes(spark, folder, partial(assignment.assign_changes, hubs=hubs))


def stream_hub_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each hub's totals as corrections arrive."""
    job_factory = partial(
        assignment.keep_hub_gains, places=inputs.places(spark, folder)
    )
    return _replay_stream(
        job_factory, "update_id", read_table(spark, folder, "place_updates")
    )


def stream_latest_records(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest state of each record across the change and delete feeds."""
    deletes_df = read_table(spark, folder, "gazetteer_deletes")
    return _replay_changes(spark, folder, feeds.keep_latest_records, deletes_df)


def stream_daily_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count changes, late arrivals and invalid coordinates by day and country."""
    return _replay_changes(spark, folder, feeds.count_daily_changes)


def stream_hub_threshold_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Flag changes that promote a place to a hub or demote an existing hub."""
    job_factory = partial(
        feeds.flag_threshold_crossings, gazetteer=inputs.read_gazetteer(spark, folder)
    )
    return _replay_changes(spark, folder, job_factory)
