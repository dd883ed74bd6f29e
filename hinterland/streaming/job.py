"""Shared helpers for streaming jobs: output locations, checkpointing and startup."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hinterland.runtime import passing_stages
from hinterland.sources.stored import StoredTable


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function that reads its stored result.

    The checkpoint is stored next to the result, so a job restarted on the same target resumes
    where it stopped and the two stay in sync.
    """

    writer: DataStreamWriter
    target: str
    read: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with the given trigger, such as ``processingTime="1 minute"``."""
        writer = self.writer.option("checkpointLocation", f"{self.target}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


def get_result_table(
    stream: DataFrame,
    target: str,
    key: Sequence[str] = (),
    sorted_by: str | None = None,
) -> StoredTable:
    return StoredTable(
        stream.sparkSession, f"{target}/result", key, sorted_by=sorted_by
    )


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``handler`` on each micro-batch, then release the batch's intermediate results."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with passing_stages(batch.sparkSession):
            handler(batch, batch_id)

    return stream.writeStream.foreachBatch(process_batch)


def build_upsert_job(
    aggregates: DataFrame, target: str, key: Sequence[str]
) -> StreamJob:
    """Build a job that upserts a streaming aggregation by key, writing only the changed rows."""
    table = get_result_table(aggregates, target, key)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_step(batch_id):
            # A replayed batch is already committed, but must still run so Spark saves its state.
            batch.write.format("noop").mode("append").save()
        else:
            table.merge(batch, batch_id)

    writer = aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(writer, target, table.read)
