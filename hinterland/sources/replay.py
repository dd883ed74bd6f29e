"""Replay archived tables as input files and streaming batches for the jobs.

Row contents are never modified. All output is written under the shared directory.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hinterland.functions.columns import ColumnOrName, as_column
from hinterland.runtime import new_scratch_path

NUM_REPLAY_BATCHES = 3


def write_text_files(lines_df: DataFrame) -> str:
    """Write archived lines as text files partitioned by ``file_name``, and return the directory."""
    output_dir = new_scratch_path(lines_df.sparkSession, "landing")
    lines_df.select("file_name", "line").write.partitionBy("file_name").text(output_dir)
    return output_dir


def write_ordered_files(lines_df: DataFrame, file_names: Sequence[str]) -> list[str]:
    """Write the lines of each named file in ``line_no`` order, and return the paths.

    A large file is split into consecutive part files. Files with no lines are not created.
    """
    output_dir = new_scratch_path(lines_df.sparkSession, "landing")
    for name in file_names:
        file_lines_df = lines_df.filter(F.col("file_name") == name)
        if not file_lines_df.isEmpty():
            file_lines_df.orderBy("line_no").select("line").write.text(
                f"{output_dir}/{name}"
            )
    return [f"{output_dir}/{name}" for name in file_names]


def iter_batch_filters(
    df: DataFrame, arrival_column: ColumnOrName, num_batches: int = NUM_REPLAY_BATCHES
) -> Iterator[Column]:
    """Yield filters that split all values of a numeric ``arrival_column`` into consecutive ranges."""
    arrival_column = as_column(arrival_column).cast("double")
    min_value, max_value = (
        value or 0.0
        for value in df.agg(F.min(arrival_column), F.max(arrival_column)).first()
    )
    boundaries = [
        min_value + (max_value - min_value) * i / num_batches
        for i in range(1, num_batches)
    ]
    for start, end in pairwise([float("-inf"), *boundaries, float("inf")]):
        yield (arrival_column >= start) & (arrival_column < end)


class ReplaySource:
    """A file-based streaming source that replays an archived table in batches."""

    def __init__(self, archive_df: DataFrame) -> None:
        self.archive = archive_df
        self.path = new_scratch_path(archive_df.sparkSession, "inbox")

    def deliver(self, batch_filter: Column) -> None:
        self.archive.filter(batch_filter).write.mode("append").parquet(self.path)

    def stream(self) -> DataFrame:
        return self.archive.sparkSession.readStream.schema(self.archive.schema).parquet(
            self.path
        )
