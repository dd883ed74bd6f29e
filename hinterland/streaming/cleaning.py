"""Clean gazetteer records as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns
from hinterland.operators.cities import ListedCities
from hinterland.operators.cleaning import (
    DISTRICT_KEY,
    dedup_by_key,
    drop_incomplete,
    filter_inhabited,
    project_places,
    is_unsuppressed,
)
from hinterland.operators.joins import join_lookup
from hinterland.runtime import Measured, materialize
from hinterland.schemas import PLACE_COLUMNS
from hinterland.sources.gazetteer_text import parse_lines
from hinterland.sources.stored import TOMBSTONE_COLUMN, StoredTable
from hinterland.streaming.job import StreamJob, for_each_batch, get_result_table


def ingest_inhabited(lines: DataFrame, target: str) -> StreamJob:
    """Parse a stream of raw lines and append the inhabited places with coordinates, exactly once.

    Columns other than ``line`` are passed through, ahead of the place columns.
    """
    passthrough_columns = [name for name in lines.columns if name != "line"]
    places = drop_incomplete(filter_inhabited(parse_lines(lines))).select(
        *passthrough_columns, *PLACE_COLUMNS
    )
    path = f"{target}/result"
    reader = lines.sparkSession.read.schema(places.schema)
    writer = places.writeStream.format("parquet").option("path", path)
    return StreamJob(writer, target, lambda: reader.parquet(path))


def keep_clean(records: DataFrame, cities: ListedCities, target: str) -> StreamJob:
    """Maintain a table that, after each batch, equals the result of cleaning all records so far.

    A district's anchor can only be replaced by a larger one, so a suppressed place is never
    restored. The anchors are therefore the only state needed besides the result, and the
    result is rescanned only when a batch introduces a new anchor.
    """
    clean_table = get_result_table(records, target, [*DISTRICT_KEY, "geonameid"])
    anchor_table = StoredTable(records.sparkSession, f"{target}/anchors", DISTRICT_KEY)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        current_anchors = _select_current_anchors(
            cities.candidates(batch), anchor_table
        )
        new_anchors = current_anchors.frame.filter("is_new").drop("is_new")

        def flag_suppressed(places: DataFrame, anchors: DataFrame) -> DataFrame:
            lookup = current_anchors.derive(anchors.select(*DISTRICT_KEY, "anchor_id"))
            return join_lookup(places, lookup, DISTRICT_KEY, "left").select(
                *PLACE_COLUMNS, (~is_unsuppressed()).alias(TOMBSTONE_COLUMN)
            )

        incoming = drop_incomplete(project_places(batch))
        changes = (
            flag_suppressed(incoming, current_anchors.frame)
            .filter(~F.col(TOMBSTONE_COLUMN))
            .distinct()
        )
        if current_anchors.metrics["new"] and clean_table.exists():
            affected = join_lookup(
                clean_table.read(),
                current_anchors.derive(new_anchors),
                DISTRICT_KEY,
                "left_semi",
            )
            changes = changes.unionByName(
                flag_suppressed(affected, new_anchors).filter(F.col(TOMBSTONE_COLUMN))
            )
        clean_table.merge(changes, batch_id)
        if current_anchors.metrics["new"]:
            anchor_table.merge(new_anchors, batch_id)

    return StreamJob(
        for_each_batch(filter_inhabited(records), merge_batch), target, clean_table.read
    )


def _select_current_anchors(
    candidates: DataFrame, anchor_table: StoredTable
) -> Measured:
    """Select each district's anchor from the candidates and stored anchors, flagging new ones."""
    anchor_columns = alias_columns(
        anchor_id="geonameid", population="population", is_new=F.lit(True)
    )
    all_candidates = candidates.select(*DISTRICT_KEY, *anchor_columns)
    if anchor_table.exists():
        all_candidates = all_candidates.unionByName(
            anchor_table.read().withColumn("is_new", F.lit(False))
        )
    current_anchors = dedup_by_key(
        all_candidates, DISTRICT_KEY, [F.desc("population"), "anchor_id", "is_new"]
    )
    return materialize(current_anchors, new=F.count_if("is_new"))
