"""Tests for streaming job state after each micro-batch and recovery from mid-batch crashes."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from hinterland import ListedCities, schemas, seed_hubs
from hinterland.runtime import get_shared_dir
from hinterland.sources.files import list_dir
from hinterland.sources.stored import StoredTable
from hinterland.streaming import assignment, cleaning, feeds
from tests.support import (
    index_by_id,
    frame,
    make_gazetteer_df,
    make_places_df,
    make_record,
    settings,
)


class StreamJobHarness:
    """Sends rows to a streaming job, recreating the job for each batch to simulate a restart."""

    def __init__(self, spark, base_dir, schema, job_factory, **job_kwargs):
        self.spark = spark
        self.schema = schema
        self.inbox = str(base_dir / "inbox")
        self.prepare = lambda stream_df: job_factory(
            stream_df, target=str(base_dir / "target"), **job_kwargs
        )

    def send(self, *rows):
        if rows:
            frame(self.spark, rows, self.schema).write.mode("append").parquet(
                self.inbox
            )
        job = self.prepare(
            self.spark.readStream.schema(self.schema).parquet(self.inbox)
        )
        job.catch_up()
        return job.read()

    def send_and_crash(self, *rows, after):
        """Fail the batch after its first call to the named ``StoredTable`` method, then restart."""
        original_write = getattr(StoredTable, after)

        def write_then_fail(*args):
            original_write(*args)
            raise RuntimeError("crash made up for the test")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(StoredTable, after, write_then_fail)
            self.send(*rows)
        return self.send()


def make_change(change_id, day, record, received=None):
    received_at = datetime(2025, 3, received or day + 1, tzinfo=UTC)
    metadata = {
        "change_id": change_id,
        "file_date": date(2025, 3, day),
        "received_at": received_at,
    }
    return record | metadata


def update(update_id, day, geonameid, **fields):
    updated_at = datetime(2025, 3, day, tzinfo=UTC)
    return {
        "update_id": update_id,
        "updated_at": updated_at,
        "geonameid": geonameid,
        **fields,
    }


def test_late_or_larger_anchor_retracts_earlier_places(spark, tmp_path):
    cities = ListedCities.of(spark, ["Stad"])
    harness = StreamJobHarness(
        spark, tmp_path, schemas.GAZETTEER_SCHEMA, cleaning.keep_clean, cities=cities
    )
    village = make_record(1, admin2_code="A")
    other_district_place = make_record(2, admin2_code="B")
    small_anchor, large_anchor = (
        make_record(i, 10**i, name="Stad", admin2_code="A") for i in (3, 4)
    )

    assert set(
        index_by_id(harness.send(village, other_district_place, other_district_place))
    ) == {1, 2}
    assert set(index_by_id(harness.send(small_anchor, other_district_place))) == {2, 3}
    assert set(index_by_id(harness.send_and_crash(large_anchor, after="merge"))) == {
        2,
        4,
    }
    assert set(index_by_id(harness.send(village, small_anchor))) == {2, 4}


def test_each_change_is_assigned_exactly_once(spark, tmp_path):
    hubs = seed_hubs(make_places_df(spark, (1, 200_000)))
    harness = StreamJobHarness(
        spark,
        tmp_path,
        schemas.GAZETTEER_CHANGES_SCHEMA,
        assignment.assign_changes,
        hubs=hubs,
    )
    near_change = make_change(10, 1, make_record(2, 5, 0.1))
    far_change = make_change(11, 2, make_record(2, 5, 9.0))
    harness.send_and_crash(near_change, near_change, after="append")
    assignments = index_by_id(
        harness.send(
            near_change, far_change, make_change(12, 2, make_record(3, 200_000))
        ),
        "change_id",
    )
    assert {change_id: row.metro_id for change_id, row in assignments.items()} == {
        10: 1,
        11: None,
    }


def test_moved_point_is_removed_from_previous_hub_totals(spark, tmp_path):
    places_df = make_places_df(
        spark, (1, 200_000), (2, 200_000, 5.0), (3, 100, 0.1), (4, 10, 0.1)
    )
    harness = StreamJobHarness(
        spark,
        tmp_path,
        schemas.PLACE_UPDATES_SCHEMA,
        assignment.keep_hub_gains,
        places=places_df,
    )

    def collect_totals(df):
        return sorted(map(tuple, df.collect()))

    after_move_df = harness.send_and_crash(update(1, 5, 3, latitude=5.1), after="merge")
    assert collect_totals(after_move_df) == [(1, 1, 10), (2, 1, 100)]
    late_update = update(2, 1, 3, latitude=0.0, population=70)
    hub_update = update(3, 1, 1, latitude=9.0)
    assert collect_totals(harness.send(late_update, hub_update)) == [
        (1, 1, 10),
        (2, 1, 70),
    ]
    assert collect_totals(harness.send(update(4, 6, 3, latitude=40.0))) == [
        (1, 1, 10),
        (2, 0, 0),
    ]


def test_late_changes_update_counts_for_their_file_date(spark, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, schemas.GAZETTEER_CHANGES_SCHEMA, feeds.count_daily_changes
    )
    on_time_change = make_change(1, 1, make_record(1))
    late_change = make_change(2, 1, make_record(2, 5, 91.0), received=3)
    assert harness.send(on_time_change).first()[2:5] == (1, 0, 0)
    (daily_counts,) = harness.send_and_crash(
        on_time_change, late_change, after="merge"
    ).collect()
    assert daily_counts[:5] == (date(2025, 3, 1), None, 2, 1, 1)


def test_out_of_order_changes_recompute_threshold_crossings(spark, tmp_path):
    gazetteer_df = make_gazetteer_df(spark, make_record(1, 100))
    job = feeds.flag_threshold_crossings
    harness = StreamJobHarness(
        spark, tmp_path, schemas.GAZETTEER_CHANGES_SCHEMA, job, gazetteer=gazetteer_df
    )

    def collect_crossings(df):
        return sorted(
            (row.change_id, row.direction, row.old_population) for row in df.collect()
        )

    assert collect_crossings(
        harness.send(make_change(30, 3, make_record(1, 300_000)))
    ) == [(30, "promoted", 100)]
    late_change = make_change(10, 1, make_record(1, 250_000), received=9)
    assert collect_crossings(harness.send_and_crash(late_change, after="append")) == [
        (10, "promoted", 100)
    ]
    assert collect_crossings(
        harness.send(make_change(20, 2, make_record(1, None), received=10))
    ) == [
        (10, "promoted", 100),
        (20, "demoted", 250_000),
        (30, "promoted", None),
    ]


@pytest.mark.parametrize(
    ("job", "schema", "edit"),
    [
        (
            assignment.keep_hub_gains,
            schemas.PLACE_UPDATES_SCHEMA,
            lambda i: update(i, 1, i, population=9),
        ),
        (
            feeds.flag_threshold_crossings,
            schemas.GAZETTEER_CHANGES_SCHEMA,
            lambda i: make_change(i, 1, make_record(i)),
        ),
    ],
    ids=["hub gains", "threshold crossings"],
)
def test_single_row_batch_avoids_full_scan_and_cleans_up_staging_files(
    spark, tmp_path, job, schema, edit
):
    def get_bytes_read():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    def write_input_row(geonameid):
        frame(spark, [edit(geonameid)], schema).write.mode("append").parquet(inbox_path)

    source_path, inbox_path, target_path = (
        str(tmp_path / name) for name in ("source", "inbox", "target")
    )
    column_exprs = [
        "id AS geonameid",
        "if(id = 0, 300000, pmod(xxhash64(id), 200000)) AS population",
    ]
    column_exprs += ["rand(1) * 60 AS latitude", "rand(2) * 60 AS longitude"]
    column_exprs += ["'P' AS feature_class", "'PPL' AS feature_code"]
    spark.range(1_000_000).selectExpr(*column_exprs).write.parquet(source_path)
    write_input_row(5)
    stream_job = job(
        spark.readStream.schema(schema).parquet(inbox_path),
        spark.read.parquet(source_path),
        target_path,
    )

    # Disable vectored reads because they bypass the Hadoop FileSystem byte counters.
    with settings(spark, {"parquet.hadoop.vectored.io.enabled": False}):
        stream_job.catch_up()
        write_input_row(654_321)
        bytes_read_before = get_bytes_read()
        staging_entries_before = list_dir(spark, get_shared_dir(spark))
        stream_job.catch_up()
    target_size_bytes = sum(
        file.stat().st_size for file in (tmp_path / "target").rglob("*.parquet")
    )
    assert 0 < get_bytes_read() - bytes_read_before < target_size_bytes / 10
    assert list_dir(spark, get_shared_dir(spark)) == staging_entries_before
