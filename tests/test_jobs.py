"""Tests for batch jobs and their CLI: output tables, logging and rerun behavior."""

import logging
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hinterland import CatchmentModel, ListedCities, clean_gazetteer, grow_catchments
from hinterland.cli import main
from hinterland.operators.changes import (
    union_change_feeds,
    filter_as_of,
    build_record_history,
)
from hinterland.plans import ingest, sync
from hinterland.plans.catchments import grow_and_store
from hinterland.plans.quality_gate import audit_anchors
from hinterland.plans.resumable import grow_with_checkpoints
from hinterland.queries import changes_sql, inputs
from hinterland.schemas import GAZETTEER_SCHEMA, GAZETTEER_DELETES_SCHEMA, PLACE_COLUMNS
from hinterland.sources.stored import StoredTable
from hinterland.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    index_by_id,
    dump_line,
    frame,
    make_gazetteer_df,
    make_places_df,
    make_record,
    run_sql,
)

RECORDS = [
    make_record(1, 300_000, name="Stad", admin2_code="01", country_code="07"),
    make_record(2, 50_000, 0.01, admin2_code="01", country_code="07"),
    make_record(3, 1_500, 0.1, admin2_code="02", country_code="07"),
    make_record(4, 700, 5.0, admin2_code="02"),
    make_record(5, 700, None, admin2_code="02"),
]


@pytest.fixture
def run(spark, tmp_path, caplog):
    """Run a CLI command, replacing ``{}`` with a directory that holds a dump and a city list."""
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "AA.txt").write_text("\n".join(map(dump_line, RECORDS)))
    (tmp_path / "cities.csv").write_text("city_name,alias\nStad,\n")
    caplog.set_level(logging.INFO, "hinterland")
    return lambda command: main([arg.format(tmp_path) for arg in command.split()])


def read_stored_table(spark, path):
    return StoredTable(spark, str(path)).read()


def test_clean_then_grow_then_regrow(spark, tmp_path, caplog, run):
    assert run("clean {}/dump {}/export --cities {}/cities.csv") == 0
    assert "Cleaning kept 4 places; saved 3" in caplog.text

    assert run("grow {}/absent.csv {}/out --fallback {}/export") == 0
    assert (
        "Settled after 1 rounds" in caplog.text
        and "added_pop: Stad (+1,500)" in caplog.text
    )
    points = index_by_id(read_stored_table(spark, tmp_path / "out/points"))
    assert {i: point.metro_name for i, point in points.items()} == {3: "Stad", 4: None}
    assert read_stored_table(spark, tmp_path / "out/leaders").count() == 4

    assert run("regrow {}/out --threshold 1000000") == 0
    assert "there are no hubs" in caplog.text
    assert read_stored_table(spark, tmp_path / "out/hubs").isEmpty()
    assert read_stored_table(spark, tmp_path / "out/status").first().points == 3


def test_ingest_then_sync_then_build(spark, tmp_path, run):
    assert run("ingest {}/dump {}/typed") == run("ingest {}/dump {}/typed") == 0
    typed_df = StoredTable(
        spark, str(tmp_path / "typed"), schema=GAZETTEER_SCHEMA
    ).read()
    assert set(index_by_id(typed_df.filter("country_code = '07'"))) == {1, 2, 3}
    assert set(index_by_id(typed_df.filter("country_code IS NULL"))) == {4, 5}

    deletes_df = frame(
        spark,
        [{"geonameid": 4, "file_date": date(2025, 3, 1)}],
        GAZETTEER_DELETES_SCHEMA,
    )
    deletes_df.write.parquet(str(tmp_path / "deletes"))
    assert run("sync {}/current --snapshot {}/typed --deletes {}/deletes") == 0
    assert run("build {}/current {}/out --cities {}/cities.csv") == 0
    assert set(index_by_id(read_stored_table(spark, tmp_path / "out/places"))) == {1, 3}
    assert (
        read_stored_table(spark, tmp_path / "out/hubs").first().current_pop == 301_500
    )


def test_quality_gate_passes_fails_or_skips(tmp_path, caplog, capsys, run):
    assert run("validate {}/dump --cities {}/cities.csv") == 0
    (tmp_path / "others.csv").write_text("city_name,alias\nNowhere,\n")
    assert run("validate {}/dump --cities {}/others.csv") == 1
    assert capsys.readouterr().out.count("anchor_conflicts") == 2
    assert run("validate {}/absent --cities {}/cities.csv") == 0
    assert "Skipped the quality gate" in caplog.text


def test_quality_gate_validates_multi_country_dump_by_country(
    spark, tmp_path, capsys, run
):
    foreign_record = make_record(
        6, 900, 40.0, admin2_code="01", admin1_code="1", country_code="BB"
    )
    domestic_records = (place | {"admin1_code": "1"} for place in RECORDS[:2])
    (tmp_path / "two.txt").write_text(
        "\n".join(map(dump_line, [*domestic_records, foreign_record]))
    )
    assert run("validate {}/two.txt --cities {}/cities.csv --by-country") == 0
    assert "|anchor_conflicts|2|0|true|" in capsys.readouterr().out.replace(" ", "")


def test_ingest_tolerates_malformed_fields_and_read_country_prunes_partitions(
    spark, tmp_path, capsys
):
    # Synthetic records with malformed fields.
    malformed = [
        make_record(6, country_code="x/" * 150),
        make_record(7, name="one\rline", country_code="BB"),
    ]
    (tmp_path / "dump.txt").write_bytes(
        "\r\n".join(map(dump_line, RECORDS + malformed)).encode()
    )
    target_path = str(tmp_path / "typed")
    table = ingest.ingest_gazetteer(spark, str(tmp_path / "dump.txt"), target_path)
    assert_same_rows(table.read(), make_gazetteer_df(spark, *RECORDS, *malformed))
    for country_code, expected_ids in {
        "07": {1, 2, 3},
        None: {4, 5},
        "x/" * 150: {6},
    }.items():
        assert (
            set(index_by_id(ingest.read_country(spark, target_path, country_code)))
            == expected_ids
        )
    ingest.read_country(spark, target_path, "BB").explain("formatted")
    assert re.search(r"PartitionFilters: .*country#\d+ = BB", capsys.readouterr().out)


def test_consolidate_merges_source_files_into_one_export(spark, tmp_path, caplog, run):
    (tmp_path / "a.csv").write_text("geonameid,name,latitude,longitude\n1,Refused,0,0")
    (tmp_path / "b.csv").write_text(
        "longitude,latitude,population,geonameid\n3,2,50,1\n3,2,,2"
    )
    (tmp_path / "c.csv").write_text(
        "geonameid,population,latitude,longitude\n1,7\n2,7\n3,7"
    )
    assert run("consolidate {}/out --sources {}/c.csv {}/a.csv {}/b.csv") == 0
    assert run("consolidate {}/out --sources {}/a.csv") == 2
    export_df = spark.read.csv(str(tmp_path / "out"), header=True)
    rows = export_df.select(
        "geonameid", "population", "latitude", "file_name"
    ).collect()
    assert sorted(rows) == [("1", "50", "2.0", "b.csv"), ("3", "7", None, "c.csv")]
    assert "a.csv lacks the columns population" in caplog.text


def test_invalid_input_logs_error_and_returns_nonzero_exit_code(caplog, run):
    assert run("grow {}/absent.csv {}/out") == 2
    assert run("regrow {}/out --min-km 100") == 2
    assert run("query unheard_of {}") == 2
    assert "no places file" in caplog.text and "min_km <= max_km" in caplog.text


def test_queries_can_be_listed_and_run(spark, tmp_path, awkward_folder, capsys, run):
    assert run("list") == 0 and "grow_catchments " in capsys.readouterr().out
    assert run(f"query seed_hubs {awkward_folder} --target {{}}/hubs") == 0
    assert (
        read_stored_table(spark, tmp_path / "hubs").agg(F.min("population")).first()[0]
        == 200_000
    )


def test_watch_processes_each_file_exactly_once(spark, tmp_path, run):
    assert run("watch {}/dump {}/out") == 0
    (tmp_path / "dump" / "BB.txt").write_text(dump_line(make_record(6)))
    assert run("watch {}/dump {}/out") == 0
    assert set(index_by_id(spark.read.parquet(str(tmp_path / "out/result")))) == {
        1,
        2,
        3,
        4,
        6,
    }


def test_anchor_audit_logs_each_conflicting_city(spark, caplog):
    audit = audit_anchors(
        make_gazetteer_df(spark, *RECORDS), ListedCities.of(spark, ["Stad"])
    )
    assert (audit.conflicts, audit.passed) == (1, False)
    assert "Stad shares district 01 with 1 rows" in caplog.text


def test_each_input_line_is_either_accepted_or_quarantined(
    spark, tmp_path, awkward_folder
):
    lines_df = read_table(spark, awkward_folder, "gazetteer_lines")
    ingest.validate_and_store_lines(lines_df, str(tmp_path))
    tables = ingest.validate_and_store_lines(lines_df, str(tmp_path))
    accepted_df = tables.accepted.read()
    quarantined_df = tables.quarantine.read()
    line_numbers_df = accepted_df.select("line_no").union(
        quarantined_df.select("line_no")
    )
    assert_same_rows(line_numbers_df, lines_df.select("line_no"))
    assert quarantined_df.select("reason").distinct().count() == 5
    assert accepted_df.select(*GAZETTEER_SCHEMA.names).schema == GAZETTEER_SCHEMA


@pytest.fixture
def three_rounds(spark):
    rows = [
        (1, 200_000),
        (2, 150_000, 0.0, 0.15),
        (3, 90_000, 0.0, 0.22),
        (4, 5, 0.0, 0.26),
    ]
    return make_places_df(spark, *rows, (5, 5, 9.0, 9.0))


@pytest.mark.parametrize("max_rounds", [3, 19])
def test_stored_status_matches_run(tmp_path, three_rounds, max_rounds):
    result = grow_and_store(
        three_rounds, str(tmp_path), CatchmentModel(max_rounds=max_rounds)
    )
    assert result.status == (1, 4, 3, 240_005, 3, max_rounds > 3)


@pytest.mark.parametrize("stop_after", [1, 3])
def test_resumed_run_matches_uninterrupted_run(tmp_path, three_rounds, stop_after):
    stopped = grow_with_checkpoints(three_rounds, str(tmp_path), stop_after=stop_after)
    assert stopped.assignments.count() == stop_after and not stopped.finished
    resumed = grow_with_checkpoints(three_rounds, str(tmp_path))
    uninterrupted = grow_catchments(three_rounds)
    assert_same_rows(resumed.assignments, uninterrupted.assignments)
    assert_same_rows(resumed.hubs, uninterrupted.hubs)


def test_resume_recomputes_incomplete_checkpoint_and_skips_finished_run(
    tmp_path, three_rounds
):
    grow_with_checkpoints(three_rounds, str(tmp_path), stop_after=2)
    max(Path(tmp_path / "hubs").glob("*/_SUCCESS")).unlink()
    finished = grow_with_checkpoints(three_rounds, str(tmp_path))
    assert (
        finished.hubs.first().added_pop == 240_005
        and len(index_by_id(finished.assignments)) == 3
    )

    files_before = sorted(tmp_path.rglob("*"))
    assert_same_rows(
        grow_with_checkpoints(three_rounds, str(tmp_path)).assignments,
        finished.assignments,
    )
    assert sorted(tmp_path.rglob("*")) == files_before
    with pytest.raises(ValueError, match="holds a run"):
        grow_with_checkpoints(three_rounds, str(tmp_path), CatchmentModel(max_km=50))


def test_merge_handles_out_of_order_and_replayed_batches(
    spark, tmp_path, awkward_folder
):
    changes_df, deletes_df = inputs.read_change_feeds(spark, awkward_folder)
    sync.GazetteerStore(spark, str(tmp_path)).load_snapshot(
        inputs.read_gazetteer(spark, awkward_folder)
    )
    for day_condition in ("> 3", "<= 3", "> 3"):
        store = sync.GazetteerStore(spark, str(tmp_path))
        batch_filter = f"day(file_date) {day_condition}"
        store.merge(changes_df.filter(batch_filter), deletes_df.filter(batch_filter))
    assert_same_rows(store.read(), run_sql(changes_sql.CURRENT_RECORDS, awkward_folder))


def test_history_supports_point_in_time_queries(spark, awkward_folder):
    gazetteer_df = inputs.read_gazetteer(spark, awkward_folder)
    history_df = build_record_history(
        gazetteer_df,
        union_change_feeds(*inputs.read_change_feeds(spark, awkward_folder)),
    )
    before_df, after_df = (
        filter_as_of(history_df, F.lit(day))
        for day in (date(2025, 2, 28), date(2025, 3, 5))
    )
    assert_same_rows(before_df, gazetteer_df.select(*PLACE_COLUMNS).distinct())
    current_records = run_sql(changes_sql.CURRENT_RECORDS, awkward_folder)
    assert_same_rows(after_df, current_records.select(PLACE_COLUMNS))


def test_incremental_refresh_of_clean_places_matches_full_recompute(
    spark, tmp_path, awkward_folder
):
    gazetteer_df = inputs.read_gazetteer(spark, awkward_folder)
    cities = inputs.cities(spark, awkward_folder)
    table = sync.get_places_table(spark, str(tmp_path))
    table.replace(clean_gazetteer(gazetteer_df, cities).distinct())
    events_df = union_change_feeds(*inputs.read_change_feeds(spark, awkward_folder))
    sync.refresh_clean_places(table, gazetteer_df, events_df, cities)
    current_df = spark.createDataFrame(
        run_sql(changes_sql.CURRENT_RECORDS, awkward_folder)
    )
    assert_same_rows(table.read(), clean_gazetteer(current_df, cities))


def test_applying_corrections_is_idempotent(spark, tmp_path, awkward_folder):
    table = sync.get_places_table(spark, str(tmp_path))
    table.replace(inputs.places(spark, awkward_folder))
    for _ in range(2):
        sync.correct_places(table, read_table(spark, awkward_folder, "place_updates"))
    assert_same_rows(
        table.read(), run_sql(changes_sql.CORRECTED_PLACES, awkward_folder)
    )
