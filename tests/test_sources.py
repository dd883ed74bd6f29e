"""Tests for file sources and versioned tables. All malformed lines and files are synthetic."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hinterland.schemas import PLACE_COLUMNS, PLACES_SCHEMA
from hinterland.sources import places_csv, stored
from hinterland.sources.gazetteer_text import read_gazetteer
from hinterland.sources.stored import (
    TOMBSTONE_COLUMN,
    StoredTable,
    list_superseded_dirs,
)
from tests.support import (
    assert_same_rows,
    index_by_id,
    dump_line,
    frame,
    make_record,
    settings,
)

SPARK_ERRORS = (Py4JJavaError, PySparkException)
HEADER = ",".join(PLACE_COLUMNS)


def test_malformed_field_does_not_affect_other_fields(spark, tmp_path):
    lines = [
        dump_line(make_record(1, 2**40, name='"Unclosed \\', admin2_code="0201")),
        dump_line(make_record(2, "abc", "NaN", elevation=2**31)) + "\tsurplus",
        "",
        "3\t Short ",
    ]
    (tmp_path / "AA.txt").write_bytes("\r\n".join(lines).encode())
    rows = index_by_id(read_gazetteer(spark, str(tmp_path)))
    assert rows[1].name == '"Unclosed \\'
    assert (rows[1].population, rows[1].admin2_code) == (2**40, "0201")
    assert (rows[2].population, rows[2].latitude, rows[2].elevation) == (
        None,
        None,
        None,
    )
    assert (rows[2].longitude, rows[2].modification_date) == (0.0, None)
    assert (rows[3].name, rows[3].asciiname, len(rows)) == (" Short ", None, 3)


def test_csv_round_trip_preserves_special_characters_and_rerun_overwrites_export(
    spark, tmp_path
):
    names = [
        " padded ",
        'a "b", c',
        "end\\",
        '\\"',
        "two\nlines",
        "#1",
        "NULL",
        "𐌲é",
        None,
    ]
    rows = [
        make_record(i, name=name, admin2_code="007") for i, name in enumerate(names)
    ]
    target_path = str(tmp_path / "new" / "folder")
    for places_df in (
        frame(spark, rows, PLACES_SCHEMA).repartition(3),
        frame(spark, rows[:2], PLACES_SCHEMA),
    ):
        export_dir = places_csv.write_places(places_df, target_path)
        assert_same_rows(places_csv.read_export(spark, target_path), places_df)
    raw_df = spark.read.csv(target_path, header=True, recursiveFileLookup=True)
    assert sorted(row.geonameid for row in raw_df.collect()) == ["0", "1"]
    assert all(
        part_file.read_text().startswith(HEADER)
        for part_file in Path(export_dir).glob("*.csv")
    )
    assert (
        places_csv.read_export(spark, target_path, schema=None).first().admin2_code == 7
    )


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("keep me")
    with pytest.raises(ValueError, match="notes.csv"):
        places_csv.write_places(
            frame(spark, [make_record(1)], PLACES_SCHEMA), str(tmp_path)
        )
    assert [path.read_text() for path in tmp_path.iterdir()] == ["keep me"]


def test_resolves_columns_by_name_and_rejects_invalid_headers(spark, tmp_path):
    def write_and_read(*lines):
        (tmp_path / "sent in.csv").write_text("\n".join(lines))
        return places_csv.read_place_rows(
            spark, str(tmp_path / "sent in.csv")
        ).collect()

    reordered_csv = (
        "\ufeffnote,geonameid,name,latitude,longitude,population",
        "x,1,Stad,52.2,21.0,1700000",
    )
    (place,) = write_and_read(*reordered_csv, reordered_csv[0])
    assert place[:8] == (1, "Stad", 1_700_000, 52.2, 21.0, None, None, None)
    with pytest.raises(places_csv.MissingColumnsError, match="geonameid, population"):
        write_and_read("id,name,latitude,longitude", "1,Stad,52.2,21.0")
    with pytest.raises(SPARK_ERRORS, match="headers that differ"):
        write_and_read(HEADER, "2,Aby,5", *reordered_csv)


def test_deduplication_uses_first_row_per_id_across_file_splits(spark, tmp_path):
    lines = [
        HEADER,
        "0,first lacks a population,",
        *(f"{n % 10},x,{n}" for n in range(1, 3000)),
    ]
    (tmp_path / "places.csv").write_text("\n".join([*lines, HEADER]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        raw_df = places_csv.read_place_rows(spark, str(tmp_path / "places.csv"))
        places = places_csv.select_valid_places(raw_df).collect()
    assert {place.geonameid: place.population for place in places} == {
        n: n for n in range(1, 10)
    }


def test_skips_missing_files_but_fails_on_corrupt_files(spark, tmp_path, caplog):
    missing_path, corrupt_path, valid_path = (
        str(tmp_path / name) for name in ("no.csv", "bad.csv.gz", "good.csv")
    )
    Path(corrupt_path).write_text("not gzip")
    Path(valid_path).write_text("1,Aby,5")

    assert (
        places_csv.read_first_available(
            spark, [missing_path, valid_path, corrupt_path]
        ).path
        == valid_path
    )
    empty_result = places_csv.read_first_available(spark, [missing_path])
    assert empty_result.path is None and "No places file" in caplog.text
    assert_same_rows(
        places_csv.select_valid_places(empty_result.rows),
        frame(spark, [], PLACES_SCHEMA),
    )
    with pytest.raises(SPARK_ERRORS):
        places_csv.read_first_available(
            spark, [corrupt_path, valid_path]
        ).rows.collect()


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "key string, value long")


def read_table_as_dict(spark, path):
    return dict(StoredTable(spark, str(path), ["key"]).read().collect())


def test_merge_upserts_and_deletes_rows_and_supports_null_keys(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"])
    table.replace(pairs(spark, ("a", 1), ("b", 1), (None, 1)))
    snapshot_df = table.read()
    table.merge(pairs(spark, ("a", 2), ("c", 2), (None, 2)))
    table.merge(
        pairs(spark, ("b", 0), ("c", 3)).withColumn(
            TOMBSTONE_COLUMN, F.col("value") == 0
        )
    )
    assert (
        read_table_as_dict(spark, tmp_path) == {"a": 2, "c": 3, None: 2}
        and table.read().count() == 3
    )
    assert dict(snapshot_df.collect()) == {"a": 1, "b": 1, None: 1}


def test_failed_or_uncommitted_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"])
    table.replace(pairs(spark, ("a", 1)))
    with pytest.raises(SPARK_ERRORS):
        table.replace(
            pairs(spark, ("b", 1), ("c", 0)).selectExpr("key", "1 DIV value AS value")
        )
    table.merge(pairs(spark, ("a", 9)))
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert read_table_as_dict(spark, tmp_path) == {"a": 1}
    table.merge(pairs(spark, ("b", 2)))
    assert read_table_as_dict(spark, tmp_path) == {"a": 1, "b": 2}


def test_replayed_batch_is_skipped_even_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "PATCHES_PER_SNAPSHOT", 2)
    table = StoredTable(spark, str(tmp_path), ["key"])
    for batch_id in range(3):
        table.merge(pairs(spark, ("a", batch_id), (str(batch_id), batch_id)), batch_id)
        table.merge(pairs(spark, ("a", 99)), batch_id)
    assert read_table_as_dict(spark, tmp_path) == {"a": 2, "0": 0, "1": 1, "2": 2}
    assert len(list_superseded_dirs(spark, str(tmp_path))) == 3


def test_tiered_compaction_of_appends_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "APPENDS_PER_COMPACTION", 3)
    table = StoredTable(spark, str(tmp_path))
    for batch_id in [*range(9), 8, 9]:
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert [
        version.tier for version in stored.list_active_versions(spark, str(tmp_path))
    ] == [2, 0]
    assert sorted(row.id for row in table.read().collect()) == list(range(10))
    assert len(list_superseded_dirs(spark, str(tmp_path))) == 12


def test_replace_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileNotFoundError):
        read_table_as_dict(spark, tmp_path)
    for value in (1, 2):
        StoredTable(spark, str(tmp_path)).replace(pairs(spark, (str(value), value)))
    assert (
        read_table_as_dict(spark, tmp_path) == {"2": 2}
        and (tmp_path / "notes.txt").exists()
    )
