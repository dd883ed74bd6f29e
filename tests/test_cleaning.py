"""Tests for cleaning rules, city list matching and data quality checks on small gazetteers."""

import math

import pytest

from hinterland import ListedCities, as_places, clean_gazetteer
from hinterland.operators import audits, quality
from hinterland.operators.cleaning import GLOBAL_DISTRICT_KEY, drop_duplicate_records
from hinterland.runtime import BROADCAST_BYTES, INLINE_CITIES
from tests.support import index_by_id, make_gazetteer_df, make_record, settings


@pytest.fixture
def cities(spark):
    return ListedCities.of(spark, ["Köping", "Stad"], {"Stad": "Old Stad"})


def collect_clean_ids(spark, cities, *records, **options):
    clean_df = clean_gazetteer(make_gazetteer_df(spark, *records), cities, **options)
    return sorted(row.geonameid for row in clean_df.collect())


def test_cleaning_keeps_anchors_and_ordinary_towns(spark, cities):
    records = [
        make_record(1, 2000, name="Stad", feature_code="PPLC", admin2_code="A"),
        make_record(2, 1000, name="Stad", admin2_code="A"),
        make_record(3, admin2_code="B"),
        make_record(4, feature_code="PPLX", admin2_code="B"),
        make_record(5, feature_class="S", feature_code="HTL", admin2_code="B"),
        make_record(6, 0, admin2_code="B"),
        make_record(7, None, admin2_code="B"),
    ]
    assert collect_clean_ids(spark, cities, *records) == [1, 3]


def test_cleaning_keeps_duplicates_and_rows_with_null_district(spark, cities):
    records = [
        make_record(1, name="Stad"),
        make_record(2, name="Köping"),
        make_record(3),
        make_record(3),
    ]
    assert collect_clean_ids(spark, cities, *records) == [1, 2, 3, 3]


def test_anchor_without_coordinates_still_suppresses_places_in_its_district(
    spark, cities
):
    records = [
        make_record(1, 9, math.nan, name="Stad", admin2_code="A"),
        make_record(2, admin2_code="A"),
    ]
    assert collect_clean_ids(spark, cities, *records) == []


def test_global_district_key_distinguishes_same_codes_across_countries(spark, cities):
    admin_codes = {"admin1_code": "01", "admin2_code": "A"}
    records = [
        make_record(1, name="Stad", country_code="AA", **admin_codes),
        make_record(2, country_code="AA", **admin_codes),
        make_record(3, country_code="BB", **admin_codes),
    ]
    assert collect_clean_ids(spark, cities, *records) == [1]
    assert collect_clean_ids(spark, cities, *records, district=GLOBAL_DISTRICT_KEY) == [
        1,
        3,
    ]


def test_audit_flags_town_suppressed_by_smaller_anchor(spark, cities):
    village = make_record(1, 40, name="Köping", admin2_code="A")
    gazetteer_df = make_gazetteer_df(
        spark, village, make_record(2, 90_000, 0.0, 1.0, admin2_code="A")
    )
    (suppressed,) = audits.find_suppressed_places(gazetteer_df, cities).collect()
    assert (
        suppressed.geonameid,
        suppressed.anchor_id,
        suppressed.larger_than_anchor,
    ) == (2, 1, True)
    assert suppressed.distance_km == pytest.approx(111.194927)


@pytest.mark.parametrize("inline_limit", [1000, 0], ids=["short_list", "long_list"])
def test_records_match_by_name_ascii_name_or_alias(spark, inline_limit):
    gazetteer_df = make_gazetteer_df(
        spark,
        make_record(1, name="Köping", asciiname="Koping"),
        make_record(2, name="Städ", asciiname="Stad"),
        make_record(3, alternatenames="x" * 9000 + ",Very Old Stadt"),
        make_record(4, alternatenames="Old Star,old stad"),
        make_record(5, name="Koping"),
        make_record(6, name="Stad "),
        make_record(7, alternatenames="a𐌲b"),
        make_record(8, name=None),
    )
    with settings(spark, {INLINE_CITIES.key: inline_limit}):
        cities = ListedCities.of(
            spark, ["Köping", "Stad", "G"], {"Stad": "Old Stad", "G": "𐌲"}
        )
        assert set(index_by_id(cities.candidates(gazetteer_df))) == {1, 2, 3, 7}


@pytest.mark.parametrize(
    "broadcast_bytes", [10_000, 0], ids=["few_repeats", "many_repeats"]
)
def test_drops_duplicates_and_keeps_unique_rows(spark, broadcast_bytes):
    gazetteer_df = make_gazetteer_df(
        spark, *[make_record(1, None, math.nan)] * 50, make_record(2), make_record(3)
    )
    with settings(spark, {BROADCAST_BYTES.key: broadcast_bytes}):
        assert set(index_by_id(drop_duplicate_records(gazetteer_df))) == {1, 2, 3}


def test_checks_count_nulls_as_missing_and_pass_at_exact_threshold(spark):
    df = spark.createDataFrame(
        [(1, "a", None), (0, "b", None), (None, "b", None), (9, "b", None)],
        "size long, code string, unset string",
    )
    checks = [
        quality.between("range", "size", 1, 9),
        quality.not_in_set("forbidden", "code", ["c"]),
        quality.in_set("a_quarter", "code", ["a"], mostly=0.25),
        quality.in_set("a_third", "code", ["a"], mostly=1 / 3),
        quality.in_set("no_values", "unset", ["a"]),
    ]
    assert [tuple(row) for row in quality.validate(df, checks).collect()] == [
        ("range", 4, 1, 1, False),
        ("forbidden", 4, 0, 0, True),
        ("a_quarter", 4, 0, 3, True),
        ("a_third", 4, 0, 3, False),
        ("no_values", 4, 4, 0, True),
    ]


def test_as_places_casts_weighted_points_to_places_schema(spark):
    columns = ["id", "name", "sales", "y", "x"]
    stores_df = spark.createDataFrame([(7, "Depot", 12.9, "1.5", math.nan)], columns)
    assert tuple(as_places(stores_df, "id", "sales", "y", "x").first()) == (
        7,
        "Depot",
        12,
        1.5,
        None,
    )
