"""Tests for name matching across spellings and scripts, using labelled synthetic records."""

import random
from itertools import combinations

import pytest

from hinterland.operators.name_matching import match_across_scripts
from hinterland.runtime import create_small_dataframe
from hinterland.schemas import GENERIC_WORDS_SCHEMA
from tests.support import (
    index_by_id,
    make_gazetteer_df,
    great_circle_km,
    find_connected_components,
    make_record,
)

# (name, name of a record 100 m away, expected match evidence or None if they must not match)
LABELLED_PAIRS = [
    ("Aby", " ABY", "same_spelling"),
    ("Moskva", "Москва", "transliteration"),
    ("Žukovo", "Zhukovo", "transliteration"),
    ("Tsarevo", "Царево", "transliteration"),
    ("Khoni", "ხონი", "transliteration"),
    ("Lake Ek", "Ek, Lake", "word_order"),
    ("Нижний Лом", "Lom Nizhniy", "word_order"),
    ("Borg", "Upper Borg", "prefix"),
    ("Lower Dal", "Dal", "prefix"),
    ("Nes", "Nes, Upper", "prefix"),
    ("D'Aby", "Aby", "prefix"),
    ("Upper Vik", "Lower Vik", None),
    ("Strand", "Rare Strand", None),
    ("Holm", "Hamn", None),
    ("Halle", "Kale", None),
    ("Holm", "Colm", None),
    ("Tsarevo", "Karevo", None),
    ("--", "??", None),
    (None, None, None),
]
GEORGIAN_LETTERS = {"ხ": "kh", "ო": "o", "ნ": "n", "ი": "i"}


def run_name_matching(spark, *records):
    generic_words_df = create_small_dataframe(
        spark, [("Upper",), ("Lower",), ("D'",)], GENERIC_WORDS_SCHEMA
    )
    return match_across_scripts(
        make_gazetteer_df(spark, *records), generic_words_df, GEORGIAN_LETTERS
    )


def test_matches_by_transliteration_word_order_and_prefix_regardless_of_distant_records(
    spark,
):
    records = [
        make_record(
            2 * pair_idx + side,
            5,
            float(pair_idx),
            179.9995 + 0.001 * side,
            name=pair[side],
        )
        for pair_idx, pair in enumerate(LABELLED_PAIRS)
        for side in (0, 1)
    ]
    distant_records = [
        make_record(100 + i, 5, -40.0, float(i), name=f"Rare Name{i}")
        for i in range(30)
    ]
    matches = index_by_id(run_name_matching(spark, *records, *distant_records))
    assert {
        i: (row.group_id, row.match_id, row.evidence) for i, row in matches.items()
    } == {
        2 * pair_idx
        + side: (
            (2 * pair_idx, 2 * pair_idx, evidence)
            if side
            else (2 * pair_idx, None, None)
        )
        for pair_idx, (_, _, evidence) in enumerate(LABELLED_PAIRS)
        for side in (0, 1)
        if evidence
    }


def test_alternate_names_link_groups_and_stronger_evidence_outranks_distance(spark):
    records = (
        *[make_record(1, name="Aby")] * 2,
        make_record(2, name="Aby", feature_class="S"),
        make_record(3, 5, 0.1, name="Aby"),
        make_record(4, 5, None, name="Aby"),
        make_record(5, 5, -0.001, name="Dorn"),
        make_record(6, 5, 0.009, name="Аби", alternatenames=",Else, Дорн"),
        make_record(7, 5, 9.00118, name="Lake Ek"),
        make_record(8, 5, 8.999, name="Ek Lake"),
        make_record(9, 5, 9.0, name="Lake Ek"),
    )
    matches = index_by_id(run_name_matching(spark, *records))
    assert {i: row.group_id for i, row in matches.items()} == {
        1: 1,
        5: 1,
        6: 1,
        7: 7,
        8: 7,
        9: 7,
    }
    assert (matches[6].match_id, matches[6].spelling, matches[9].match_id) == (
        1,
        "аби",
        7,
    )
    assert matches[6].score == pytest.approx(0.9 * 0.75, abs=0.001)


def test_groups_are_connected_components_of_matching_pairs(spark):
    rng = random.Random(3)
    names = ["Aby", "Aby", "Upper Aby", "Lower Aby"]
    rows = [
        (i, rng.choice(names), rng.uniform(0, 0.25), rng.uniform(0, 0.25))
        for i in range(300)
    ]
    expected_pairs = (
        (left[0], right[0])
        for left, right in combinations(rows, 2)
        if (left[1] == right[1] or "Aby" in (left[1], right[1]))
        and great_circle_km(*left[2:], *right[2:]) <= 2
    )
    matches_df = run_name_matching(
        spark, *(make_record(i, 5, *position, name=name) for i, name, *position in rows)
    )
    assert find_connected_components(
        matches_df.select("geonameid", "group_id").collect()
    ) == find_connected_components(expected_pairs)


def test_large_duplicate_cluster_returns_one_row_per_record(spark):
    duplicates = [make_record(i, 5, (i % 100) / 1e5, name="Aby") for i in range(50_000)]
    totals_df = run_name_matching(spark, *duplicates).selectExpr(
        "count(*)", "count(match_id)", "max(group_id)"
    )
    assert totals_df.collect() == [(50_000, 49_999, 0)]
