"""Tests for duplicate detection, using labelled synthetic records."""

import pytest

from hinterland.operators import duplicates
from hinterland.runtime import CELL_CAPACITY
from tests.support import make_gazetteer_df, make_record, settings


@pytest.mark.parametrize("capacity", [1000, 0], ids=["sparse", "crowded"])
def test_compares_long_names_without_truncation(spark, capacity):
    prefix = "ab" * 100
    names = [
        prefix + "x",
        prefix + "y",
        prefix + "yz",
        "ba" * 100 + "x",
        prefix.upper() + "X",
    ]
    gazetteer_df = make_gazetteer_df(
        spark, *(make_record(i, name=name) for i, name in enumerate(names, 1))
    )
    with settings(spark, {CELL_CAPACITY.key: capacity}):
        pairs = duplicates.find_near_duplicate_places(gazetteer_df).collect()
    assert sorted(
        (pair.geonameid, pair.other_id, pair.name_edits) for pair in pairs
    ) == [
        (1, 2, 1),
        (1, 5, 0),
        (2, 3, 1),
        (2, 5, 1),
    ]


def test_groups_large_duplicate_cluster_without_enumerating_pairs(spark):
    records = [
        make_record(i, i % 7, (i % 100) / 1e5, name="Aby") for i in range(50_000)
    ]
    groups_df = duplicates.group_duplicate_places(make_gazetteer_df(spark, *records))
    assert groups_df.groupBy("survivor_id", "group_size").count().collect() == [
        (6, 50_000, 50_000)
    ]
