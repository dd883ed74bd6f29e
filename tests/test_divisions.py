"""Tests for the administrative division hierarchy, using synthetic records."""

from hinterland.operators.divisions import PATH_COLUMNS, link_admin_divisions
from tests.support import index_by_id, make_gazetteer_df, make_record


def make_division_record(geonameid, feature_code, *path_codes, feature_class="A"):
    feature_fields = {"feature_class": feature_class, "feature_code": feature_code}
    return make_record(
        geonameid, **feature_fields, **dict(zip(PATH_COLUMNS, path_codes))
    )


def test_records_link_to_their_lowest_division_and_skip_missing_levels(spark):
    gazetteer_df = make_gazetteer_df(
        spark,
        make_division_record(1, "ADM1", "AA", "01"),
        make_division_record(2, "ADM1", "AA", "01", "7", "x"),
        make_division_record(3, "ADM3", "AA", "01", "7", "x"),
        *[make_division_record(4, "PPL", "AA", "01", "7", "x", "y", feature_class="P")]
        * 2,
        make_division_record(5, "ADM1", "AA", "01", None, "x", feature_class=None),
        make_division_record(6, None, "AA", "1"),
        make_division_record(7, "ADM1", "AA", "00"),
        make_division_record(8, "ADM2", "AA", "00", "7"),
        make_division_record(9, "PPL", None, "01"),
    )
    actual_links = {
        i: tuple(row[1:])
        for i, row in index_by_id(link_admin_divisions(gazetteer_df)).items()
    }
    expected_links = {
        3: (1, 1, "Place 1", 1),
        4: (2, 3, "Place 3", 3),
        5: (1, 1, "Place 1", 1),
    }
    assert (
        actual_links
        == dict.fromkeys(range(1, 10), (0, None, None, None)) | expected_links
    )
