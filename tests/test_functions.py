"""Tests for column expressions, using hand-picked values."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hinterland import functions as H
from hinterland.functions.names import sound_skeleton, with_one_deletion
from hinterland.functions.numbers import parse_truncated
from hinterland.functions.polygons import trace_polygons
from hinterland.model import CatchmentModel
from tests.support import winding_number


@pytest.fixture
def evaluate(spark):
    """Apply a column function to each case (a literal or a tuple of literals) in a single query."""

    def apply(function, *cases):
        arguments = (case if isinstance(case, tuple) else (case,) for case in cases)
        return list(
            spark.range(1)
            .select(*(function(*map(F.lit, a)) for a in arguments))
            .first()
        )

    return apply


def test_haversine_handles_antimeridian_and_poles(evaluate):
    cases = {
        (52.2297, 21.0122, 52.16, 20.8): 16.409183,
        (0.0, 179.95, 0.0, -179.95): 11.119493,
        (89.95, 0.0, 89.95, 180.0): 11.119493,
        (10.0, 350.0, 10.0, -10.0): 0.0,
        (0.0, 0.0, 0.0, 180.0): math.pi * 6371,
    }
    assert evaluate(H.haversine_km, *cases) == pytest.approx(
        list(cases.values()), abs=1e-6
    )


def test_haversine_is_null_without_finite_coordinates(evaluate):
    cases = [
        (None, 0.0, 0.0, 0.0),
        (0.0, math.nan, 0.0, 0.0),
        (0.0, 0.0, -math.inf, 0.0),
    ]
    assert evaluate(H.haversine_km, *cases) == [None] * 3


def test_radius_increases_with_population_and_saturates(evaluate):
    radii = evaluate(H.reach_km, 0, 200_000, 400_000, 1_700_000, 10**10)
    assert radii == pytest.approx([10, 20.353915, 29.367785, 65.370979, 90])


def test_decay_score_is_zero_beyond_radius(evaluate):
    scores = evaluate(
        H.decay_score, (0.0, 20.0), (20.0, 20.0), (20.001, 20.0), (None, 20.0)
    )
    assert scores == pytest.approx([1, 0.246597, 0, 0], abs=1e-6)


def test_growth_pct_is_null_for_zero_baseline(evaluate):
    assert evaluate(H.growth_pct, (60, 200), (5, 0)) == [30.0, None]


def test_report_formats(evaluate):
    assert evaluate(H.format_count, 0, 1234567) == ["0", "1,234,567"]
    assert evaluate(H.format_gain, 1234) == ["+1,234"]
    assert evaluate(H.format_growth, 1234.5, 0.25, 0.35) == [
        "+1234.5%",
        "+0.2%",
        "+0.4%",
    ]
    assert evaluate(lambda score: H.format_fixed(score, 4), 0.703, 1.0) == [
        "0.7030",
        "1.0000",
    ]


def test_parsers_accept_only_well_formed_numbers(evaluate):
    # Synthetic strings that a lenient cast would accept or fail on.
    malformed = ["", " 7", "7\n", "NaN", "Infinity", "1d", "0x1F", "1,5", "٣"]
    assert evaluate(H.parse_integer, "+8", "-0", "1.0", "9" * 20) == [8, 0, None, None]
    assert evaluate(H.parse_decimal, "1.", "-.5", "1e3") == [1.0, -0.5, 1000.0]
    assert evaluate(parse_truncated, "1.29e+02", "-1.9", str(2**53 + 1)) == [
        129,
        -1,
        2**53 + 1,
    ]
    for parse in (H.parse_integer, H.parse_decimal, parse_truncated):
        assert evaluate(parse, *malformed) == [None] * len(malformed)


def test_deletion_variants_start_with_original_text_and_respect_code_points(evaluate):
    assert evaluate(with_one_deletion, "abb", "𐌲𐌰") == [
        ["abb", "ab", "bb"],
        ["𐌲𐌰", "𐌲", "𐌰"],
    ]


@pytest.mark.parametrize(
    "spellings",
    [
        ("Москва", "Moskva", "MOSKWA"),
        ("Харків", "Kharkiv", "Harkiv"),
        ("Ярославль", "Yaroslavl", "Jaroslavl'"),
        ("Θεσσαλονίκη", "Thessaloniki"),
        ("Łódź", "Lodz", "Lódź"),
        ("Nord-Åby", " nord  aby "),
    ],
)
def test_spelling_variants_share_phonetic_key(evaluate, spellings):
    phonetic_keys = evaluate(sound_skeleton, *spellings, "Elsewhere")
    assert len(set(phonetic_keys[:-1])) == 1 and phonetic_keys[0] != phonetic_keys[-1]


@pytest.mark.parametrize(
    "values",
    [
        {"min_km": 0},
        {"min_km": 91},
        {"max_km": math.nan},
        {"max_rounds": 0},
        {"decay": -1},
    ],
)
def test_rejects_invalid_model_parameters(values):
    with pytest.raises(ValueError):
        CatchmentModel(**values)


@given(st.lists(st.booleans(), min_size=49, max_size=49))
def test_traced_polygons_are_simple_and_cover_exactly_their_tiles(tile_mask):
    tiles = {divmod(index, 7) for index, is_filled in enumerate(tile_mask) if is_filled}

    def corner_weight(x, y):
        return sum(
            (-1) ** (i + j) * ((x - i, y - j) in tiles) for i in (0, 1) for j in (0, 1)
        )

    corners = [
        (x, y, corner_weight(x, y))
        for x in range(8)
        for y in range(8)
        if corner_weight(x, y)
    ]
    polygons = trace_polygons(corners)
    for ring in (ring for rings in polygons for ring in rings):
        assert ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1
    for x, y in (divmod(index, 7) for index in range(49)):
        winding_numbers = [
            winding_number(rings, x + 0.5, y + 0.5) for rings in polygons
        ]
        assert set(winding_numbers) <= {0, 1} and sum(winding_numbers) == (
            (x, y) in tiles
        )
