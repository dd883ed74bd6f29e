"""Tests for benchmark contamination detection against brute-force greedy string tiling."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hinterland.llm.decontamination import find_benchmark_matches, flag_contaminated
from hinterland.llm.tiling import greedy_string_tiling
from hinterland.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_one_row_per_doc,
    make_corpus_df,
    replace_words,
    generate_text,
)

TOKENS = st.lists(st.integers(1, 3), max_size=25)


def reference_greedy_tiling(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern = [*pattern, "end of pattern"]
    text = [*text, "end of text"]
    tiles = []
    while True:
        best = (0, 0, 0)
        for p, t in product(range(len(pattern)), range(len(text))):
            length = 0
            while pattern[p + length] == text[t + length]:
                length += 1
            best = (p, t, length) if length > best[2] else best
        p, t, length = best
        if length < min_match:
            return tiles
        pattern[p : p + length], text[t : t + length] = [pattern[-1]] * length, [
            text[-1]
        ] * length
        tiles.append(best)


@settings(deadline=None)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiling_matches_brute_force(pattern, text, min_match):
    tiles = greedy_string_tiling(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_match
    )
    assert tiles == reference_greedy_tiling(pattern, text, min_match)


def test_seed_join_finds_every_pair_above_coverage_threshold(spark, large_scale):
    items = [(n, generate_text(n, 20 + 5 * n)) for n in range(3)]
    rows = [
        (
            n,
            f"{generate_text(100 + n, 10)} {replace_words(items[n % 3][1], *range(0, 30, 3 + n % 7))} ends here",
        )
        for n in range(42)
    ]
    coverage_by_pair = {
        (doc_id, item_id): sum(
            t[2] for t in reference_greedy_tiling(item.split(), text.split(), 4)
        )
        / len(item.split())
        for (doc_id, text), (item_id, item) in product(rows, items)
    }

    matches_df = find_benchmark_matches(
        make_corpus_df(spark, rows),
        create_small_dataframe(spark, items, "item_id long, text string"),
    )

    actual = {(row.doc_id, row.item_id): row.coverage for row in matches_df.collect()}
    assert actual == pytest.approx(
        {
            pair: coverage
            for pair, coverage in coverage_by_pair.items()
            if coverage >= 0.6
        }
    )
    assert 10 < len(actual) < 42


def test_flags_reordered_and_reformatted_items_but_not_clean_rows(spark):
    sentences = [generate_text(seed, 8) for seed in range(4)]
    item_text = ". ".join(sentences)
    other_item_text = generate_text(7, 20)
    items = [
        (5, item_text),
        (5, item_text),
        (6, item_text),
        (None, other_item_text),
        (8, None),
        (9, ""),
        (10, "the same row"),
    ]
    rows = [
        (1, f"😀 {generate_text(20, 3000)} {item_text}!"),
        (2, f" {generate_text(21, 30)} ".join(reversed(sentences))),
        (3, re.sub(r"\W+", ",\n", item_text.upper())),
        (4, f"{generate_text(22, 50)} {sentences[0]} {generate_text(23, 50)}"),
        (5, other_item_text),
        (5, other_item_text),
        *EDGE_CASE_ROWS,
    ]
    docs = make_corpus_df(spark, rows)
    benchmark = create_small_dataframe(spark, items, "item_id long, text string")

    result = flag_contaminated(docs, benchmark).collect()

    assert_one_row_per_doc(result, rows)
    flagged = {row.doc_id: row[2:] for row in result if row.contaminated}
    assert flagged == {
        1: (2, 5, 1.0),
        2: (2, 5, 1.0),
        3: (2, 5, 1.0),
        5: (1, None, 1.0),
    }
    assert {row[2:] for row in result if not row.contaminated} == {(0, None, 0.0)}
    ((start, end),) = (
        find_benchmark_matches(docs.filter("doc_id = 1"), benchmark).first().tiles
    )
    assert rows[0][1][start:end] == item_text
