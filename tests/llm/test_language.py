"""Tests for language identification against a dictionary-based reference PPM coder."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from hinterland.llm.language import fit_language_model, identify_languages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_one_row_per_doc,
    make_corpus_df,
    normalize_rows,
    generate_text,
)

FOREIGN_LETTER_MAP = str.maketrans("bdkae", "pжgyß")


def contexts(text: str, order: int):
    symbols = [None] * order + list(text.encode())
    for i in range(order, len(symbols)):
        yield symbols[i], [
            tuple(symbols[i - size : i]) for size in range(order, -1, -1)
        ]


def compute_code_length(tree: dict, text: str, order: int) -> float:
    bits = 0.0
    for byte, backoff_contexts in contexts(text, order):
        excluded = set()
        for counts in filter(None, map(tree.get, backoff_contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_and_languages_match_brute_force(spark):
    rows = [
        (n, generate_text(n, 25).translate(FOREIGN_LETTER_MAP if n % 2 else {}))
        for n in range(60)
    ] + EDGE_CASE_ROWS
    langs = (
        [("aa", "bb")[n % 2] for n in range(40)]
        + [None] * 20
        + ["cc"]
        + [None] * (len(EDGE_CASE_ROWS) - 1)
    )
    trees = defaultdict(lambda: defaultdict(Counter))
    for (_, text), lang in zip(rows[:40], langs):
        for byte, backoff_contexts in contexts(text, 3):
            for context in backoff_contexts:
                trees[lang][context][byte] += 1
    docs = make_corpus_df(spark, rows, lang=langs)

    result = identify_languages(docs, fit_language_model(docs)).collect()

    assert_one_row_per_doc(result, rows)
    for row in result:
        text = dict(normalize_rows(rows))[row.doc_id]
        if not any(map(str.isalpha, text)):
            assert row[1:] == ("und", 0.0, None)
            continue
        (bits, lang), (runner_up_bits, _) = sorted(
            (compute_code_length(t, text, 3), name) for name, t in trees.items()
        )
        assert row.lang_pred == lang and (
            row.doc_id >= 60 or lang == ("aa", "bb")[row.doc_id % 2]
        )
        assert (row.bits, row.score) == pytest.approx(
            (bits, 1 / (1 + 2 ** (bits - runner_up_bits)))
        )


def test_pruned_tree_probabilities_sum_to_one_and_ties_break_alphabetically(spark):
    docs = make_corpus_df(
        spark,
        [(1, generate_text(1, 300)), (2, generate_text(1, 300))],
        lang=["zz", "aa"],
    )
    model = fit_language_model(docs, max_nodes=400)
    tree = model.trees["aa"]
    assert len(tree.nodes) == 200
    for context in tree.contexts[-20:]:
        assert np.exp2(
            -tree.bits(context << 9 | np.arange(1, 257), 3)
        ).sum() == pytest.approx(1)
    assert {row[1:3] for row in identify_languages(docs, model).collect()} == {
        ("aa", 0.5)
    }


def test_low_resource_language_scores_are_unchanged_when_nodes_exceed_broadcast_limit(
    spark,
):
    rows = [
        (0, generate_text(0, 3_000)),
        (1, generate_text(1, 12).translate(FOREIGN_LETTER_MAP)),
    ]
    rows += [
        (n, generate_text(n, 25).translate(FOREIGN_LETTER_MAP if n % 2 else {}))
        for n in range(2, 10)
    ]
    docs = make_corpus_df(
        spark,
        rows + EDGE_CASE_ROWS,
        lang=["aa", "bb"] + [None] * (8 + len(EDGE_CASE_ROWS)),
    )

    broadcast_result, join_result = (
        identify_languages(docs, model).sort("doc_id").collect()
        for model in (fit_language_model(docs), fit_language_model(docs, max_nodes=200))
    )

    assert [row[:2] for row in join_result] == [row[:2] for row in broadcast_result]
    assert {row.lang_pred for row in join_result} == {"aa", "bb", "und"}
    for actual, expected in zip(join_result, broadcast_result):
        assert actual == expected or actual[2:] == pytest.approx(expected[2:], rel=1e-9)


def test_model_without_languages_predicts_undetermined(spark):
    docs = make_corpus_df(spark, [(1, "some words")], lang=[None])
    assert identify_languages(docs, fit_language_model(docs)).collect() == [
        (1, "und", 0.0, None)
    ]
