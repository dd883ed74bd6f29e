"""Tests for the class-based bigram model against brute-force counts."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from hinterland.llm.class_model import fit_class_model, score_texts
from hinterland.llm.corpus import in_fold
from hinterland.llm.exchange import fit_exchange_clustering
from hinterland.llm.ragged import Ragged, pack_rows, utf8_bytes
from hinterland.llm.word_classes import fit_word_classes
from tests.llm.support import (
    EDGE_CASE_ROWS,
    WORDS,
    split_ascii_words,
    assert_one_row_per_doc,
    make_corpus_df,
    assign_fold,
    normalize_rows,
)

PARTS_OF_SPEECH = (WORDS[:5], WORDS[5:20], WORDS[20:30])


def generate_sentences(seed: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(pos_words) for _ in range(20) for pos_words in PARTS_OF_SPEECH]


def test_exchange_clustering_recovers_parts_of_speech():
    bigrams = np.zeros((31, 31), np.int64)
    for seed in range(50):
        for pair in pairwise(
            [0, *(1 + WORDS.index(word) for word in generate_sentences(seed)), 0]
        ):
            bigrams[pair] += 1
    classes = fit_exchange_clustering(bigrams, 3)
    classes_by_pos = [
        {classes[1 + WORDS.index(word)] for word in pos_words}
        for pos_words in PARTS_OF_SPEECH
    ]
    assert classes[0] == 0 and sorted(map(list, classes_by_pos)) == [[1], [2], [3]]


def test_non_seed_words_are_clustered_by_part_of_speech(spark):
    docs = make_corpus_df(
        spark, [(n, " ".join(generate_sentences(n))) for n in range(50)]
    )
    model = fit_class_model(docs, class_count=3, seed_words=20, endings=1)
    units_by_pos = (
        model.lexicon.look_up(utf8_bytes(pa.array(pos_words)))[0]
        for pos_words in PARTS_OF_SPEECH
    )
    assert sorted(list({*model.classes.of_unit[units]}) for units in units_by_pos) == [
        [1],
        [2],
        [3],
    ]


def test_distributed_clustering_reassigns_all_misclassified_units(spark):
    units = np.array(
        [
            1 + WORDS.index(word)
            for seed in range(50)
            for word in generate_sentences(seed)
        ]
    )
    packed = pack_rows(Ragged(np.arange(51) * len(generate_sentences(0)), units))
    true_classes = np.repeat([0, 1, 2, 3], [1, *map(len, PARTS_OF_SPEECH)])
    initial_classes = np.where(
        np.arange(31) % 4 == 3, true_classes % 3 + 1, true_classes
    )

    encoded_df = spark.createDataFrame(pa.table({"units": packed}))
    classes = fit_word_classes(encoded_df, initial_classes, np.sign(true_classes), 3)

    assert len({*zip(true_classes, classes.of_unit)}) == len({*classes.of_unit}) == 4
    assert classes.pairs.sum() == len(units) + 50


def test_scores_match_brute_force_for_broadcast_joined_and_unseen_words(
    spark, large_scale
):
    rows = [
        (n, " ".join(generate_sentences(n)) + f" Only{n}" * 60) for n in range(60)
    ] + EDGE_CASE_ROWS
    docs = make_corpus_df(spark, rows)
    model = fit_class_model(docs.filter(~in_fold(5, 1)), 6, 40, 8, carried_words=90)
    result = score_texts(docs, model).collect()

    train_docs = [
        split_ascii_words(text)
        for n, text in normalize_rows(rows)
        if assign_fold(n, 5) != 1
    ]
    counts = Counter(token for words in train_docs for token in [*words, None])
    total_tokens = counts.total()
    vocab_size = len(counts)
    all_words = sorted(
        {word for _, text in normalize_rows(rows) for word in split_ascii_words(text)}
    )
    units, _ = model.lexicon.look_up(utf8_bytes(pa.array(all_words)))
    word_to_class = dict(zip(all_words, model.classes.of_unit[units])) | {None: 0}
    word_to_class |= {
        r.word.encode(): r.home for r in model.vocabulary.frame.collect() if r.home
    }
    class_bigrams = Counter(
        p
        for w in train_docs
        for p in pairwise(map(word_to_class.get, [None, *w, None]))
    )
    class_counts = Counter(map(word_to_class.get, counts.elements()))
    class_vocab_sizes = Counter(map(word_to_class.get, counts))

    def bigram_probability(prev_word: bytes | None, word: bytes | None) -> float:
        a = word_to_class[prev_word]
        b = word_to_class[word]
        class_prior = (class_counts[b] + 0.5) / (
            total_tokens + 0.5 * len(set(model.classes.of_unit))
        )
        emission = (
            (counts[word] + 0.5) / (class_counts[b] + 0.5 * (class_vocab_sizes[b] + 1))
            if word
            else 1
        )
        return (
            (class_bigrams[a, b] + 7 * class_prior) / (class_counts[a] + 7) * emission
        )

    assert_one_row_per_doc(result, rows)
    assert (model.tokens, model.distinct_tokens) == (total_tokens, vocab_size)
    for row in result:
        tokens = [*split_ascii_words(dict(normalize_rows(rows))[row.doc_id]), None]
        base_score = sum(
            math.log10((counts[t] + 0.5) / (total_tokens + 0.5 * (vocab_size + 1)))
            for t in tokens
        )
        score = sum(
            math.log10(bigram_probability(*pair)) for pair in pairwise([None, *tokens])
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(counts[t] > 0 for t in tokens),
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, score), rel=1e-9
        )


def test_scores_are_independent_of_broadcast_vocabulary_size(spark):
    rows = [
        (n, " ".join([*generate_sentences(n), f"once{n}", "long" * 20, WORDS[n % 30]]))
        for n in range(50)
    ]
    docs = make_corpus_df(spark, [*rows, (50, "")])
    models = (
        fit_class_model(docs, 4, 8, 2, carried_words=limit) for limit in (1_000, 0)
    )
    broadcast_scores, join_scores = (
        [r.score for r in score_texts(docs, m).sort("doc_id").collect()] for m in models
    )
    assert join_scores == pytest.approx(broadcast_scores, rel=1e-9)


def test_joins_during_fit_are_bounded_by_vocabulary_size(spark, monkeypatch):
    docs = make_corpus_df(
        spark, [(n, " ".join(generate_sentences(n))) for n in range(200)]
    )
    join_row_counts = []
    original_join = type(docs).join

    def spy_join(*args, **kwargs):
        joined_df = original_join(*args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(type(docs), "join", spy_join)
    model = fit_class_model(
        docs, class_count=3, seed_words=20, endings=1, carried_words=0
    )

    assert model.tokens == 200 * 61
    assert model.vocabulary.frame.filter("home > 0").count() == 10
    assert 0 < max(join_row_counts) <= model.vocabulary.rows


def test_empty_training_set_gives_finite_scores(spark):
    (row,) = score_texts(
        make_corpus_df(spark, [(1, "two words")]),
        fit_class_model(make_corpus_df(spark, [])),
    ).collect()
    assert (row.n_tokens, row.n_known) == (3, 0) and math.isfinite(
        row.score + row.base_score
    )
