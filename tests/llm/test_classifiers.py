"""Tests for the quality and toxicity classifiers on synthetic texts with known labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hinterland.llm.boosting import Condition, fit_boosted_trees, sigmoid
from hinterland.llm.corpus import select_documents, join_labels
from hinterland.llm.quality import (
    Rule,
    RuleEnsemble,
    drop_low_quality,
    fit_quality_model,
    fit_lasso_logistic,
    score_quality,
)
from hinterland.llm.text_statistics import STATISTICS, with_statistics
from hinterland.llm.toxicity import fit_toxicity_model, score_toxicity
from hinterland.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_one_row_per_doc,
    make_corpus_df,
    make_labels_df,
    generate_text,
)

TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " ## "),
    lambda text: text[:5].strip().join(" " * 60),
)


def test_statistics_for_short_and_null_text(spark):
    rows = with_statistics(
        select_documents(
            make_corpus_df(spark, [(1, "Éa b b\n#12.\nÉa b b"), (2, None)])
        )
    ).collect()
    expected = [
        18,
        7,
        12 / 7,
        7 / 3,
        2 / 12,
        2 / 12,
        1 / 12,
        1 / 12,
        6 / 7,
        1 / 7,
        2 / 7,
        4 / 7,
        1 / 5,
        1 / 3,
    ]
    assert [rows[0][name] for name in STATISTICS] == pytest.approx(expected)
    assert not any(rows[1][name] for name in STATISTICS)


def test_boosted_tree_log_odds_match_between_sql_and_numpy(spark):
    x, y = np.random.default_rng(0).normal(size=(2, 400))
    labels = (x > 0.3) & (y < 0)
    trees = fit_boosted_trees(
        {"x": x, "y": y, "z": -x}, labels.astype(float), [2] * 12, 0.5
    )
    features_df = create_small_dataframe(
        spark, list(zip(x, y, -x)), "x double, y double, z double"
    )
    sql_log_odds = [
        row[0] for row in features_df.selectExpr(trees.log_odds_sql).collect()
    ]
    assert sql_log_odds == pytest.approx(trees.log_odds({"x": x, "y": y, "z": -x}))
    assert ((np.array(sql_log_odds) > 0) == labels).all()


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.random((2_000, 12)) < 0.4
    labels = (
        rng.random(2_000) < sigmoid(3.0 * features[:, 0] - 2.0 * features[:, 1])
    ).astype(float)
    intercept, weights = fit_lasso_logistic(features, labels, 0.02)
    gradient = features.T @ (labels - sigmoid(intercept + features @ weights)) / 2_000
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([0.02, -0.02], rel=0.05)
        and (np.abs(gradient[2:]) < 0.02).all()
    )


def test_training_sample_is_capped_and_excludes_unlabelled_documents(spark):
    labels = make_labels_df(
        spark, "quality", {n: None if n % 2 else 1 for n in range(500)}
    )
    sample = join_labels(
        make_corpus_df(spark, [(n, "text") for n in range(60)]), labels, "quality", 20
    ).collect()
    assert len(sample) == 20 and all(row.doc_id % 2 == 0 for row in sample)


def test_quality_model_classifies_held_out_documents_with_few_rules(spark):
    texts = [generate_text(n, 30 + n % 200) for n in range(300)]
    rows = [
        (n, text if n % 4 else TEXT_CORRUPTIONS[n % 3](text))
        for n, text in enumerate(texts)
    ] + EDGE_CASE_ROWS
    docs = make_corpus_df(spark, rows)
    labels_by_id = {n: int(n % 4 > 0) for n in range(200)} | {
        9001: 0,
        9002: None,
        9006: 1,
    }

    model = fit_quality_model(docs, make_labels_df(spark, "quality", labels_by_id))
    result = score_quality(docs, model).collect()

    assert_one_row_per_doc(result, rows)
    scores = {row.doc_id: row.score for row in result}
    assert 0 < len(model.rules) < 15 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all((scores[n] >= 0.7) == (n % 4 > 0) for n in range(200, 300))
    assert scores[9001] == scores[9002]


def test_quality_filter_runs_in_one_pass_and_leaves_rows_unmodified(spark):
    max_words_model = RuleEnsemble(
        -5.0, (Rule((Condition("words", False, 4.0),), 10.0),)
    )
    docs = make_corpus_df(spark, EDGE_CASE_ROWS).withColumn(
        "with.dot", F.create_map(F.lit(1), "text")
    )

    filtered_df = drop_low_quality(docs, max_words_model)

    assert filtered_df.dtypes == docs.dtypes
    assert filtered_df.collect() == [
        row for row in docs.collect() if row.doc_id not in (9004, 9005, None)
    ]
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_detects_unseen_insult_variants_even_at_end_of_long_text(spark):
    # "Grumph" is an insult made up for the test.
    rows = [
        (
            n,
            generate_text(n, 60)
            + (f" Grumph{generate_text(n, 1)}" if n % 4 == 0 else ""),
        )
        for n in range(300)
    ]
    rows += [(400, generate_text(1, 40_000) + " GRUMPHING"), *EDGE_CASE_ROWS]
    docs = make_corpus_df(spark, rows)
    labels_by_id = {n: int(n % 4 == 0) for n in range(200)} | {
        9001: 0,
        9002: None,
        9006: 0,
    }

    result = score_toxicity(
        docs, fit_toxicity_model(docs, make_labels_df(spark, "toxic", labels_by_id))
    ).collect()

    assert_one_row_per_doc(result, rows)
    assert all(0 <= row.score <= 1 for row in result)
    assert {row.doc_id for row in result if row.score >= 0.7} == {
        *range(0, 300, 4),
        400,
    }


def test_toxicity_model_ranks_insults_highest_with_few_labels(spark):
    # "Grumph" is an insult made up for the test.
    docs = make_corpus_df(
        spark, [(n, generate_text(n, 10) + " grumph" * (n % 6 == 0)) for n in range(60)]
    )
    model = fit_toxicity_model(
        docs, make_labels_df(spark, "toxic", {n: int(n % 6 == 0) for n in range(18)})
    )
    held_out_rows = score_toxicity(docs.filter("doc_id >= 18"), model).collect()
    min_toxic_score = min(row.score for row in held_out_rows if row.doc_id % 6 == 0)
    assert all(row.score < min_toxic_score for row in held_out_rows if row.doc_id % 6)


def test_feature_selection_ignores_weak_signal_despite_large_sample(spark):
    # "Grumph" is an insult made up for the test. "Well" is in 60% of toxic texts and 40% of others.
    labels_by_id = {n: n % 2 for n in range(4_000)}
    rows = [
        (
            n,
            "well" * (n % 5 < 2 + labels_by_id[n])
            + " " * 6
            + "grumph" * labels_by_id[n],
        )
        for n in labels_by_id
    ]
    model = fit_toxicity_model(
        make_corpus_df(spark, rows), make_labels_df(spark, "toxic", labels_by_id)
    )
    benign_term_count, insult_term_count = model.terms(pa.array(["well", "grumph"]))[
        0
    ].lengths
    assert benign_term_count == 0 < insult_term_count


@pytest.mark.parametrize(("known", "share"), [({}, 0.5), ({1: 1, 2: 1, 3: 1}, 0.875)])
def test_empty_or_single_class_labels_fall_back_to_smoothed_prior(spark, known, share):
    docs = make_corpus_df(spark, [(n, generate_text(n, 10)) for n in range(5)])
    labels = make_labels_df(spark, "label", known)
    quality_model = fit_quality_model(docs, labels, "label")
    for scores_df in (
        score_quality(docs, quality_model),
        score_toxicity(docs, fit_toxicity_model(docs, labels, "label")),
    ):
        assert [row.score for row in scores_df.collect()] == pytest.approx([share] * 5)
    assert drop_low_quality(docs, quality_model).count() == 5
