"""Detect and redact PII using gradient-boosted trees over candidate spans.

High-recall regexes generate overlapping candidates. Those that match a strict pattern and pass its
validation check are *base* spans and are always accepted. The rest are scored by boosted trees on
format and context features, then filtered by a calibrated threshold for each PII kind. The trees
are compiled to SQL, so the corpus never leaves the JVM.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hinterland.llm.boosting import (
    BoostedTrees,
    fit_boosted_trees,
    sigmoid,
    sigmoid_sql,
)
from hinterland.llm.corpus import select_documents
from hinterland.llm.personal_candidates import (
    PII_KINDS,
    TEXT_KEY_COLUMNS,
    find_candidate_spans,
    feature_names,
)
from hinterland.llm.spans import merge_overlaps, replace_spans
from hinterland.runtime import materialize

TREE_DEPTHS = (5,) * 20
LEARNING_RATE = 0.7
# One of this many folds is held out from training and used for calibration.
CALIBRATION_FOLDS = 4
# Minimum intersection over union with an annotated span of the same kind for a positive label.
MIN_OVERLAP = 0.85


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with Platt scaling parameters and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    @property
    def probability(self) -> Column:
        calibrated_log_odds = (
            f"{self.slope!r}D * ({self.trees.log_odds_sql}) + {self.intercept!r}D"
        )
        return F.expr(sigmoid_sql(calibrated_log_odds))

    @property
    def threshold(self) -> Column:
        map_args = (F.lit(item) for pair in self.thresholds.items() for item in pair)
        return F.create_map(*map_args)[F.col("kind")]


def fit_span_model(
    annotated: DataFrame, precision: float = 0.98, max_training_rows: int = 50_000
) -> SpanModel:
    """Train on texts whose ``spans`` column lists the ``kind``, ``start`` and ``end`` of their PII.

    The trees are fitted on a sample of at most ``max_training_rows`` candidates. Each kind's
    threshold is the lowest value, at least 0.5, at which held-out candidates reach ``precision``.
    If a kind never reaches it or has no held-out examples, only its base spans are detected.
    """
    feature_columns = feature_names()
    ground_truth = select_documents(annotated, "spans").select(
        "doc_id", _text_hash(), "spans"
    )
    intersection_sql = "least(s.end, end) - greatest(s.start, start)"
    union_sql = "greatest(s.end, end) - least(s.start, start)"
    label_sql = f"exists(spans, s -> s.kind = kind AND {intersection_sql} >= {MIN_OVERLAP} * ({union_sql}))"
    is_held_out = F.pmod("text_hash", F.lit(CALIBRATION_FOLDS)) == 0
    sample = (
        find_candidate_spans(select_documents(annotated))
        .join(ground_truth, list(TEXT_KEY_COLUMNS))
        .orderBy(F.xxhash64(*TEXT_KEY_COLUMNS, "generator", "start"))
        .select(
            F.expr(f"coalesce({label_sql}, false)"),
            is_held_out,
            _kind_index(),
            *feature_columns,
        )
        .limit(max_training_rows)
    )
    rows = np.array(sample.collect(), float).reshape(-1, len(sample.columns))

    labels, _, _, *features = rows[rows[:, 1] == 0].T
    trees = fit_boosted_trees(
        dict(zip(feature_columns, features)), labels, TREE_DEPTHS, LEARNING_RATE
    )

    labels, _, kinds, *features = rows[rows[:, 1] == 1].T
    log_odds = trees.log_odds(dict(zip(feature_columns, features)))
    slope, intercept = _fit_platt_scaling(log_odds, labels)
    probabilities = sigmoid(slope * log_odds + intercept)
    thresholds = {
        kind: _find_min_threshold(
            probabilities[kinds == index], labels[kinds == index], precision
        )
        for index, kind in enumerate(PII_KINDS, 1)
    }
    return SpanModel(trees, slope, intercept, thresholds)


def detect_pii_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return one row per detected PII span.

    Each row has the ``TEXT_KEY_COLUMNS``, ``kind``, ``start``, ``end``, ``is_base`` and
    ``probability``. Offsets are in code points and ``end`` is exclusive. All base spans are kept,
    even where different kinds overlap. Model-selected spans contained in a base span are dropped.
    Overlapping model-selected spans are merged and take the kind of the most probable one, with
    ties going to the earlier generator.
    """
    candidates = materialize(
        find_candidate_spans(select_documents(docs)), columnar=True
    ).frame
    probability = F.when(F.col("is_base"), 1.0).otherwise(model.probability)
    scored = candidates.withColumn("probability", probability).drop(*feature_names())
    selected = scored.filter(
        F.col("is_base") | (F.col("probability") >= model.threshold)
    )

    max_base_end_sql = f"""max(if(is_base, end, 0)) OVER (
        PARTITION BY {", ".join(TEXT_KEY_COLUMNS)} ORDER BY start)"""
    model_spans = selected.withColumn("base_reach", F.expr(max_base_end_sql)).filter(
        "end > base_reach"
    )
    merged_spans = merge_overlaps(
        model_spans,
        TEXT_KEY_COLUMNS,
        kind=F.expr("max_by(kind, struct(probability, -generator))"),
        probability=F.max("probability"),
        is_base=F.lit(False),
    )
    base_spans = candidates.filter("is_base").withColumn("probability", F.lit(1.0))
    return base_spans.select(*merged_spans.columns).union(merged_spans)


def redact_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each ``doc_id`` with its ``spans``, sorted by start and kind, and ``redacted`` text.

    Each range covered by spans is replaced with a tag such as ``[EMAIL]``. Null or empty text
    yields no spans and an empty string. Duplicate rows are preserved; rows with a null ID and extra
    columns are ignored.
    """
    ranked = detect_pii_spans(docs, model).withColumn("rank", _kind_index())
    span_struct = F.struct("start", "rank", "end", "kind", "is_base", "probability")
    merged_ranges = merge_overlaps(
        ranked, TEXT_KEY_COLUMNS, spans=F.sort_array(F.collect_list(span_struct))
    )
    sorted_ranges = F.sort_array(F.collect_list(F.struct("start", "end", "spans")))
    ranges_by_text = materialize(
        merged_ranges.groupBy(*TEXT_KEY_COLUMNS).agg(sorted_ranges.alias("stretches"))
    )

    def format_tag(merged_range: Column) -> Column:
        return F.format_string("[%s]", F.upper(merged_range["spans"][0]["kind"]))

    spans = F.transform(
        F.flatten("stretches.spans"), lambda span: span.dropFields("rank")
    )
    texts = select_documents(docs).select("*", _text_hash())
    return texts.join(ranges_by_text.join_side, list(TEXT_KEY_COLUMNS), "left").select(
        "doc_id",
        F.coalesce(spans, F.array()).alias("spans"),
        replace_spans(F.col("text"), F.col("stretches"), format_tag).alias("redacted"),
    )


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _kind_index() -> Column:
    return F.array_position(F.lit(list(PII_KINDS)), F.col("kind"))


def _fit_platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept to held-out labels, with weak L2 regularization toward (1, 0)."""
    design = np.column_stack([log_odds, np.ones(len(labels))])
    prior = np.array([1.0, 0.0])

    def loss(params: np.ndarray) -> float:
        logits = design @ params
        penalty = ((params - prior) ** 2).sum() / 2
        return (np.logaddexp(0, logits) - labels * logits).sum() + penalty

    params, step = prior, np.ones(2)
    while np.abs(step).max() > 1e-6:
        probabilities = sigmoid(design @ params)
        hessian = design.T @ (
            design * (probabilities * (1 - probabilities))[:, None]
        ) + np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (labels - probabilities) + prior - params
        )
        while loss(params + step) > loss(params):
            step /= 2
        params = params + step
    return float(params[0]), float(params[1])


def _find_min_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.unique(np.append(probabilities[probabilities >= 0.5], 0.5)):
        accepted_labels = labels[probabilities >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= precision:
            return float(threshold)
    return np.inf
