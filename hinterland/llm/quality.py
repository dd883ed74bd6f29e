"""Document quality scoring with a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees are trained on text statistics, and the path to each node becomes a candidate
rule. Lasso logistic regression selects a small subset. The resulting model is a short,
interpretable rule list that compiles to a single Spark column expression.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hinterland.llm.boosting import Condition, fit_boosted_trees, sigmoid, sigmoid_sql
from hinterland.llm.corpus import select_documents, join_labels
from hinterland.llm.text_statistics import STATISTICS, with_statistics

TREE_DEPTHS = (2, 3, 4) * 8
LEARNING_RATE = 0.3
# Convergence threshold for the largest proximal gradient component, as a fraction of the penalty.
TOLERANCE = 0.01


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]
    weight: float

    @property
    def sql(self) -> str:
        return f"if({' AND '.join(cond.sql for cond in self.conditions)}, {self.weight!r}D, 0D)"


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    rules: tuple[Rule, ...]

    @property
    def score(self) -> Column:
        """The probability of good quality, computed from the ``with_statistics`` columns."""
        terms = [f"{self.intercept!r}D", *(rule.sql for rule in self.rules)]
        return F.expr(sigmoid_sql(" + ".join(terms)))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = 20_000,
    sparsity: float = 0.02,
) -> RuleEnsemble:
    """Fit a rule ensemble on a sample of at most ``max_training_rows`` labelled documents.

    The lasso penalty is ``sparsity / sqrt(row count)``. Null labels are ignored and rows are
    deduplicated by ``doc_id``. Unless both classes are present, the model has no rules and predicts
    the smoothed positive rate for every text (0.5 if there are no labels).
    """
    sample_df = with_statistics(join_labels(docs, labels, label_col, max_training_rows))
    table = sample_df.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    features = {name: table[name].to_numpy() for name in STATISTICS}
    targets = table["label"].to_numpy().astype(float)

    booster = fit_boosted_trees(features, targets, TREE_DEPTHS, LEARNING_RATE)
    paths = {
        _simplify_conditions(path) for tree in booster.trees for path in tree.paths()
    }
    if not paths:
        return RuleEnsemble(booster.base, ())

    # Deduplicate rules that match the same rows, keeping the shortest.
    path_by_mask = {}
    for path in sorted(paths, key=lambda path: (len(path), path)):
        path_by_mask.setdefault(
            np.all([cond.holds(features) for cond in path], axis=0).tobytes(), path
        )
    masks = np.array([np.frombuffer(mask, bool) for mask in path_by_mask])
    intercept, weights = fit_lasso_logistic(
        masks.T, targets, sparsity / math.sqrt(len(targets))
    )
    rules = [
        Rule(path, w) for path, w in zip(path_by_mask.values(), weights.tolist()) if w
    ]
    return RuleEnsemble(
        intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight)))
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each document's text statistics and a ``score`` from 0 to 1; higher is better.

    Null and empty texts are scored with all statistics set to 0. Duplicate rows are preserved;
    rows with a null id and extra columns are dropped.
    """
    return with_statistics(select_documents(docs)).withColumn("score", model.score)


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Filter to documents that score at least ``threshold``, in one pass and without a shuffle.

    All columns are preserved. If the model has no rules, the threshold is not applied.
    """
    df = select_documents(docs, F.struct("*").alias("row"))
    if model.rules:
        df = with_statistics(df).filter(model.score >= threshold)
    return df.select("row.*")


def fit_lasso_logistic(
    indicators: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise ``mean log loss + penalty * L1(weights)``.

    Uses accelerated proximal gradient descent with restarts on the distinct rows of ``indicators``.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    packed, inverse = np.unique(
        np.packbits(indicators, axis=1), axis=0, return_inverse=True
    )
    row_freq, positive_freq = (
        np.bincount(inverse, w) / len(labels) for w in (None, labels)
    )
    means = indicators.mean(axis=0)
    centred = np.unpackbits(packed, axis=1, count=len(means)) - means
    design = np.column_stack([np.ones(len(packed)), centred])
    step = 4 / np.linalg.eigvalsh(design.T @ (design * row_freq[:, None]))[-1]
    shrinkage = np.concatenate([[0], np.full(len(means), step * penalty)])

    weights = lookahead = np.zeros(design.shape[1])
    momentum_steps = 0
    while True:
        updated = lookahead - step * design.T.dot(
            sigmoid(design @ lookahead) * row_freq - positive_freq
        )
        updated = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        if np.abs(updated - lookahead).max() <= TOLERANCE * step * penalty:
            return float(updated[0] - means @ updated[1:]), updated[1:]
        momentum_steps = (
            0 if (lookahead - updated) @ (updated - weights) > 0 else momentum_steps + 1
        )
        weights, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - weights)


def _simplify_conditions(path: Iterable[Condition]) -> tuple[Condition, ...]:
    """Drop conditions made redundant by a later, tighter split on the same feature."""
    return tuple(sorted({(cond.feature, cond.above): cond for cond in path}.values()))
