"""Gradient-boosted trees for binary classification, fitted on a sample and applied as Spark SQL."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# L2 regularization: added to each leaf's Hessian sum to shrink small leaves towards zero.
_RIDGE_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.1
_FEATURE_SUBSAMPLE_RATE = 0.7


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, np.ndarray]) -> np.ndarray:
        return (features[self.feature] > self.threshold) == self.above

    @property
    def sql(self) -> str:
        return f"`{self.feature}` {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class Tree:
    """A tree node: a leaf with a ``value``, or a threshold split into ``<=`` and ``>`` branches."""

    value: float
    branches: tuple[tuple[Condition, "Tree"], ...] = ()

    @property
    def sql(self) -> str:
        if not self.branches:
            return f"{self.value!r}D"
        (condition, left), (_, right) = self.branches
        return f"if({condition.sql}, {left.sql}, {right.sql})"

    def values(self, features: Mapping[str, np.ndarray]) -> np.ndarray | float:
        if not self.branches:
            return self.value
        (condition, left), (_, right) = self.branches
        return np.where(
            condition.holds(features), left.values(features), right.values(features)
        )

    def paths(
        self, prefix: tuple[Condition, ...] = ()
    ) -> Iterator[tuple[Condition, ...]]:
        """Yield the decision path to each non-root node."""
        for condition, branch in self.branches:
            yield (*prefix, condition)
            yield from branch.paths((*prefix, condition))


@dataclass(frozen=True)
class BoostedTrees:
    base: float
    trees: tuple[Tree, ...]

    def log_odds(self, features: Mapping[str, np.ndarray]) -> np.ndarray:
        base_scores = np.full(len(next(iter(features.values()))), self.base)
        return sum((tree.values(features) for tree in self.trees), base_scores)

    @property
    def log_odds_sql(self) -> str:
        return " + ".join([f"{self.base!r}D", *(tree.sql for tree in self.trees)])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def sigmoid_sql(log_odds: str) -> str:
    return f"1 / (1 + exp(-({log_odds})))"


def prior_log_odds(positive_count: float, row_count: float) -> float:
    """Return the label's prior log odds, smoothed to stay finite on empty or single-class data."""
    return float(np.log((positive_count + 0.5) / (row_count - positive_count + 0.5)))


def fit_boosted_trees(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    depths: Sequence[int],
    learning_rate: float,
) -> BoostedTrees:
    """Fit one tree per entry in ``depths`` using Newton boosting on the logistic loss.

    Each tree uses a random subset of ``features``, drawn with a fixed seed, so that the ensemble
    does not depend on any single feature.
    """
    base_score = prior_log_odds(labels.sum(), len(labels))
    if len(np.unique(labels)) < 2:
        return BoostedTrees(base_score, ())
    log_odds = np.full(len(labels), base_score)
    rng = np.random.default_rng(0)
    names = list(features)
    matrix = np.array(list(features.values()))
    sorted_rows = np.argsort(matrix, axis=1, kind="stable")
    trees = []
    for depth in depths:
        feature_ids = rng.permutation(len(names))[
            : max(1, round(_FEATURE_SUBSAMPLE_RATE * len(names)))
        ]
        probs = sigmoid(log_odds)
        step = _BoostingStep(
            names, matrix, labels - probs, probs * (1 - probs), learning_rate
        )
        trees.append(step.grow(feature_ids, sorted_rows[feature_ids], depth, log_odds))
    return BoostedTrees(base_score, tuple(trees))


@dataclass(frozen=True)
class _BoostingStep:
    names: Sequence[str]
    features: np.ndarray
    residuals: np.ndarray
    curvatures: np.ndarray
    learning_rate: float

    def grow(
        self,
        feature_ids: np.ndarray,
        rows: np.ndarray,
        depth: int,
        log_odds: np.ndarray,
    ) -> Tree:
        """Grow a tree recursively and update ``log_odds`` in place.

        ``rows`` holds the row indices, presorted by each feature in ``feature_ids``.
        """
        residual = self.residuals[rows[0]].sum()
        hessian = self.curvatures[rows[0]].sum()
        value = float(self.learning_rate * residual / (hessian + _RIDGE_PENALTY))
        if depth and rows.shape[1] > 1:
            values = self.features[feature_ids[:, None], rows]
            left_residual = np.cumsum(self.residuals[rows[:, :-1]], axis=1)
            left_hessian = np.cumsum(self.curvatures[rows[:, :-1]], axis=1)
            scores = left_residual**2 / (left_hessian + _RIDGE_PENALTY)
            scores += (residual - left_residual) ** 2 / (
                hessian - left_hessian + _RIDGE_PENALTY
            )
            scores[values[:, 1:] == values[:, :-1]] = 0
            best, split = np.unravel_index(scores.argmax(), scores.shape)
            if (
                scores[best, split] - residual**2 / (hessian + _RIDGE_PENALTY)
                > _MIN_SPLIT_GAIN
            ):
                name = self.names[feature_ids[best]]
                threshold = values[best, split : split + 2].mean()
                is_above = self.features[feature_ids[best]][rows] > threshold
                branches = []
                for above in (False, True):
                    child_rows = rows[is_above == above].reshape(len(feature_ids), -1)
                    branch = self.grow(feature_ids, child_rows, depth - 1, log_odds)
                    branches.append((Condition(name, above, float(threshold)), branch))
                return Tree(value, tuple(branches))
        log_odds[rows[0]] += value
        return Tree(value)
