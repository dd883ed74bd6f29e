"""Toxicity classifier on naive Bayes-scaled character n-grams (Wang and Manning, 2012).

One pass computes each hashed n-gram's document frequency in the toxic and non-toxic classes. The
log-count ratio scales the n-gram's sublinear term frequency, and Spark's logistic regression learns
the weights. To keep long texts from accumulating noise, n-grams with similar rates in both classes
are dropped, and ratios with low statistical significance are shrunk. The shrunken n-grams share one
regression coefficient, because the fit would barely converge on so many near-zero columns.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hinterland.llm.boosting import prior_log_odds, sigmoid
from hinterland.llm.corpus import (
    with_valid_utf8,
    select_documents,
    join_labels,
    map_texts,
)
from hinterland.llm.ragged import Ragged, code_points
from hinterland.llm.tally import aggregate_count_matrix
from hinterland.runtime import passing_stages, new_scratch_path

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Set high so that the fit stops on the convergence tolerance, not the iteration limit.
_MAX_ITERATIONS = 10_000


@dataclass(frozen=True)
class CharNgramHasher:
    """Hash lower-cased character n-grams of the given ``sizes`` to ``bits`` bits."""

    sizes: tuple[int, ...] = (3, 4, 5, 6)
    bits: int = 21

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def counts(
        self, texts: pa.Array, bucket_mask: np.ndarray | None = None
    ) -> tuple[Ragged, np.ndarray]:
        """Return each text's distinct n-grams and counts, filtered by ``bucket_mask`` if given."""
        chars = code_points(texts).translate(
            lambda c: ord(" " if c.isspace() else c.lower()[0])
        )
        row_keys = np.arange(len(chars) + 1) << self.bits
        char_row_keys = chars.spread(row_keys[:-1])
        key_arrays = []
        for ngrams in self._ending_at_each_character(chars):
            idx = (
                slice(None)
                if bucket_mask is None
                else np.flatnonzero(bucket_mask.take(ngrams))
            )
            key_arrays.append(char_row_keys[idx] | ngrams[idx])
        keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
        return (
            Ragged(np.searchsorted(keys, row_keys), keys & (self.buckets - 1)),
            counts,
        )

    def _ending_at_each_character(self, chars: Ragged) -> Iterator[np.ndarray]:
        hashes = np.ones(len(chars.values), np.uint32)
        for size in range(1, max(self.sizes) + 1):
            hashes = (hashes ^ chars.values) * _HASH_MULTIPLIER
            if size in self.sizes:
                yield hashes >> np.uint32(32 - self.bits)
            chars = chars.previous(ord(" "))


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model over the sublinear term frequencies of the n-grams in ``features``."""

    grams: CharNgramHasher
    intercept: float
    features: np.ndarray
    weights: np.ndarray

    def terms(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return the indices of each text's features and their contributions to the log odds."""
        bucket_mask = np.zeros(self.grams.buckets, bool)
        bucket_mask[self.features] = True
        ngrams, counts = self.grams.counts(texts, bucket_mask)
        indices = np.searchsorted(self.features, ngrams.values)
        return Ragged(ngrams.offsets, indices), self.weights[indices] * np.log2(
            1 + counts
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        feature_indices, contributions = self.terms(texts)
        return sigmoid(self.intercept + feature_indices.sums(contributions))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    hasher: CharNgramHasher = CharNgramHasher(),
    significance_threshold: float = 22.0,
    min_rate_ratio: float = 2.0,
    l2_penalty: float = 1.0,
    max_training_rows: int = 200_000,
) -> ToxicityModel:
    """Fit the model on a sample of at most ``max_training_rows`` labelled documents.

    An n-gram is selected if it occurs in multiple documents and is at least ``min_rate_ratio``
    times as frequent in one class as in the other; in a large corpus, even a negligible difference
    is statistically significant. Its log-count ratio is shrunk progressively as its
    likelihood-ratio statistic falls below ``significance_threshold``. ``l2_penalty`` is the
    precision of the prior on the weights. Null labels are ignored and rows are not deduplicated.
    If no feature is selected, every text scores the smoothed toxic rate, or 0.5 without any labels.
    """
    training_df = join_labels(docs, labels, label_col, max_training_rows)
    doc_freqs, totals = _count_document_frequencies(training_df, hasher)
    features, ratios, statistics = _log_count_ratios(doc_freqs, totals, min_rate_ratio)
    is_weak = statistics < significance_threshold
    shrinkage = (statistics[is_weak] / significance_threshold) ** 2
    # Distribute the shared coefficient by shrinkage too, normalised to be penalised as one weight.
    ratios[is_weak] *= shrinkage * shrinkage / np.linalg.norm(shrinkage)
    feature_columns = np.cumsum(~is_weak) * ~is_weak
    naive_bayes = ToxicityModel(
        hasher, prior_log_odds(totals[1], totals.sum()), features, ratios
    )
    if not len(features):
        return naive_bayes

    regression = LogisticRegression(
        regParam=l2_penalty / float(totals.sum()),
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    spark = docs.sparkSession
    with passing_stages(spark):
        path = new_scratch_path(spark, "examples")
        _build_scaled_vectors(training_df, naive_bayes, feature_columns).write.parquet(
            path
        )
        # Each iteration runs a Spark job, so coalesce to a single wave of tasks.
        examples_df = spark.read.parquet(path).coalesce(
            spark.sparkContext.defaultParallelism
        )
        lr_model = regression.fit(examples_df)
    weights = ratios * lr_model.coefficients.toArray()[feature_columns]
    return ToxicityModel(hasher, lr_model.intercept, features, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return a ``score`` from 0 to 1 for each ``doc_id``; higher is more likely toxic.

    Null or empty texts have no n-grams and are scored by the intercept alone. Duplicate rows are
    preserved; rows without an id and extra columns are dropped.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}

    return map_texts(select_documents(docs), score_batch, "doc_id long, score double")


def _count_document_frequencies(
    training_df: DataFrame, hasher: CharNgramHasher
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's document frequency per label, and the document count per label."""

    def cell_indices(batch: pa.RecordBatch) -> np.ndarray:
        ngrams = hasher.counts(batch["text"])[0]
        labels = batch["label"].to_numpy()
        return np.concatenate([labels, 2 * (ngrams.values + 1) + ngrams.spread(labels)])

    counts = aggregate_count_matrix(
        with_valid_utf8(training_df), "text", cell_indices, (hasher.buckets + 1, 2)
    )
    return counts[1:], counts[0]


def _log_count_ratios(
    doc_freqs: np.ndarray, totals: np.ndarray, min_rate_ratio: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the selected n-grams, their smoothed log ratios and likelihood-ratio statistics."""

    def log_likelihood(successes: np.ndarray, trials: int) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1) / max(trials, 1))
            for n in (successes, trials - successes)
        )

    candidates = np.flatnonzero((doc_freqs[:, 0] + doc_freqs[:, 1] > 1) & totals.all())
    non_toxic, toxic = doc_freqs[candidates].T
    alt_log_likelihood = log_likelihood(non_toxic, totals[0]) + log_likelihood(
        toxic, totals[1]
    )
    statistics = 2 * (
        alt_log_likelihood - log_likelihood(non_toxic + toxic, totals.sum())
    )
    rates = doc_freqs[candidates] / totals + 1 / max(totals.sum(), 1)
    ratios = np.log(rates[:, 1] / rates[:, 0])
    is_selected = np.abs(ratios) >= np.log(min_rate_ratio)
    return candidates[is_selected], ratios[is_selected], statistics[is_selected]


def _build_scaled_vectors(
    training_df: DataFrame, naive_bayes: ToxicityModel, feature_columns: np.ndarray
) -> DataFrame:
    """Build sparse vectors of the scaled features. Column 0 sums those sharing a coefficient."""
    size = feature_columns.max() + 1

    def vectorize(batch: pa.RecordBatch) -> dict:
        feature_indices, scaled = naive_bayes.terms(batch["text"])
        columns = feature_columns[feature_indices.values]
        unshared = np.flatnonzero(columns)
        shared_sums = feature_indices.sums(scaled * (columns == 0))
        bounds = unshared.searchsorted(feature_indices.offsets)
        starts = bounds[:-1]
        offsets = bounds + np.arange(len(bounds))
        sparse = {
            "type": np.zeros(len(feature_indices), np.int8),
            "size": np.full(len(feature_indices), size, np.int32),
            "indices": pa.ListArray.from_arrays(
                offsets, np.insert(columns[unshared], starts, 0)
            ),
            "values": pa.ListArray.from_arrays(
                offsets, np.insert(scaled[unshared], starts, shared_sums)
            ),
        }
        return {
            "label": batch["label"],
            "features": pa.record_batch(sparse).to_struct_array(),
        }

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return map_texts(training_df, vectorize, schema)
