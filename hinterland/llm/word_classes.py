"""Learn word classes for a corpus by two-phase exchange clustering.

The corpus is encoded as sequences of *units*: integer ids for a word or a group of rare words, with
0 marking a text boundary. First, units are merged into a few thousand seed clusters, which are
reassigned sequentially using their bigram count matrix. Then all units are reassigned in parallel
(following Uszkoreit and Brants, 2008): Spark counts the classes adjacent to each unit, and the unit
moves to the class that maximises the likelihood of those neighbours.

A *joined* word is one outside the vocabulary shipped to tasks. It is encoded as its group's unit,
and its own class is stored in a lookup table. It is reassigned by the same rule, and its bigrams
are subtracted from that unit's counts.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.llm.exchange import count_class_bigrams, fit_exchange_clustering
from hinterland.llm.joined_words import JoinedWords, unpack_assigned_columns
from hinterland.llm.ragged import Ragged, unpack_rows
from hinterland.llm.tally import aggregate_count_matrix
from hinterland.runtime import Measured, materialize

PSEUDO_COUNT = 0.5
# Stop once an iteration reduces the training perplexity by less than this fraction.
TOLERANCE = 0.02


@dataclass(frozen=True)
class WordClasses:
    """A class-based bigram language model.

    Attributes:
        of_unit: Class id of each unit.
        pairs: Class bigram counts over the corpus.
        unit_words: Number of words in each unit.
        joined_words: Number of joined words in each class.
        homes: Class assignments of the joined words, by shard.
    """

    of_unit: np.ndarray
    pairs: np.ndarray
    unit_words: np.ndarray
    joined_words: np.ndarray | int = 0
    homes: Measured | None = None

    @cached_property
    def log_steps(self) -> np.ndarray:
        """Log probability of each class transition emitting a word with smoothed count 1.

        Transitions are smoothed towards the class unigram frequencies, and each class reserves
        probability mass for an unseen word.
        """
        size = len(self.pairs)
        totals = self.pairs.sum(axis=0)
        is_used = np.bincount(self.of_unit, minlength=size) + self.joined_words > 0
        frequencies = (totals + PSEUDO_COUNT) * is_used
        transitions = self.pairs + size * frequencies / frequencies.sum()
        transitions /= transitions.sum(axis=1, keepdims=True)
        vocab_sizes = (
            np.bincount(self.of_unit, self.unit_words, size) + self.joined_words
        )
        smoothed_totals = totals + PSEUDO_COUNT * (vocab_sizes + 1)
        smoothed_totals[0] = 1
        return np.log10(transitions.clip(np.finfo(float).tiny)) - np.log10(
            smoothed_totals
        )

    @property
    def perplexity(self) -> float:
        """Training perplexity, up to a constant factor independent of the class assignments."""
        return 10 ** -((self.pairs * self.log_steps).sum() / max(self.pairs.sum(), 1))

    def log_chances(self, units: Ragged) -> np.ndarray:
        """Return each text's base-10 log probability, excluding the smoothed word count terms."""
        left, right = _extract_bigrams(
            Ragged(units.offsets, self.of_unit[units.values])
        )
        return right.sums(self.log_steps[left.values, right.values])


def fit_word_classes(
    encoded_df: DataFrame,
    unit_to_seed: np.ndarray,
    words_per_unit: np.ndarray,
    num_classes: int,
    joined_words: JoinedWords | None = None,
) -> WordClasses:
    """Cluster the packed ``units`` of a materialized table, along with any ``joined_words``.

    Class 0 is reserved for the text boundary.
    """
    size = num_classes + 1
    bigrams = _count_pairs(encoded_df, unit_to_seed, unit_to_seed.max() + 1)
    seed_to_class = fit_exchange_clustering(bigrams, num_classes)
    classes = WordClasses(
        seed_to_class[unit_to_seed],
        count_class_bigrams(bigrams, seed_to_class, size),
        words_per_unit,
    )
    assigned_df = None
    if joined_words:
        classes, assigned_df = _apply_assignments(
            classes, joined_words, joined_words.first_homes(classes.of_unit)
        )
    while True:
        updated = replace(
            classes, of_unit=_reassign_units(encoded_df, classes, assigned_df)
        )
        if joined_words:
            updated, assigned_df = _apply_assignments(
                updated,
                joined_words,
                _reassign_joined_words(joined_words, assigned_df, classes),
            )
        updated = replace(
            updated, pairs=_count_pairs(encoded_df, updated.of_unit, size, assigned_df)
        )
        if updated.perplexity > (1 - TOLERANCE) * classes.perplexity:
            # Parallel reassignments can conflict and increase perplexity, so keep the better model.
            return min(classes, updated, key=lambda model: model.perplexity)
        classes = updated


def _extract_bigrams(tokens: Ragged) -> tuple[Ragged, Ragged]:
    """Return the left and right tokens of each text's bigrams, padding both ends with 0."""
    offsets = tokens.offsets + np.arange(len(tokens) + 1)
    right = Ragged(
        offsets, np.insert(tokens.values, tokens.offsets[1:], 0).astype(np.intp)
    )
    return right.previous(0), right


def _count_pairs(
    encoded_df: DataFrame,
    unit_to_group: np.ndarray,
    size: int,
    assigned_df: DataFrame | None = None,
) -> np.ndarray:
    """Return the bigram count matrix over groups of units."""

    def cell_indices(batch: pa.RecordBatch) -> np.ndarray:
        units = unpack_rows(batch["units"])
        left, right = _extract_bigrams(
            Ragged(units.offsets, unit_to_group[units.values])
        )
        return left.values * size + right.values

    def compute_corrections(blocks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        unit, word_class, side, neighbour, neighbour_class, count = (
            unpack_assigned_columns(blocks)
        )
        unit_group = unit_to_group[unit]
        neighbour_group = unit_to_group[neighbour]
        first = np.append(word_class, unit_group)
        second = np.append(
            _resolve_classes(neighbour_class, neighbour_group), neighbour_group
        )
        # A bigram of two joined words is listed under both, so count it only once.
        count = count * ((side == 0) | (neighbour_class == 0))
        indices = np.where(
            np.tile(side, 2), second * size + first, first * size + second
        )
        return indices, np.append(count, -count)

    return _aggregate_with_corrections(
        encoded_df, cell_indices, assigned_df, compute_corrections, (size, size)
    )


def _reassign_units(
    encoded_df: DataFrame, classes: WordClasses, assigned_df: DataFrame | None
) -> np.ndarray:
    """Return each unit's best class with all others held fixed. Unseen units keep their class."""
    unit_to_class = classes.of_unit
    log_probs = classes.log_steps
    size = len(classes.pairs)

    def cell_indices(batch: pa.RecordBatch) -> np.ndarray:
        left, right = (
            side.values for side in _extract_bigrams(unpack_rows(batch["units"]))
        )
        successor_offsets = 2 * left * size
        predecessor_offsets = (2 * right + 1) * size
        return np.concatenate(
            [
                successor_offsets + unit_to_class[right],
                predecessor_offsets + unit_to_class[left],
            ]
        )

    def compute_corrections(blocks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        unit, word_class, side, neighbour, neighbour_class, count = (
            unpack_assigned_columns(blocks)
        )
        unit_offset = (2 * unit + side) * size
        neighbour_offset = (2 * neighbour + 1 - side) * size
        neighbour_count = count * (neighbour_class == 0)
        indices = [
            unit_offset + unit_to_class[neighbour],
            neighbour_offset + unit_to_class[unit],
            neighbour_offset + word_class,
        ]
        return np.concatenate(indices), np.concatenate(
            [-count, -neighbour_count, neighbour_count]
        )

    def select_best_class(counts: np.ndarray) -> np.ndarray:
        return (_most_likely_classes(counts, log_probs) * counts.any(axis=1))[:, None]

    shape = (len(unit_to_class), 2 * size)
    best = _aggregate_with_corrections(
        encoded_df,
        cell_indices,
        assigned_df,
        compute_corrections,
        shape,
        select_best_class,
    ).ravel()
    return np.where((best > 0) & (unit_to_class > 0), best, unit_to_class)


def _reassign_joined_words(
    joined_words: JoinedWords, assigned_df: DataFrame, classes: WordClasses
) -> DataFrame:
    """Return each joined word's best class with all others held fixed."""
    unit_to_class = classes.of_unit
    log_probs = classes.log_steps
    size = len(classes.pairs)

    def cell_indices(blocks: pa.Array) -> np.ndarray:
        _, _, side, neighbour, neighbour_class, _ = unpack_assigned_columns(blocks)
        return side * size + _resolve_classes(neighbour_class, unit_to_class[neighbour])

    return joined_words.best_homes(
        assigned_df,
        cell_indices,
        2 * size,
        lambda counts: _most_likely_classes(counts, log_probs),
    )


def _most_likely_classes(counts: np.ndarray, log_probs: np.ndarray) -> np.ndarray:
    return 1 + (counts @ np.vstack([log_probs.T, log_probs])[:, 1:]).argmax(axis=1)


def _apply_assignments(
    classes: WordClasses, joined_words: JoinedWords, assignments_df: DataFrame
) -> tuple[WordClasses, DataFrame]:
    """Store the joined words' class assignments and attach them to their bigram records."""
    assignments = materialize(assignments_df)
    words_per_class = np.zeros(len(classes.pairs), np.int64)
    exploded_df = assignments.frame.select(F.explode("homes").alias("home"))
    for class_id, count in exploded_df.groupBy("home").count().collect():
        words_per_class[class_id] = count
    assigned_df = materialize(joined_words.place(assignments), columnar=True).frame
    return (
        replace(classes, joined_words=words_per_class, homes=assignments),
        assigned_df,
    )


def _resolve_classes(word_classes: np.ndarray, unit_classes: np.ndarray) -> np.ndarray:
    return np.where(word_classes > 0, word_classes, unit_classes)


def _aggregate_with_corrections(
    encoded_df: DataFrame,
    cell_indices: Callable[[pa.RecordBatch], np.ndarray],
    assigned_df: DataFrame | None,
    compute_corrections: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    shape: tuple[int, int],
    summarize: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Aggregate a count matrix over the texts, applying the corrections for joined words."""
    if assigned_df is None:
        return aggregate_count_matrix(
            encoded_df, "units", cell_indices, shape, summarize
        )

    def weighted_cell_indices(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        text_indices = cell_indices(batch.filter(batch["is_placed"].is_null()))
        correction_indices, weights = compute_corrections(
            batch["units"].filter(batch["is_placed"].is_valid())
        )
        return np.append(text_indices, correction_indices), np.append(
            np.ones(len(text_indices), np.int32), weights
        )

    corrections_df = assigned_df.selectExpr("records AS units", "true AS is_placed")
    combined_df = encoded_df.unionByName(corrections_df, allowMissingColumns=True)
    return aggregate_count_matrix(
        combined_df, "units", weighted_cell_indices, shape, summarize
    )
