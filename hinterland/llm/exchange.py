"""Word clustering from bigram counts with the exchange algorithm (Kneser and Ney, 1993)."""

import numpy as np

# Convergence threshold: stop when a pass gains less than this many nats per token.
TOLERANCE = 1e-3


def fit_exchange_clustering(bigrams: np.ndarray, num_classes: int) -> np.ndarray:
    """Assign each word a class from 1 to ``num_classes`` to maximise the bigram likelihood.

    ``bigrams[v, w]`` counts how often ``w`` follows ``v``. Word 0 is the text boundary and the only
    member of class 0. The other words are initialised round-robin in frequency order. Each word is
    then removed from its class in turn and moved to the class that most increases the likelihood
    of the class bigrams.
    """
    word_counts = bigrams.sum(axis=0)
    size = num_classes + 1
    words = 1 + np.argsort(-word_counts[1:], kind="stable")
    classes = np.zeros(len(word_counts), np.int64)
    classes[words] = 1 + np.arange(len(words)) % num_classes
    class_bigrams = count_class_bigrams(bigrams, classes, size)
    class_totals = np.bincount(classes, word_counts, size)

    def update_counts(
        word: int,
        class_id: int,
        next_counts: np.ndarray,
        prev_counts: np.ndarray,
        sign: int,
    ) -> None:
        class_bigrams[class_id] += sign * next_counts
        class_bigrams[:, class_id] += sign * prev_counts
        class_bigrams[class_id, class_id] += sign * bigrams[word, word]
        class_totals[class_id] += sign * word_counts[word]

    total_gain = np.inf
    while total_gain > TOLERANCE * word_counts.sum():
        total_gain = 0.0
        for word in words[word_counts[words] > 0]:
            current_class = classes[word]
            self_count = bigrams[word, word]
            next_counts = np.bincount(classes, bigrams[word], size)
            prev_counts = np.bincount(classes, bigrams[:, word], size)
            next_counts[current_class] -= self_count
            prev_counts[current_class] -= self_count
            update_counts(word, current_class, next_counts, prev_counts, -1)

            gains = _row_gains(class_bigrams, next_counts) + _row_gains(
                class_bigrams.T, prev_counts
            )
            gains -= 2 * (
                _x_log_x(class_totals + word_counts[word]) - _x_log_x(class_totals)
            )
            # Correct the diagonal, which receives the row and column updates jointly, not separately.
            diagonal = class_bigrams.diagonal()
            gains += _x_log_x(
                diagonal + next_counts + prev_counts + self_count
            ) + _x_log_x(diagonal)
            gains -= _x_log_x(diagonal + next_counts) + _x_log_x(diagonal + prev_counts)

            classes[word] = best_class = 1 + gains[1:].argmax()
            total_gain += gains[best_class] - gains[current_class]
            update_counts(word, best_class, next_counts, prev_counts, 1)
    return classes


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, size: int
) -> np.ndarray:
    """Aggregate word bigram counts into a ``size`` by ``size`` matrix of class bigram counts."""
    class_bigrams = np.zeros((size, size))
    for class_id, next_word_counts in zip(classes, bigrams):
        class_bigrams[class_id] += np.bincount(classes, next_word_counts, size)
    return class_bigrams


def _row_gains(class_bigrams: np.ndarray, increments: np.ndarray) -> np.ndarray:
    affected = class_bigrams[:, increments > 0]
    return (_x_log_x(affected + increments[increments > 0]) - _x_log_x(affected)).sum(
        axis=1
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
