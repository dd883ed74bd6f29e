"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.llm.corpus import limit_arrow_batch_size, split_batches
from hinterland.llm.ragged import Ragged, code_points, distinct

STATISTICS = (
    "characters",
    "words",
    "mean_word_length",
    "words_per_line",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "echoed_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)
PROSE_PUNCTUATION = ".,;:?'\"()-‘’“”«»–—…¿。、，"
SHORT_WORD_LENGTH = 3

_SPACE, _LETTER, _UPPER_CASE, _DIGIT, _PUNCTUATION, _SYMBOL = _KINDS = range(6)
_HASH_BITS = np.uint64(44)


def with_statistics(df: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with the ``STATISTICS`` columns.

    Ratios with a zero denominator are 0. Only ``text`` is sent to the Python workers; the other
    columns stay in the JVM.
    """

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def statistics_udf(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], "text")
        results = [
            pa.record_batch(_compute_statistics(batch["text"])) for batch in batches
        ]
        return pa.concat_batches(results).to_struct_array()

    limit_arrow_batch_size(df.sparkSession)
    # Mark the UDF nondeterministic so the optimizer doesn't inline it into every rule's predicate.
    statistics = statistics_udf.asNondeterministic()(F.make_valid_utf8("text"))
    return (
        df.drop(*STATISTICS)
        .withColumn("text", statistics)
        .select("*", "text.*")
        .drop("text")
    )


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    chars = code_points(texts)
    kinds = chars.translate(_classify_char, np.uint8).values
    bins = chars.spread(np.arange(len(chars)) * len(_KINDS)) + kinds
    counts = (
        np.bincount(bins, minlength=len(chars) * len(_KINDS)).reshape(len(chars), -1).T
    )
    non_space_counts = chars.lengths - counts[_SPACE]

    word_spans = chars.runs(kinds != _SPACE)
    words = chars.hashes(word_spans)
    lines = chars.hashes(chars.runs(chars.values != ord("\n")))
    has_letter = np.logical_or.reduceat(
        (kinds == _LETTER) | (kinds == _UPPER_CASE), word_spans.starts
    )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return _safe_ratio(words.sums(mask), words.lengths)

    return {
        "characters": chars.lengths.astype(float),
        "words": words.lengths.astype(float),
        "mean_word_length": _safe_ratio(non_space_counts, words.lengths),
        "words_per_line": _safe_ratio(words.lengths, lines.lengths),
        "upper_case_share": _safe_ratio(counts[_UPPER_CASE], non_space_counts),
        "digit_share": _safe_ratio(counts[_DIGIT], non_space_counts),
        "punctuation_share": _safe_ratio(counts[_PUNCTUATION], non_space_counts),
        "symbol_share": _safe_ratio(counts[_SYMBOL], non_space_counts),
        "short_word_share": word_fraction(
            has_letter & (word_spans.sizes <= SHORT_WORD_LENGTH)
        ),
        "letterless_word_share": word_fraction(~has_letter),
        "echoed_word_share": word_fraction(words.values == words.previous(0).values),
        "repeated_word_share": _duplicate_fraction(words),
        "repeated_trigram_share": _duplicate_fraction(words.shingles(3)),
        "repeated_line_share": _duplicate_fraction(lines),
    }


def _classify_char(char: str) -> int:
    if char.isspace():
        return _SPACE
    if char.isupper():
        return _UPPER_CASE
    if char in PROSE_PUNCTUATION:
        return _PUNCTUATION
    category = unicodedata.category(char)[0]
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category, _SYMBOL)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _duplicate_fraction(hashes: Ragged) -> np.ndarray:
    """Return the fraction of each row's elements that duplicate an earlier one in that row."""
    composite_keys = hashes.owners.astype(np.uint64) << _HASH_BITS | hashes.values >> (
        64 - _HASH_BITS
    )
    row_ids = (distinct(composite_keys) >> _HASH_BITS).astype(np.int64)
    return _safe_ratio(
        hashes.lengths - np.bincount(row_ids, minlength=len(hashes)), hashes.lengths
    )
