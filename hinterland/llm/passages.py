"""Find passages that appear word for word in an earlier document, regardless of line breaks.

Paragraph similarity misses a passage that is pasted into different paragraphs or spans several
short ones. To catch these, a MinHash is also computed over every sliding window of ``min_words``
words, using a single band of one long shingle: the window's *anchor*. Identical windows always
collide, and adjacent windows usually share an anchor, so few rows are shuffled.

Collisions are verified in two steps. An anchor's *context* is the span of all windows containing
it; if an earlier document has the same context, the whole context is a duplicate. The text is
re-read and compared window by window only where equal anchors have different contexts, such as at
either end of a pasted passage. The result is equivalent to comparing all windows in the corpus.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.llm.corpus import map_texts
from hinterland.llm.minhash import tokenize_lower_case
from hinterland.llm.ragged import Ragged, Spans
from hinterland.llm.spans import merge_overlaps
from hinterland.operators.joins import join_lookup
from hinterland.runtime import Measured, materialize

# More shingles per window give fewer but shorter anchors, which cause more false positives.
SHINGLES_PER_WINDOW = 20

_PASSAGE_SCHEMA = "doc_id long, start int, size int, passage long"


def find_repeated_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Return spans covering exactly the ``min_words``-word windows found in an earlier document.

    Each row has ``doc_id``, ``start``, ``end`` and the ``source_id`` of the first document that
    contains the span's words. Spans within a document may overlap.
    """
    anchors = materialize(_extract_anchors(texts, min_words), columnar=True)
    shared_anchors = materialize(
        _with_source_ids(anchors, "bucket", "left_semi"), columnar=True
    )
    contexts = materialize(
        _with_source_ids(shared_anchors, "passage", "left"), columnar=True
    )

    new_contexts = contexts.frame.filter(
        "source_id IS NULL OR source_id = doc_id"
    ).drop("source_id")
    divergent_contexts = _with_source_ids(
        contexts.derive(new_contexts), "bucket", "left_semi"
    )
    windows = materialize(
        _hash_windows(divergent_contexts, texts, min_words), columnar=True
    )
    return (
        contexts.frame.drop("bucket")
        .unionByName(_with_source_ids(windows, "passage", "inner"))
        .filter("doc_id > source_id")
        .selectExpr("doc_id", "start", "start + size AS end", "source_id")
    )


def _with_source_ids(rows: Measured, join_key: str, how: str) -> DataFrame:
    """Join rows to the keys shared by multiple documents, with the earliest as ``source_id``."""
    sources = (
        rows.frame.groupBy(join_key)
        .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"))
        .filter("source_id < last_id")
        .drop("last_id")
    )
    return join_lookup(rows, sources, [join_key], how)


def _extract_anchors(texts: DataFrame, min_words: int) -> DataFrame:
    """Return each anchor's hash as ``bucket``, with the position and hash of its context."""
    shingles_per_window = min(SHINGLES_PER_WINDOW, (min_words + 1) // 2)

    def compute_anchors(chunk: pa.RecordBatch) -> dict:
        text, words = tokenize_lower_case(chunk["text"])
        word_hashes = text.hashes(words)
        shingles = words.windows(min_words - shingles_per_window + 1)
        shingle_hashes = word_hashes.hashes(shingles)
        anchor_indices = _sliding_minima(shingle_hashes, shingles_per_window)
        doc_indices = shingle_hashes.owners[anchor_indices]
        anchor_starts = shingles.starts[anchor_indices]
        contexts = Spans(
            np.searchsorted(anchor_indices, shingle_hashes.offsets),
            np.maximum(
                anchor_starts - shingles_per_window + 1, words.offsets[doc_indices]
            ),
            np.minimum(anchor_starts + min_words, words.offsets[doc_indices + 1]),
        )
        columns = _build_passage_columns(
            contexts, words, word_hashes, chunk["doc_id"], -text.offsets[:-1]
        )
        return columns | {
            "bucket": shingle_hashes.values[anchor_indices].view(np.int64)
        }

    return map_texts(texts, compute_anchors, f"{_PASSAGE_SCHEMA}, bucket long")


def _hash_windows(contexts: DataFrame, texts: DataFrame, min_words: int) -> DataFrame:
    """Return the position and hash of every window within the given contexts."""

    def compute_window_hashes(chunk: pa.RecordBatch) -> dict:
        texts_with_parts = zip(chunk["text"].to_pylist(), chunk["parts"].to_pylist())
        substrings = [
            doc_text[part["start"] : part["end"]]
            for doc_text, parts in texts_with_parts
            for part in parts
        ]
        text, words = tokenize_lower_case(pa.array(substrings, pa.string()))
        doc_ids = chunk["doc_id"].take(chunk["parts"].value_parent_indices())
        offset_shifts = (
            chunk["parts"].flatten().field("start").to_numpy() - text.offsets[:-1]
        )
        return _build_passage_columns(
            words.windows(min_words), words, text.hashes(words), doc_ids, offset_shifts
        )

    spans = merge_overlaps(
        contexts.withColumn("end", F.expr("start + size")), ["doc_id"]
    )
    parts = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("parts")
    )
    return map_texts(
        texts.join(materialize(parts).join_side, "doc_id"),
        compute_window_hashes,
        _PASSAGE_SCHEMA,
    )


def _build_passage_columns(
    passages: Spans,
    words: Spans,
    word_hashes: Ragged,
    doc_ids: pa.Array,
    offset_shifts: np.ndarray,
) -> dict:
    """Build the columns for word spans. ``offset_shifts`` map chunk offsets to document offsets."""
    starts = words.starts[passages.starts]
    ends = words.ends[passages.ends - 1]
    return {
        "doc_id": passages.spread(doc_ids),
        "start": starts + passages.spread(offset_shifts),
        "size": ends - starts,
        "passage": word_hashes.hashes(passages).values.view(np.int64),
    }


def _sliding_minima(hashes: Ragged, window_size: int) -> np.ndarray:
    """Return the indices of hashes that are the minimum of some sliding window within their row."""

    def rolling_reduce(
        ufunc: np.ufunc, values: np.ndarray, padding: tuple[int, int]
    ) -> np.ndarray:
        padded = np.pad(values, padding)
        return reduce(
            ufunc, (padded[shift : shift + len(values)] for shift in range(window_size))
        )

    window_starts = hashes.windows(window_size).starts
    minima = np.zeros_like(hashes.values)
    minima[window_starts] = rolling_reduce(
        np.minimum, hashes.values, (0, window_size - 1)
    )[window_starts]
    return np.flatnonzero(
        rolling_reduce(np.maximum, minima, (window_size - 1, 0)) == hashes.values
    )
