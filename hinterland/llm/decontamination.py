"""Detect documents that contain benchmark test items, including fragmented or reordered copies.

A token is a lowercased alphanumeric run, and a seed is an n-gram of ``min_match`` tokens.
Documents and items are joined on seed hashes. For pairs that share enough seeds to possibly reach
the threshold, greedy string tiling computes the fraction of the item that the document covers.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.llm.corpus import select_documents, map_texts, exclude_documents
from hinterland.llm.ragged import Ragged, Spans, code_points
from hinterland.llm.tiling import greedy_string_tiling
from hinterland.operators.joins import join_lookup
from hinterland.runtime import Measured, materialize

BITMAP_BITS_PER_SEED = 512
MAX_BITMAP_WORDS = 1 << 21


@dataclass(frozen=True)
class _SeedBitmap:
    """A single-hash Bloom filter over the benchmark's seeds, capped at 16 MB.

    It drops nearly all non-matching seeds map-side, before the join.
    """

    words: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame, seed_count: int) -> "_SeedBitmap":
        size = min(
            MAX_BITMAP_WORDS,
            1 << (seed_count * BITMAP_BITS_PER_SEED // 64).bit_length(),
        )
        grouped = seeds.groupBy(F.expr(f"shiftright(seed, 6) & {size - 1} AS word"))
        nonzero_words = grouped.agg(
            F.expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits")
        ).toArrow()
        words = np.zeros(size, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def may_hold(self, seeds: np.ndarray) -> np.ndarray:
        return self.words[(seeds >> 6) & (len(self.words) - 1)] >> (seeds & 63) & 1 == 1


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, threshold: float = 0.6
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose item coverage is at least ``threshold``.

    Each row includes the ``coverage`` and the ``tiles``, as code-point spans in the document.
    Texts that are null or shorter than ``min_match`` tokens never match. Duplicate rows produce a
    single pair. Documents with a null id and extra columns are ignored; ``item_id`` may be null.
    """
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "min_match must be positive, and threshold above 0 and at most 1"
        )
    distinct_items = (
        benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    )
    items = materialize(
        distinct_items.withColumn("item", F.monotonically_increasing_id())
    )
    texts = select_documents(docs)
    candidate_pairs = materialize(_candidates(texts, items.frame, min_match, threshold))
    item_texts = items.derive(items.frame.withColumnRenamed("text", "item_text"))
    candidate_items = materialize(join_lookup(candidate_pairs, item_texts, ["item"]))
    coverage_df = _compute_tile_coverage(
        texts.join(candidate_items.join_side, "doc_id"), min_match
    )
    return coverage_df.filter(F.col("coverage") >= threshold).distinct()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, threshold: float = 0.6
) -> DataFrame:
    """Return a ``contaminated`` flag and the matching item count (``n_items``) per ``doc_id``.

    ``item_id`` and ``coverage`` describe the best match, with ties broken by lowest id. They are
    null and 0 for clean documents, including null or empty texts. Duplicate rows are preserved.
    """
    best_matches = (
        find_benchmark_matches(docs, benchmark, min_match, threshold)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            F.expr("min_by(item_id, struct(-coverage, item_id)) AS item_id"),
            F.max("coverage").alias("coverage"),
        )
    )
    return (
        select_documents(docs)
        .join(materialize(best_matches).join_side, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "item_id",
            "coalesce(coverage, 0) AS coverage",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, threshold: float = 0.6
) -> DataFrame:
    """Drop documents that match a benchmark item, preserving all columns and duplicate rows."""
    return exclude_documents(
        docs,
        find_benchmark_matches(docs, benchmark, min_match, threshold).select("doc_id"),
    )


def _tokenize(texts: pa.Array) -> tuple[Ragged, Spans]:
    """Return each text's token hashes, and the token spans relative to the start of that text."""
    chars = code_points(texts).translate(
        lambda c: ord(c.lower()[0]) if c.isalnum() else 0
    )
    spans = chars.runs(chars.values > 0)
    text_starts = spans.spread(chars.offsets[:-1])
    return chars.hashes(spans), Spans(
        spans.offsets, spans.starts - text_starts, spans.ends - text_starts
    )


def _candidates(
    texts: DataFrame, items: DataFrame, min_match: int, threshold: float
) -> DataFrame:
    """Return the document-item pairs that share enough seeds to possibly reach ``threshold``.

    Each shared seed covers at most ``min_match`` tokens, which gives an upper bound on coverage.
    """
    item_seeds = _build_item_seeds(items, min_match)
    bitmap = _SeedBitmap.of(item_seeds.frame, item_seeds.rows)

    def probe_bitmap(chunk: pa.RecordBatch) -> dict:
        seeds = _tokenize(chunk["text"])[0].shingles(min_match)
        hashes = seeds.values.view(np.int64)
        hits = np.flatnonzero(bitmap.may_hold(hashes))
        doc_ids = chunk["doc_id"].to_numpy()[
            np.searchsorted(seeds.offsets, hits, "right") - 1
        ]
        return dict(zip(("doc_id", "seed"), np.unique([doc_ids, hashes[hits]], axis=1)))

    shared_seeds = join_lookup(
        map_texts(texts, probe_bitmap, "doc_id long, seed long"), item_seeds, ["seed"]
    )
    return (
        shared_seeds.groupBy("doc_id", "item", "tokens")
        .count()
        .filter(F.col("count") * min_match / F.col("tokens") >= threshold)
        .select("doc_id", "item")
    )


def _build_item_seeds(items: DataFrame, min_match: int) -> Measured:
    def extract_seeds(chunk: pa.RecordBatch) -> dict:
        tokens = _tokenize(chunk["text"])[0]
        seeds = tokens.shingles(min_match)
        return {
            "item": seeds.spread(chunk["item"]),
            "tokens": seeds.spread(tokens.lengths),
            "seed": seeds.values.view(np.int64),
        }

    return materialize(
        map_texts(items, extract_seeds, "item long, tokens long, seed long")
    )


def _compute_tile_coverage(pairs: DataFrame, min_match: int) -> DataFrame:
    def compute_coverage(chunk: pa.RecordBatch) -> dict:
        (doc_tokens, spans), (item_tokens, _) = _tokenize(chunk["text"]), _tokenize(
            chunk["item_text"]
        )
        coverages, tiles = [], []
        for row, row_offset in enumerate(spans.offsets[:-1]):
            matches = greedy_string_tiling(
                item_tokens.row(row), doc_tokens.row(row), min_match
            )
            coverages.append(
                sum(tile.length for tile in matches) / len(item_tokens.row(row))
            )
            token_ranges = sorted(
                (row_offset + tile.text_start, tile.length) for tile in matches
            )
            tiles.append(
                [
                    (spans.starts[start], spans.ends[start + length - 1])
                    for start, length in token_ranges
                ]
            )
        id_columns = {name: chunk[name] for name in ("doc_id", "item_id")}
        return id_columns | {"coverage": coverages, "tiles": tiles}

    id_fields = f"doc_id long, item_id {dict(pairs.dtypes)['item_id']}"
    schema = f"{id_fields}, coverage double, tiles array<struct<start: int, end: int>>"
    return map_texts(
        pairs.withColumn("item_text", F.make_valid_utf8("item_text")),
        compute_coverage,
        schema,
    )
