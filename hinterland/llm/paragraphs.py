"""Find exact and near-duplicate paragraphs using MinHash LSH banding.

The unit of comparison is a *piece*. Every line is a piece, regardless of length. Consecutive short
lines with no blank line between them are also merged into paragraph pieces, which can still match
after an edit that would push a single short line below the similarity threshold.

Identical pieces map to one graph node. Nodes that collide in a band are verified by exact Jaccard
similarity. The resulting edges form connected components, in which every piece except the first is
a duplicate.

Buckets are verified in tiles of bounded size. An oversized bucket is first split into blocks that
each include the bucket's earliest paragraph as a pivot, which connects a cluster of near-duplicates
in linear time. Only members outside the bucket's largest component are then compared with every
block, so no edge that could change a component is missed.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hinterland.llm.corpus import Batches, map_texts, rebatch_by_key
from hinterland.llm.links import (
    EDGE_SCHEMA,
    label_connected_components,
    reduce_to_spanning_edges,
)
from hinterland.llm.minhash import LshBanding, tokenize_lower_case
from hinterland.llm.ragged import (
    Ragged,
    RowOffsets,
    Spans,
    lengths_to_offsets,
    concat_ranges,
)
from hinterland.llm.spans import merge_overlaps
from hinterland.operators.graph import connected_components
from hinterland.operators.joins import join_lookup
from hinterland.runtime import Measured, Setting, materialize

WORDS_PER_BLOCK = Setting("spark.hinterland.wordsPerBlock", 50_000)


def find_repeated_paragraphs(
    texts: DataFrame, min_words: int, banding: LshBanding
) -> DataFrame:
    """Return the ``doc_id``, ``start``, ``end`` and ``source_id`` of each run of lines to remove.

    A run consists of adjacent pieces that each duplicate an earlier piece and total at least
    ``min_words`` words. The source document contains the first occurrence of its longest piece.
    """
    pieces = materialize(
        _compute_piece_signatures(texts, min_words, banding), columnar=True
    )
    position = F.struct("doc_id", "line", "last_line")
    exact_duplicates = materialize(
        pieces.frame.groupBy("node")
        .agg(F.min(position).alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    nodes = (
        join_lookup(pieces, exact_duplicates, ["node"], "left")
        .withColumn("first", F.coalesce("first", position))
        .filter(position == F.col("first"))
    )
    members = materialize(_find_bucket_members(pieces.derive(nodes), min_words))
    candidates = (
        exact_duplicates.frame.union(members.frame.select("node", "first", F.lit(1)))
        .groupBy("node", "first")
        .agg(F.max("copies").alias("copies"))
    )
    first_occurrences = label_connected_components(
        candidates,
        _find_similarity_edges(members, _fetch_node_texts(texts, members), banding),
    )
    labelled = join_lookup(
        pieces.derive(pieces.frame.drop("buckets")), first_occurrences, ["node"]
    )
    # A merged paragraph can share a component with one of its own lines; that is not a duplicate.
    return _find_long_runs(
        labelled.filter("first.doc_id < doc_id OR first.last_line < line"), min_words
    )


def _find_long_runs(duplicates: DataFrame, min_words: int) -> DataFrame:
    # Extend each piece by one word so that adjacent pieces overlap and get merged.
    word_spans = duplicates.selectExpr(
        "doc_id",
        "struct(start, end, words, first.doc_id AS source_id) AS piece",
        "word AS start",
        "word + words + 1 AS end",
    )
    runs = merge_overlaps(
        word_spans,
        ["doc_id"],
        since=F.min("piece.start"),
        until=F.max("piece.end"),
        source_id=F.expr(
            "min_by(piece.source_id, struct(-piece.words, piece.source_id))"
        ),
    )
    return runs.filter(F.col("end") - F.col("start") > min_words).selectExpr(
        "doc_id", "since AS start", "until AS end", "source_id"
    )


def _compute_piece_signatures(
    texts: DataFrame, min_words: int, banding: LshBanding
) -> DataFrame:
    def compute_signatures(chunk: pa.RecordBatch) -> dict:
        text, words = tokenize_lower_case(chunk["text"])
        is_newline = text.values == ord("\n")
        lines = text.runs(~is_newline)
        newlines = np.flatnonzero(is_newline)
        start_word, end_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
        has_words = end_word > start_word
        start_word, end_word, doc_indices = (
            start_word[has_words],
            end_word[has_words],
            lines.owners[has_words],
        )
        line_numbers = np.searchsorted(newlines, words.starts[start_word])
        line_numbers -= np.searchsorted(newlines, text.offsets[doc_indices])

        is_block_start = (np.diff(doc_indices, prepend=-1) > 0) | (
            np.diff(line_numbers, prepend=0) > 1
        )
        blocks = RowOffsets(
            np.append(np.flatnonzero(is_block_start), len(is_block_start))
        )
        paragraphs = _merge_short_lines(
            blocks.runs(end_word - start_word < min_words),
            start_word,
            end_word,
            min_words,
        )
        first_line, last_line = (
            np.append(np.arange(len(start_word)), bounds) for bounds in paragraphs
        )
        start_word, end_word, doc_indices = (
            start_word[first_line],
            end_word[last_line],
            doc_indices[first_line],
        )

        piece_offsets = lengths_to_offsets(end_word - start_word)
        hashes = Ragged(
            piece_offsets,
            text.hashes(words).values[concat_ranges(start_word, end_word - start_word)],
        )
        piece_spans = Spans(
            np.arange(len(piece_offsets)), piece_offsets[:-1], piece_offsets[1:]
        )
        doc_offsets = text.offsets[doc_indices]
        buckets = banding.buckets(hashes).ravel()
        return {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "line": line_numbers[first_line],
            "last_line": line_numbers[last_line],
            "start": words.starts[start_word] - doc_offsets,
            "end": words.ends[end_word - 1] - doc_offsets,
            "word": start_word - words.offsets[doc_indices],
            "words": end_word - start_word,
            "node": hashes.hashes(piece_spans).values.view(np.int64),
            "buckets": pa.ListArray.from_arrays(
                piece_spans.offsets * banding.bands, buckets
            ),
        }

    position_schema = (
        "doc_id long, line int, last_line int, start int, end int, word int"
    )
    return map_texts(
        texts,
        compute_signatures,
        f"{position_schema}, words long, node long, buckets array<long>",
    )


def _merge_short_lines(
    short_runs: Spans, start_word: np.ndarray, end_word: np.ndarray, min_words: int
) -> np.ndarray:
    """Group runs of short lines into paragraphs and return their first and last line indices.

    A paragraph ends once it has ``min_words`` words, unless the remainder is too short for another.
    """
    paragraphs = []
    for first_line, run_end in zip(short_runs.starts, short_runs.ends):
        while (
            first_line < run_end
            and end_word[run_end - 1] - start_word[first_line] >= min_words
        ):
            last_line = end_word.searchsorted(start_word[first_line] + min_words)
            if end_word[run_end - 1] - end_word[last_line] < min_words:
                last_line = run_end - 1
            paragraphs.append((first_line, last_line))
            first_line = last_line + 1
    return np.array(paragraphs, np.int64).reshape(-1, 2).T


def _find_bucket_members(nodes: Measured, min_words: int) -> DataFrame:
    """Return the members of buckets with multiple nodes, deduplicating identical buckets.

    Lines and paragraphs are bucketed separately. A long line counts as both.
    """
    banded = nodes.frame.selectExpr(
        "node",
        "words",
        "first",
        "line = last_line AS is_line",
        f"words >= {min_words} AS is_paragraph",
        "explode(buckets) AS bucket",
    )
    is_shared = F.expr(
        "count_if(is_line) > 1 OR count_if(is_paragraph) > 1 AS is_shared"
    )
    shared_buckets = (
        banded.groupBy("bucket").agg(is_shared).filter("is_shared").select("bucket")
    )
    measured_bands = Measured(banded, nodes.content_bytes // 8, 0)
    bucket_keys_sql = "array_compact(array(if(is_line, bucket, NULL), if(is_paragraph, ~bucket, NULL)))"
    members = materialize(
        join_lookup(measured_bands, shared_buckets, ["bucket"], "left_semi")
        .selectExpr("node", "words", "first", f"explode({bucket_keys_sql}) AS bucket")
        .distinct(),
        columnar=True,
    )
    distinct_buckets = (
        members.frame.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.bit_xor("node").alias("content"))
        .filter("size > 1")
        .groupBy("size", "content")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket")
    )
    return join_lookup(members, distinct_buckets, ["bucket"], "left_semi")


def _fetch_node_texts(texts: DataFrame, members: Measured) -> DataFrame:
    """Fetch the text of each colliding node from its first occurrence."""
    line_ranges = members.frame.groupBy("first.doc_id").agg(
        F.collect_set(F.struct("node", "first.line", "first.last_line")).alias("wanted")
    )
    text_sql = "array_join(slice(lines, p.line + 1, p.last_line - p.line + 1), ' ')"
    node_texts = (
        texts.join(materialize(line_ranges).join_side, "doc_id")
        .selectExpr("wanted", r"split(text, '\n') AS lines")
        .selectExpr(
            f"inline(transform(wanted, p -> struct(p.node, {text_sql} AS text)))"
        )
    )
    return materialize(node_texts.filter("text != ''").distinct(), columnar=True).frame


def _find_similarity_edges(
    members: Measured, node_texts: DataFrame, banding: LshBanding
) -> DataFrame:
    words_per_block = WORDS_PER_BLOCK.get(members.frame.sparkSession)
    buckets = materialize(
        members.frame.groupBy("bucket").agg(
            F.ceil(F.sum("words") / words_per_block).alias("blocks"),
            F.min_by("node", "first").alias("pivot"),
        ),
        crowded=F.count_if(F.col("blocks") > 1),
    )
    with_block_counts = join_lookup(members, buckets, ["bucket"])
    blocks = with_block_counts.select(
        "bucket", "node", _node_block_id("blocks").alias("block")
    )
    pivots = buckets.frame.select(
        "bucket", "pivot", _explode_block_ids("blocks").alias("block")
    )
    tiles = blocks.union(pivots).select(
        "node", F.xxhash64("bucket", "block").alias("tile")
    )
    edges = _verify_candidates(tiles, node_texts, banding)
    if not buckets.metrics["crowded"]:
        return edges

    edges = materialize(edges).frame
    large_bucket_members = members.derive(
        with_block_counts.filter("blocks > 1").select(
            "bucket", "node", "words", "blocks"
        )
    )
    tiles = _build_remaining_block_pairs(
        large_bucket_members, connected_components(edges), words_per_block
    )
    return edges.union(_verify_candidates(tiles, node_texts, banding))


def _build_remaining_block_pairs(
    members: Measured, components: DataFrame, words_per_block: int
) -> DataFrame:
    """Pair each block of nodes outside a bucket's largest component with all the bucket's blocks."""
    labelled = join_lookup(members, components, ["node"], "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    largest_components = (
        labelled.frame.groupBy("bucket", "component")
        .agg(F.sum("words").alias("words"))
        .groupBy("bucket")
        .agg(
            F.max_by("component", F.struct("words", "component")).alias("main"),
            F.ceil((F.sum("words") - F.max("words")) / words_per_block).alias("strays"),
        )
        .filter("strays > 0")
    )
    joined = join_lookup(labelled, largest_components, ["bucket"])
    member_tiles = joined.select(
        "bucket",
        "node",
        _node_block_id("blocks").alias("a"),
        _explode_block_ids("strays").alias("b"),
    )
    unmatched = joined.filter("component != main")
    unmatched_tiles = unmatched.select(
        "bucket", "node", _explode_block_ids("blocks"), _node_block_id("strays")
    )
    return member_tiles.union(unmatched_tiles).select(
        "node", F.xxhash64("bucket", "a", "b").alias("tile")
    )


def _node_block_id(count_column: str) -> Column:
    return F.pmod("node", count_column)


def _explode_block_ids(count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))


def _verify_candidates(
    tiles: DataFrame, node_texts: DataFrame, banding: LshBanding
) -> DataFrame:
    """Return edges that connect the similar nodes within each tile."""

    def find_similar_pairs(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in rebatch_by_key(batches, "tile"):
            nodes = batch["node"].to_numpy()
            boundaries = np.flatnonzero(np.diff(batch["tile"])) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                text, words = tokenize_lower_case(
                    batch["text"].slice(start, end - start)
                )
                left, right = banding.similar_pairs(
                    banding.shingles(text.hashes(words))
                )
                yield nodes[start + left], nodes[start + right]

    return (
        tiles.join(node_texts, "node")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            lambda batches: reduce_to_spanning_edges(find_similar_pairs(batches)),
            EDGE_SCHEMA,
        )
    )
