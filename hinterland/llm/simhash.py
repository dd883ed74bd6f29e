"""SimHash near-duplicate detection using a meet-in-the-middle search over Hamming balls.

Two fingerprints within Hamming distance ``r`` share a variant within ``r / 2`` bits of both. Each
distinct fingerprint therefore emits its whole Hamming ball (2,081 variants for ``r = 4``), and a
shuffle co-locates equal variants.

The shuffle key is the variant XOR-folded to a few bits. A ball maps to few such buckets, so one row
represents all of a fingerprint's variants in a bucket, and the receiving task expands them. Every
bit affects the key, which avoids skew even for very large clusters of near duplicates.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hinterland.llm.corpus import (
    Batches,
    select_documents,
    map_texts,
    deduplicate_groups,
    rebatch_by_key,
)
from hinterland.llm.links import (
    EDGE_SCHEMA,
    label_connected_components,
    reduce_to_spanning_edges,
)
from hinterland.llm.ragged import Ragged, lower_case_words, lengths_to_offsets
from hinterland.operators.joins import join_lookup
from hinterland.runtime import Measured, materialize

FINGERPRINT_BITS = 64
SEED = 42
# Above this distance a Hamming ball has over 600,000 variants, making the method impractical.
MAX_HAMMING_DISTANCE = 6
VARIANTS_PER_BUCKET = 1 << 18
MIN_BUCKET_BITS = 12

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum ``doc_id`` in the connected component. Null and blank texts have fingerprint 0 and are
    matched like any other. Duplicate rows are preserved; rows with a null id and extra columns are
    dropped.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_HAMMING_DISTANCE}")
    return group_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the minimum id."""
    groups_df = find_near_duplicates(docs, shingle_words, max_distance)
    return deduplicate_groups(
        docs, groups_df.selectExpr("doc_id", "doc_id = component_id AS kept")
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute each document's 64-bit ``fingerprint``: the bits set in over half its shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
    consecutive words (or all words of a shorter text), joined by spaces and hashed with XXH64.
    Duplicate shingles count once per occurrence.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        hashes = _hash_shingles(batch["text"], shingle_words)
        return {"doc_id": batch["doc_id"], "fingerprint": _majority_bits(hashes)}

    return map_texts(
        select_documents(docs), fingerprint_batch, "doc_id long, fingerprint long"
    )


def group_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Add a ``component_id`` column to a DataFrame of ``doc_id`` and ``fingerprint``."""
    doc_nodes = materialize(
        fingerprints_df.select("doc_id", F.col("fingerprint").alias("node"))
    )
    nodes = materialize(
        doc_nodes.frame.groupBy("node").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies")
        )
    )
    components = label_connected_components(
        nodes.frame, _find_similarity_edges(nodes, max_distance)
    )
    return join_lookup(doc_nodes, components, ["node"], "left").selectExpr(
        "doc_id", "node AS fingerprint", "coalesce(first, doc_id) AS component_id"
    )


def _hash_shingles(texts: pa.Array, shingle_words: int) -> Ragged:
    words, word_bytes = lower_case_words(texts)
    joined = np.insert(word_bytes.values, word_bytes.offsets[1:], ord(" ")).tobytes()
    offsets = lengths_to_offsets(word_bytes.lengths + 1)
    shingles = words.windows(shingle_words, whole_if_short=True)
    slices = map(
        slice, offsets[shingles.starts].tolist(), (offsets[shingles.ends] - 1).tolist()
    )
    hashes = map(xxhash.xxh64_intdigest, map(joined.__getitem__, slices), repeat(SEED))
    return Ragged(shingles.offsets, np.fromiter(hashes, "<u8", len(shingles.starts)))


def _majority_bits(hashes: Ragged) -> np.ndarray:
    """Take each row's bitwise majority, counting per byte rather than per bit for 1/8 the work."""
    num_rows = len(hashes)
    bin_offsets = hashes.owners * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=num_rows * 256).reshape(num_rows, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.values.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > hashes.lengths[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


@dataclass(frozen=True)
class _Ball:
    """Bit masks of a Hamming ball of radius ``ceil(max_distance / 2)``, grouped by XOR fold."""

    max_distance: int
    bucket_bits: int
    steps: np.ndarray
    masks: Ragged

    @classmethod
    def of(cls, max_distance: int, fingerprint_count: int) -> "_Ball":
        radii = range(math.ceil(max_distance / 2) + 1)
        bit_flips = (
            bits
            for radius in radii
            for bits in combinations(range(FINGERPRINT_BITS), radius)
        )
        masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
        )
        num_buckets = fingerprint_count * len(masks) // VARIANTS_PER_BUCKET
        bucket_bits = max(MIN_BUCKET_BITS, num_buckets.bit_length())
        folded = _xor_fold(masks, bucket_bits)
        steps, counts = np.unique(folded, return_counts=True)
        masks_by_step = Ragged(lengths_to_offsets(counts), masks[np.argsort(folded)])
        return cls(max_distance, bucket_bits, steps, masks_by_step)

    def collisions(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return edges from the fingerprints sharing a variant to the one nearest that variant.

        Any pair within ``max_distance`` has a variant whose nearest fingerprint is in range of
        both, so these star graphs give the same connected components as all pairwise edges.
        """
        nodes, buckets = (
            batch[name].to_numpy().view(np.uint64) for name in ("node", "bucket")
        )
        steps = buckets ^ _xor_fold(nodes, self.bucket_bits)
        masks = self.masks.take(np.searchsorted(self.steps, steps))
        nodes = masks.spread(nodes)
        variants = nodes ^ masks.values

        order = np.argsort(variants)
        duplicates = np.flatnonzero(np.diff(variants[order]) == 0)
        colliding = order[np.union1d(duplicates, duplicates + 1)]
        colliding = colliding[
            np.lexsort((nodes[colliding], np.bitwise_count(masks.values[colliding])))
        ]
        _, nearest, variant_ids = np.unique(
            variants[colliding], return_index=True, return_inverse=True
        )
        members = nodes[colliding]
        centres = members[nearest[variant_ids]]

        distances = np.bitwise_count(members ^ centres)
        is_edge = (distances > 0) & (distances <= self.max_distance)
        return members[is_edge].view(np.int64), centres[is_edge].view(np.int64)


def _find_similarity_edges(nodes: Measured, max_distance: int) -> DataFrame:
    ball = _Ball.of(max_distance, nodes.rows)

    def find_partition_edges(batches: Batches) -> Batches:
        return reduce_to_spanning_edges(
            map(ball.collisions, rebatch_by_key(batches, "bucket"))
        )

    steps = F.array(*(F.lit(step).cast("long") for step in ball.steps.tolist()))
    return (
        nodes.over_all_cores("node")
        .frame.select(
            "node", _xor_fold_column(F.col("node"), ball.bucket_bits).alias("home")
        )
        .select("node", "home", F.explode(steps).alias("step"))
        .selectExpr("node", "home ^ step AS bucket")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_partition_edges, EDGE_SCHEMA)
    )


def _xor_fold(values: np.ndarray, num_bits: int) -> np.ndarray:
    slices = (
        values >> np.uint64(shift) for shift in range(0, FINGERPRINT_BITS, num_bits)
    )
    return reduce(np.bitwise_xor, slices) & np.uint64((1 << num_bits) - 1)


def _xor_fold_column(column: Column, num_bits: int) -> Column:
    slices = (
        F.shiftrightunsigned(column, shift)
        for shift in range(0, FINGERPRINT_BITS, num_bits)
    )
    return reduce(lambda a, b: a.bitwiseXOR(b), slices).bitwiseAND((1 << num_bits) - 1)
