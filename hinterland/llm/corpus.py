"""Shared helpers for corpus operators: document selection, label joins and Arrow batching."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hinterland.runtime import Measured, materialize, ensure_measured

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 19
# For operations that benefit from words being repeated within a chunk.
LARGE_CHUNK_BYTES = 1 << 22
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Added to each row's text size, which bounds the number of rows per chunk.
_ROW_OVERHEAD_BYTES = 64
# Oversampling margin, so that the prefilter for a small sample does not keep too few rows.
_SAMPLE_MARGIN = 100

Batches = Iterable[pa.RecordBatch]


def select_documents(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping null ids. Null text becomes empty."""
    doc_id = F.col("doc_id").cast("long")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.where(doc_id.isNotNull()).select(
        doc_id, text.alias("text"), *extra_cols
    )


def in_fold(fold_count: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, assigned deterministically by its id's CRC-32."""
    return F.crc32(F.col("doc_id").cast("string")) % fold_count == fold


def join_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Inner-join documents to the 0/1 values in ``label_col`` of ``labels``, as ``label``.

    Conflicting labels resolve to 1. If more than ``max_ids`` ids are labelled, they are sampled
    deterministically by id. Texts are read only after sampling, so they need no shuffle.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_labels = (
        valid_labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    valid_labels = materialize(
        valid_labels.join(
            select_documents(docs).select("doc_id"), "doc_id", "left_semi"
        )
    )
    if valid_labels.rows > max_ids:
        sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(valid_labels.rows))
        candidates = valid_labels.frame.where(sample_key < 2 * max_ids + _SAMPLE_MARGIN)
        valid_labels = materialize(
            candidates.orderBy(sample_key, "doc_id").limit(max_ids)
        )
    return select_documents(docs).join(valid_labels.join_side, "doc_id")


def exclude_documents(docs: DataFrame, excluded: DataFrame | Measured) -> DataFrame:
    """Drop documents whose ``doc_id`` is null or in ``excluded``, preserving all columns."""
    ids = ensure_measured(excluded).join_side
    return docs.where("doc_id IS NOT NULL").join(
        ids, docs["doc_id"] == ids["doc_id"], "left_anti"
    )


def deduplicate_groups(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Drop group ``members`` not marked ``kept``, and keep one row for each kept id.

    Deduplication shuffles text only for ids that appear more than once in ``members``.
    """
    per_id = members.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    )
    affected = materialize(
        per_id.where("n > 1 OR NOT kept"), repeated=F.count_if("kept")
    )
    unaffected_docs = exclude_documents(docs, affected)
    if not affected.metrics["repeated"]:
        return unaffected_docs
    duplicate_ids = affected.derive(affected.frame.where("kept")).join_side
    duplicate_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_semi"
    )
    return unaffected_docs.union(duplicate_docs.dropDuplicates(["doc_id"]))


def collect_most_frequent(
    counts_df: DataFrame, limit: int, *tiebreak_cols: str
) -> pa.Table:
    """Collect the top ``limit`` rows of a materialized DataFrame, by descending ``count``.

    A log2 histogram of the counts gives a lower bound to filter on first, so few rows are sorted.
    """
    histogram = counts_df.groupBy(F.length(F.bin("count")) - 1).count().collect()
    min_count, candidate_count = 0, 0
    for exponent, row_count in sorted(histogram, reverse=True):
        if candidate_count < limit:
            min_count = 1 << exponent
            candidate_count = candidate_count + row_count
    top_df = counts_df.where(F.col("count") >= min_count).orderBy(
        F.desc("count"), *tiebreak_cols
    )
    return (top_df.limit(limit) if candidate_count >= limit else top_df).toArrow()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: StructType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of about ``chunk_bytes`` of ``text``, producing ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "text", chunk_bytes):
            yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)
        # The worker outlives the task, and NumPy cannot reuse memory retained by Arrow's pool.
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(df.sparkSession)
    return with_valid_utf8(df).mapInArrow(map_batches, schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``LARGE_CHUNK_BYTES``, unless the session already sets a limit.

    Both the JVM and the Python worker hold each batch off-heap, and Spark's default allows tens
    of megabytes of text per batch. A single text over the limit is still sent in full.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, LARGE_CHUNK_BYTES)


def with_valid_utf8(df: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 in ``text`` with U+FFFD, since Spark strings can hold any bytes."""
    return df.withColumn("text", F.make_valid_utf8("text"))


def split_batches(
    batches: Batches, column: str, chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches into contiguous slices with about ``chunk_bytes`` of data in ``column``."""
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + _ROW_OVERHEAD_BYTES,
            dtype=np.int64,
        )
        split_points = np.flatnonzero(np.diff(cumulative_bytes // chunk_bytes)) + 1
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
