"""Incremental exact deduplication of a corpus, one batch at a time.

Two texts are equal if they are identical after removing ASCII whitespace. Each batch is first
deduplicated internally by SHA-256. Its distinct digests are then prefiltered with the binary fuse
filters of earlier snapshots. Only filter positives are joined to a snapshot's digest index, and
only the digests that match have their texts fetched and compared byte for byte.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hinterland.llm.corpus import select_documents, in_fold, deduplicate_groups
from hinterland.llm.fuse_filter import FuseFilter
from hinterland.operators.joins import join_lookup
from hinterland.runtime import ROWS_PER_TASK, Measured, materialize, union_all

MIN_SHARDS = 64

_FILTER_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "seed": pa.int64(),
        "segment_length": pa.int64(),
        "table": pa.binary(),
    }
)


@dataclass(frozen=True)
class Snapshot:
    """Immutable index of the texts first seen in one batch, used to deduplicate later batches.

    ``buckets`` holds each text's ``digest`` and ``text_id``, which references ``doc_id`` in
    ``texts``. The digests are hash-partitioned into ``shards`` shards, and ``filters`` holds one
    filter per shard.
    """

    texts: DataFrame
    buckets: DataFrame
    filters: DataFrame
    shards: int

    def write(self, path: str) -> None:
        """Write the index to a new path. The documents themselves are not copied."""
        self.buckets.write.parquet(f"{path}/buckets")
        self.filters.withColumn("shards", F.lit(self.shards)).write.parquet(
            f"{path}/filters"
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str, docs: DataFrame) -> "Snapshot":
        """Load the index previously written for the batch ``docs``."""
        filters = spark.read.parquet(f"{path}/filters")
        num_shards = filters.agg(F.max("shards")).first()[0] or MIN_SHARDS
        buckets = spark.read.parquet(f"{path}/buckets")
        return cls(select_documents(docs), buckets, filters.drop("shards"), num_shards)


@dataclass(frozen=True)
class DedupBatch:
    """Deduplication result for a batch. Equal ``members`` share a ``text_id`` across batches."""

    texts: DataFrame
    members: Measured
    new_texts: Measured

    def snapshot(self) -> Snapshot:
        """Build a snapshot of the texts that are not in any earlier snapshot."""
        buckets = self.new_texts.frame
        num_shards = max(MIN_SHARDS, _num_tasks_for(self.new_texts))
        keys = buckets.select(
            _digest_key().alias("key"),
            F.pmod(_digest_key(), F.lit(num_shards)).alias("shard"),
        )
        filters = keys.groupBy("shard").applyInArrow(
            _build_filter, from_arrow_schema(_FILTER_SCHEMA)
        )
        return Snapshot(self.texts, buckets, materialize(filters).frame, num_shards)


def find_batch_duplicates(
    docs: DataFrame, snapshots: Sequence[Snapshot] = ()
) -> DedupBatch:
    """Find documents that are duplicated within the batch or already in one of the ``snapshots``."""
    texts = select_documents(docs)
    digest = F.unhex(F.sha2(_normalised_text(), 256)).alias("digest")
    hashed_docs = materialize(
        texts.select("doc_id", F.length("text").alias("chars"), digest)
    )
    text_id = F.min("doc_id").alias("text_id")
    groups = materialize(
        hashed_docs.frame.groupBy("digest").agg(text_id, F.count("*").alias("copies"))
    )
    new_texts, duplicate_dfs = groups.frame, []
    if snapshots:
        matches = union_all(
            _find_known_texts(groups, texts, snapshot) for snapshot in snapshots
        )
        known = materialize(
            matches.groupBy("digest").agg(F.min("text_id").alias("text_id"))
        )
        new_texts = new_texts.join(known.join_side, "digest", "left_anti")
        duplicate_dfs = [known.frame]
    duplicate_dfs.append(new_texts.where("copies > 1").drop("copies"))
    members = join_lookup(hashed_docs, union_all(duplicate_dfs), ["digest"], "left")
    members = members.withColumn("text_id", F.coalesce("text_id", "doc_id"))
    return DedupBatch(
        texts, hashed_docs.derive(members), groups.derive(new_texts.drop("copies"))
    )


def find_exact_duplicates(batches: Sequence[DataFrame]) -> DataFrame:
    """Group equal texts across ``batches``, checking each batch against the earlier ones.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row,
    regardless of how the rows are split into batches. Each group keeps its longest original text,
    with ties broken by lowest id. Null and blank texts form one group. Duplicate rows are counted
    and returned once per occurrence; rows with a null id and extra columns are ignored.
    """
    snapshots: list[Snapshot] = []
    results = [find_batch_duplicates(batches[0])]
    for batch in batches[1:]:
        snapshots.append(results[-1].snapshot())
        results.append(find_batch_duplicates(batch, snapshots))

    members = materialize(union_all(batch.members.frame for batch in results))
    canonical_docs = members.frame.groupBy("text_id").agg(
        F.expr("min_by(doc_id, struct(-chars, doc_id)) AS keep_id"),
        F.count("*").alias("copies"),
    )
    return join_lookup(
        members, canonical_docs.where("copies > 1"), ["text_id"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(copies, 1) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def split_into_batches(docs: DataFrame, num_batches: int = 2) -> list[DataFrame]:
    """Split all rows of a table that has no ingestion order into ``num_batches`` batches."""
    return [
        docs.where(in_fold(num_batches, batch_index))
        for batch_index in range(num_batches)
    ]


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per group of equal texts, even when entire rows are duplicated."""
    return deduplicate_groups(
        docs, find_exact_duplicates(split_into_batches(docs)).where("group_size > 1")
    )


def _normalised_text() -> Column:
    return F.regexp_replace("text", r"[\x20\x09-\x0D]+", "").cast("binary")


def _digest_key() -> Column:
    return F.xxhash64("digest")


def _num_tasks_for(measured: Measured) -> int:
    return math.ceil(measured.rows / ROWS_PER_TASK.get(measured.frame.sparkSession))


def _find_known_texts(
    groups: Measured, texts: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Return the ``digest`` and snapshot ``text_id`` of groups that match it byte for byte."""
    positives = materialize(_find_filter_positives(groups, snapshot))
    digest_matches = materialize(
        snapshot.buckets.join(positives.join_side, "digest")
    ).join_side
    incoming = texts.join(digest_matches, "doc_id").select(
        "digest", _normalised_text().alias("incoming")
    )
    stored = snapshot.texts.withColumnRenamed("doc_id", "text_id").join(
        digest_matches, "text_id"
    )
    stored = stored.select("digest", "text_id", _normalised_text().alias("stored"))
    return (
        stored.join(incoming, "digest")
        .where("stored = incoming")
        .select("digest", "text_id")
    )


def _find_filter_positives(groups: Measured, snapshot: Snapshot) -> DataFrame:
    """Return the digests that pass their shard's filter.

    Filters are replicated across partitions when the batch is much larger than the snapshot.
    """
    num_shards = snapshot.shards
    num_replicas = max(1, math.ceil(_num_tasks_for(groups) / num_shards))
    partition = F.pmod(_digest_key(), F.lit(num_shards * num_replicas)).alias("part")
    probes = groups.frame.select(
        "digest", F.expr("text_id AS doc_id"), _digest_key().alias("key"), partition
    )
    partitions = F.sequence(
        "shard", F.lit(num_shards * num_replicas - 1), F.lit(num_shards).cast("long")
    )
    filters = snapshot.filters.withColumn("part", F.explode(partitions))
    cogrouped = probes.groupBy("part").cogroup(filters.groupBy("part"))
    return cogrouped.applyInArrow(_probe_filter, "digest binary, doc_id long")


def _build_filter(keys: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(keys["key"].to_numpy().view(np.uint64))
    return pa.Table.from_pylist(
        [{"shard": keys["shard"][0].as_py(), **asdict(fuse_filter)}], _FILTER_SCHEMA
    )


def _probe_filter(probes: pa.Table, filters: pa.Table) -> pa.Table:
    is_positive = np.zeros(len(probes), bool)
    for fields in filters.drop_columns(["shard", "part"]).to_pylist():
        is_positive |= FuseFilter(**fields).may_contain(
            probes["key"].to_numpy().view(np.uint64)
        )
    return probes.select(["digest", "doc_id"]).filter(is_positive)
