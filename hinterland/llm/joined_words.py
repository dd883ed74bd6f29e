"""Sharded neighbour counts for words that are looked up by a join instead of shipped to tasks.

Words are partitioned by key into *shards*, whose number grows with the corpus. Each shard's words
are stored in one row, and records about those words are packed into binary *blocks*. Joining on the
shard therefore produces one row per block, regardless of word frequency. When two joined words are
adjacent, each sends its class to the other's shard.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.llm.corpus import LARGE_CHUNK_BYTES, Batches, split_batches
from hinterland.llm.ragged import Ragged, to_arrow_strings, utf8_bytes
from hinterland.runtime import ROWS_PER_TASK, Measured, materialize

MIN_SHARDS = 1024
SHARDS_PER_TASK = 4
# Parquet is read thousands of rows at a time, so blocks that need no further join are kept small.
ASSIGNED_RECORDS_PER_BLOCK = 256

# Side 0 is the next token and side 1 the previous one. ``other`` is the neighbour's key, or 0 if
# its unit alone identifies it.
OCCURRENCE_DTYPE = np.dtype(
    [("key", "<i8"), ("unit", "<i4"), ("neighbour", "<i4", 2), ("other", "<i8", 2)]
)
_BIGRAM_FIELDS = [
    ("key", "<i8"),
    ("unit", "<i4"),
    ("side", "i1"),
    ("neighbour", "<i4"),
    ("count", "<i4"),
]
_NEIGHBOUR_DTYPE = np.dtype([*_BIGRAM_FIELDS, ("other", "<i8")])
_ASSIGNED_DTYPE = np.dtype([*_BIGRAM_FIELDS, ("other_home", "<i2"), ("home", "<i2")])
_CELL_DTYPE = np.dtype([("key", "<i8"), ("cell", "<i2"), ("count", "<i4")])

_BLOCK_SCHEMA = "shard long, records binary"
_ASSIGNMENT_SCHEMA = "shard long, keys array<long>, homes array<int>"


@dataclass(frozen=True)
class Sharding:
    """The number of ``shards`` and the number of ``tasks`` they are distributed across."""

    shards: int
    tasks: int

    def deal(self, records: np.ndarray) -> pa.RecordBatch:
        """Partition records by key into one block per non-empty shard."""
        shard_ids = records["key"] % self.shards
        order = np.argsort(shard_ids, kind="stable")
        return _to_sharded_blocks(
            *np.unique(shard_ids[order], return_index=True), records.take(order)
        )

    def gather(self, blocks: DataFrame) -> DataFrame:
        """Repartition blocks by shard and merge each shard's blocks, up to the size of a batch."""

        def merge_blocks(batches: Batches) -> Batches:
            for batch in split_batches(batches, "records", LARGE_CHUNK_BYTES):
                shard_ids, first_indices = np.unique(
                    batch["shard"].to_numpy(), return_index=True
                )
                data = utf8_bytes(batch["records"])
                yield _to_sharded_blocks(
                    shard_ids, data.offsets[first_indices], data.values
                )

        partitioned = blocks.repartition(self.tasks, "shard").sortWithinPartitions(
            "shard"
        )
        return partitioned.mapInArrow(merge_blocks, _BLOCK_SCHEMA)


@dataclass(frozen=True)
class JoinedWords:
    """Each shard's ``members`` (sorted ``keys`` and their ``units``) and their ``neighbours``.

    An *assignment* table has the same ``keys`` for each shard, with their classes in ``homes``.
    """

    sharding: Sharding
    members: Measured
    neighbours: DataFrame

    @classmethod
    def of(
        cls,
        words: DataFrame,
        texts: DataFrame,
        extract_occurrences: Callable[[pa.RecordBatch], np.ndarray],
        num_occurrences: int,
    ) -> "JoinedWords":
        """Count the left and right neighbours of ``words``, which have a ``key`` and a ``unit``.

        ``extract_occurrences`` maps each chunk of the texts' ``units`` to ``OCCURRENCE_DTYPE``
        records, which may also include words that are not in ``words``.
        """
        spark = words.sparkSession
        num_tasks = math.ceil(num_occurrences / ROWS_PER_TASK.get(spark))
        num_tasks = max(num_tasks, spark.sparkContext.defaultParallelism)
        sharding = Sharding(max(num_tasks * SHARDS_PER_TASK, MIN_SHARDS), num_tasks)
        members = materialize(
            words.groupBy("key")
            .agg(F.min("unit").alias("unit"))
            .groupBy(F.pmod("key", F.lit(sharding.shards)).alias("shard"))
            .agg(F.sort_array(F.collect_list(F.struct("key", "unit"))).alias("words"))
            .selectExpr("shard", "words.key AS keys", "words.unit AS units")
        )

        def shard_occurrences(batches: Batches) -> Batches:
            for chunk in split_batches(batches, "units", LARGE_CHUNK_BYTES):
                yield sharding.deal(extract_occurrences(chunk))

        def count_neighbours(batches: Batches) -> Batches:
            for batch in filter(len, batches):
                occurrences, _ = _look_up(batch, OCCURRENCE_DTYPE, "units")
                bigrams = np.ones((len(occurrences), 2), _NEIGHBOUR_DTYPE)
                bigrams["key"], bigrams["unit"] = (
                    occurrences["key"][:, None],
                    occurrences["unit"][:, None],
                )
                bigrams["neighbour"], bigrams["other"] = (
                    occurrences["neighbour"],
                    occurrences["other"],
                )
                bigrams["side"] = 0, 1
                yield sharding.deal(_sum_counts(bigrams.ravel()))

        joined = sharding.gather(
            texts.mapInArrow(shard_occurrences, _BLOCK_SCHEMA)
        ).join(members.join_side, "shard")
        neighbours = materialize(
            joined.mapInArrow(count_neighbours, _BLOCK_SCHEMA), columnar=True
        )
        return cls(sharding, members, neighbours.frame)

    def first_homes(self, unit_classes: np.ndarray) -> DataFrame:
        """Return the initial assignments, which give each word the class of its unit."""

        def look_up_classes(batches: Batches) -> Batches:
            for batch in filter(len, batches):
                classes = unit_classes[batch["units"].values.to_numpy()].astype(
                    np.int32
                )
                classes = pa.ListArray.from_arrays(batch["units"].offsets, classes)
                yield batch.drop_columns("units").append_column("homes", classes)

        return self.members.frame.mapInArrow(look_up_classes, _ASSIGNMENT_SCHEMA)

    def place(self, assignments: Measured) -> DataFrame:
        """Attach classes to the neighbour records, in blocks for :func:`unpack_assigned_columns`.

        Each neighbour is first emitted as if it were not a joined word. If it is one, a record with
        the negated count retracts that entry, and another adds it with its class in ``other_home``.
        """
        sharding = self.sharding

        def attach_classes(batches: Batches) -> Batches:
            for batch in filter(len, batches):
                records, classes = _look_up(batch, _NEIGHBOUR_DTYPE, "homes")
                bigrams = {name: records[name] for name, _ in _BIGRAM_FIELDS}
                yield _to_small_blocks(
                    _build_records(_ASSIGNED_DTYPE, **bigrams, home=classes)
                )

        def send_classes(batches: Batches) -> Batches:
            for batch in filter(len, batches):
                records, classes = _look_up(batch, _NEIGHBOUR_DTYPE, "homes")
                records, classes = (
                    records[records["other"] != 0],
                    classes[records["other"] != 0],
                )
                receiver = {
                    "key": records["other"],
                    "unit": records["neighbour"],
                    "side": 1 - records["side"],
                }
                sender = {
                    "neighbour": records["unit"],
                    "other_home": classes,
                    "count": records["count"],
                }
                yield sharding.deal(
                    _build_records(_ASSIGNED_DTYPE, **receiver, **sender)
                )

        def emit_corrections(batches: Batches) -> Batches:
            for batch in filter(len, batches):
                updates, classes = _look_up(batch, _ASSIGNED_DTYPE, "homes")
                updates["home"] = classes
                retractions = updates.copy()
                retractions["other_home"], retractions["count"] = 0, -updates["count"]
                yield _to_small_blocks(np.column_stack([updates, retractions]).ravel())

        joined = self.neighbours.join(assignments.join_side, "shard")
        messages = sharding.gather(joined.mapInArrow(send_classes, _BLOCK_SCHEMA)).join(
            assignments.join_side, "shard"
        )
        base_blocks = joined.mapInArrow(attach_classes, "records binary")
        return base_blocks.union(
            messages.mapInArrow(emit_corrections, "records binary")
        )

    def best_homes(
        self,
        assigned_blocks: DataFrame,
        compute_cells: Callable[[pa.Array], np.ndarray],
        num_cells: int,
        select_best_class: Callable[[np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Sum each word's records into ``num_cells`` cells and pick its class from those counts."""
        sharding = self.sharding

        def count_cells(batches: Batches) -> Batches:
            for chunk in split_batches(batches, "records"):
                records = _unpack_records(chunk["records"], _ASSIGNED_DTYPE)
                cells = compute_cells(chunk["records"])
                counts = _build_records(
                    _CELL_DTYPE, key=records["key"], cell=cells, count=records["count"]
                )
                yield sharding.deal(_sum_counts(counts))

        def assign_classes(blocks: pa.Table) -> pa.Table:
            records = _unpack_records(blocks["records"].combine_chunks(), _CELL_DTYPE)
            keys, key_indices = np.unique(records["key"], return_inverse=True)
            counts = np.bincount(
                key_indices * num_cells + records["cell"],
                records["count"],
                len(keys) * num_cells,
            )
            classes = select_best_class(counts.reshape(-1, num_cells)).astype(np.int32)
            return pa.table(
                {"shard": blocks["shard"][:1], "keys": [keys], "homes": [classes]}
            )

        partial_counts = assigned_blocks.mapInArrow(count_cells, _BLOCK_SCHEMA)
        return partial_counts.groupBy("shard").applyInArrow(
            assign_classes, _ASSIGNMENT_SCHEMA
        )


def unpack_assigned_columns(blocks: pa.Array) -> list[np.ndarray]:
    """Unpack ``unit``, ``home``, ``side``, ``neighbour``, ``other_home`` and ``count`` as arrays."""
    records = _unpack_records(blocks, _ASSIGNED_DTYPE)
    names = ("unit", "home", "side", "neighbour", "other_home", "count")
    return [records[name].astype(np.int32) for name in names]


def _build_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    records = np.zeros(len(fields["key"]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _pack_records(starts: np.ndarray, records: np.ndarray) -> pa.Array:
    offsets = np.append(starts, len(records)) * records.itemsize
    return to_arrow_strings(Ragged(offsets, records.view(np.uint8))).cast(pa.binary())


def _unpack_records(blocks: pa.Array, dtype: np.dtype) -> np.ndarray:
    return utf8_bytes(blocks).values.view(dtype)


def _to_sharded_blocks(
    shard_ids: np.ndarray, starts: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"shard": shard_ids, "records": _pack_records(starts, records)}
    )


def _to_small_blocks(records: np.ndarray) -> pa.RecordBatch:
    starts = np.arange(0, len(records), ASSIGNED_RECORDS_PER_BLOCK)
    return pa.record_batch({"records": _pack_records(starts, records)})


def _look_up(
    batch: pa.RecordBatch, dtype: np.dtype, column: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records whose key is in their shard's ``keys``, and their values in ``column``."""
    records = _unpack_records(batch["records"], dtype)
    keys = batch["keys"].flatten().to_numpy()
    keys, first_indices = np.unique(keys, return_index=True)
    positions = keys.searchsorted(records["key"]).clip(max=len(keys) - 1)
    matched = np.flatnonzero(keys[positions] == records["key"])
    return (
        records.take(matched),
        batch[column].flatten().to_numpy()[first_indices[positions[matched]]],
    )


def _sum_counts(records: np.ndarray) -> np.ndarray:
    """Group records by every field except ``count`` and sum their counts."""
    group_fields = [name for name in records.dtype.names if name != "count"]
    records = records.take(
        np.lexsort([records[name] for name in reversed(group_fields)])
    )
    is_group_start = np.ones(len(records), bool)
    is_group_start[1:] = np.any(
        [records[name][1:] != records[name][:-1] for name in group_fields], axis=0
    )
    group_starts = np.flatnonzero(is_group_start)
    merged = records.take(group_starts)
    merged["count"] = np.add.reduceat(records["count"], group_starts)
    return merged
