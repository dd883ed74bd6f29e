"""Materialization of intermediate results, and size statistics for choosing join strategies."""

import math
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from hinterland.sources.files import temporary_folder

MIN_PARTITION_BYTES = 4 << 20
HEAVY_ROWS_PER_TASK = 5_000
# Tables up to this multiple of the broadcast threshold use a shuffle hash join, not sort-merge.
HASHED_BROADCASTS = 8

_WORD_BYTES = 8
_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType)
_TEMP_STAGE_DIR: ContextVar[str | None] = ContextVar("passing_folder", default=None)


@dataclass(frozen=True)
class Setting:
    """A tuning option read from the Spark session config. Affects query plans, never results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


BROADCAST_BYTES = Setting("spark.hinterland.broadcastBytes", 64 << 20)
ROWS_PER_TASK = Setting("spark.hinterland.rowsPerTask", 200_000)
CELL_CAPACITY = Setting("spark.hinterland.cellCapacity", 64)
INLINE_CITIES = Setting("spark.hinterland.inlineCities", 1_000)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="hinterland-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return (
        f"{_TEMP_STAGE_DIR.get() or get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def passing_stages(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized in the block on exit, as streaming micro-batches require."""
    with temporary_folder(spark, get_shared_dir(spark), "batch") as stage_dir:
        with _use_stage_dir(stage_dir):
            yield


def persistent_stages() -> AbstractContextManager[None]:
    """Retain results materialized in the block, even when nested in :func:`passing_stages`."""
    return _use_stage_dir(None)


@contextmanager
def _use_stage_dir(stage_dir: str | None) -> Iterator[None]:
    token = _TEMP_STAGE_DIR.set(stage_dir)
    try:
        yield
    finally:
        _TEMP_STAGE_DIR.reset(token)


@dataclass(frozen=True)
class Measured:
    """A DataFrame with upper bounds on its row count and its variable-length data in bytes."""

    frame: DataFrame
    rows: int
    content_bytes: int
    metrics: Mapping[str, Any] = field(default_factory=dict)

    @cached_property
    def size(self) -> int:
        """Upper bound on the in-memory size in bytes."""
        leaf_types = [
            data_type for _, data_type in _iter_leaf_fields(self.frame.schema)
        ]
        has_variable_length = any(
            isinstance(data_type, _VARIABLE_LENGTH_TYPES) for data_type in leaf_types
        )
        return (
            self.rows * _WORD_BYTES * (len(leaf_types) + 1)
            + has_variable_length * self.content_bytes
        )

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= BROADCAST_BYTES.get(self.frame.sparkSession)

    @property
    def fits_task(self) -> bool:
        """Whether all rows fit in a single task, in which case key skew is not a concern."""
        return self.rows <= ROWS_PER_TASK.get(self.frame.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, hinted with the cheapest join strategy for its size."""
        return F.broadcast(self.frame) if self.fits_broadcast else self.shuffle_side

    @property
    def shuffle_side(self) -> DataFrame:
        """The DataFrame, hinted with the cheapest non-broadcast join strategy for its size."""
        fits_memory = self.size <= HASHED_BROADCASTS * BROADCAST_BYTES.get(
            self.frame.sparkSession
        )
        return self.frame.hint("shuffle_hash") if fits_memory else self.frame

    def over_all_cores(self, *keys: str) -> "Measured":
        """Repartition by ``keys`` if expensive per-row work would otherwise leave cores idle."""
        num_cores = self.frame.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(num_cores, self.rows // HEAVY_ROWS_PER_TASK)
        has_enough_partitions = self.size >= (num_partitions - 1) * MIN_PARTITION_BYTES
        return (
            self
            if has_enough_partitions
            else self.derive(self.frame.repartition(num_partitions, *keys))
        )

    def derive(self, frame: DataFrame, max_copies: int = 1) -> "Measured":
        """Propagate the size bounds to a DataFrame with at most ``max_copies`` of each row."""
        return Measured(frame, self.rows * max_copies, self.content_bytes * max_copies)


def materialize(
    frame: DataFrame, *, columnar: bool = False, **metrics: Column
) -> Measured:
    """Write ``frame`` to the shared directory, collecting size statistics in the same pass.

    The result has no lineage and survives executor loss. ``metrics`` are additional aggregates
    to observe during the write. With ``columnar``, the data is stored as Parquet instead of a
    checkpoint. This has more startup overhead but supports pruning, and the optimizer sees the
    actual size rather than an estimate that compounds with every self-join in a loop.
    """
    spark = frame.sparkSession
    observation = Observation()
    observed_df = frame.observe(
        observation,
        F.expr("count(*) AS rows"),
        F.expr(f"sum({_variable_length_bytes_sql(frame.schema)}) AS content_bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    if columnar or _TEMP_STAGE_DIR.get():
        path = new_scratch_path(spark, "stage")
        # Ids and coordinates have high cardinality, so dictionary encoding only adds overhead.
        observed_df.write.option("parquet.enable.dictionary", False).parquet(path)
        materialized_df = spark.read.schema(frame.schema).parquet(path)
    else:
        get_shared_dir(spark)
        materialized_df = observed_df.checkpoint()
    stats = dict(observation.get)
    result = Measured(frame, stats.pop("rows"), stats.pop("content_bytes") or 0, stats)
    num_partitions = max(1, math.ceil(result.size / MIN_PARTITION_BYTES))
    return replace(result, frame=materialized_df.coalesce(num_partitions))


def ensure_measured(frame: DataFrame | Measured) -> Measured:
    """Materialize ``frame`` unless its size is already known."""
    return frame if isinstance(frame, Measured) else materialize(frame)


def as_dataframe(frame: DataFrame | Measured) -> DataFrame:
    """Unwrap a :class:`Measured`, or return a plain DataFrame unchanged."""
    return frame.frame if isinstance(frame, Measured) else frame


def _iter_leaf_fields(
    data_type: DataType, path: str = ""
) -> Iterator[tuple[str, DataType]]:
    """Yield the SQL path and data type of each leaf field, recursing into structs."""
    if isinstance(data_type, StructType):
        for child in data_type:
            yield from _iter_leaf_fields(
                child.dataType, f"{path}{path and '.'}`{child.name}`"
            )
    else:
        yield path, data_type


def _variable_length_bytes_sql(data_type: DataType, path: str = "") -> str:
    """Return SQL for a row's variable-length bytes, excluding the fixed word per field."""
    terms = ["0L"]
    for field_path, field_type in _iter_leaf_fields(data_type, path):
        if isinstance(field_type, ArrayType):
            element_bytes = _WORD_BYTES * (
                len(list(_iter_leaf_fields(field_type.elementType))) + 2
            )
            terms.append(f"{element_bytes} * coalesce(array_size({field_path}), 0)")
            if (
                element_sql := _variable_length_bytes_sql(
                    field_type.elementType, "item"
                )
            ) != "0L":
                terms.append(
                    f"coalesce(aggregate({field_path}, 0L, (sum, item) -> sum + {element_sql}), 0)"
                )
        elif isinstance(field_type, _VARIABLE_LENGTH_TYPES):
            terms.append(f"coalesce(octet_length(string({field_path})), 0)")
    return " + ".join(terms)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. They must have the same columns, in any order."""
    return reduce(lambda left, right: left.unionByName(right), frames)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows without starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema)
