"""Versioned outputs with atomic commits on any file system.

Each write goes to a new numbered directory and is committed only once Spark has written its
``_SUCCESS`` marker there. An interrupted job therefore leaves either the old or the new contents,
never a mix, and readers are isolated from writers. Nothing is ever deleted:
:func:`list_superseded_dirs` lists what the owner can clean up. Concurrent writers to the same
output are not supported.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from hinterland.operators.joins import join_lookup
from hinterland.runtime import Measured, materialize
from hinterland.sources.files import list_dir, exists

SNAPSHOT = "snapshot"
APPEND = "append"
PATCH = "patch"
TOMBSTONE_COLUMN = "_removed"
PATCHES_PER_SNAPSHOT = 16
APPENDS_PER_COMPACTION = 16
# An id lookup pushes down at most this many range predicates; a join then does the exact match.
NUM_ID_RANGES = 32

_VERSION_DIR_PATTERN = re.compile(
    rf"(\d{{9}})-({SNAPSHOT}|{APPEND}|{PATCH})(?:-step(\d+))?(?:-from(\d+))?"
)


@dataclass(frozen=True)
class Version:
    """A single write to an output, covering the versions from ``first`` through ``number``.

    ``step`` is a caller-supplied sequence number, such as a batch id.
    """

    path: str
    number: int
    kind: str
    step: int | None
    first: int

    @property
    def tier(self) -> int:
        """Approximate number of times the rows of an append have been compacted."""
        return int(math.log(self.number - self.first + 1, APPENDS_PER_COMPACTION))


def _list_versions(spark: SparkSession, root: str) -> list[Version]:
    matches = filter(None, map(_VERSION_DIR_PATTERN.fullmatch, list_dir(spark, root)))
    return [
        Version(
            f"{root}/{m[0]}", int(m[1]), m[2], m[3] and int(m[3]), int(m[4] or m[1])
        )
        for m in matches
    ]


def _iter_active_versions_desc(spark: SparkSession, root: str) -> Iterator[Version]:
    covered_from = math.inf
    for version in reversed(_list_versions(spark, root)):
        if version.number < covered_from and exists(spark, f"{version.path}/_SUCCESS"):
            yield version
            covered_from = 0 if version.kind == SNAPSHOT else version.first


def list_active_versions(spark: SparkSession, root: str) -> list[Version]:
    """Return the latest committed snapshot and the committed writes after it, oldest first."""
    return list(_iter_active_versions_desc(spark, root))[::-1]


def list_superseded_dirs(spark: SparkSession, root: str) -> list[str]:
    """Return the version directories that new readers no longer need."""
    active = list_active_versions(spark, root)
    older = (
        v
        for v in _list_versions(spark, root)
        if active and v.number < active[-1].number
    )
    return [version.path for version in older if version not in active]


def publish_version(
    spark: SparkSession,
    writer: DataFrameWriter,
    root: str,
    kind: str = SNAPSHOT,
    step: int | None = None,
    first: int | None = None,
) -> str:
    """Save a configured writer's output to the next version directory and return its path."""
    number = (
        max((version.number for version in _list_versions(spark, root)), default=0) + 1
    )
    version_dir = f"{root}/{number:09d}-{kind}" + (
        "" if step is None else f"-step{step}"
    )
    version_dir += "" if first is None else f"-from{first}"
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
        version_dir
    )
    return version_dir


@dataclass(frozen=True)
class IdSet:
    """The distinct values of an integer column, plus a coarse range predicate that covers them."""

    ids: Measured
    within_ranges: Column

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "IdSet":
        bounds = {"low": F.min(column), "high": F.max(column)}
        ids = materialize(rows.select(column).dropna().distinct(), **bounds)
        width = ((ids.metrics["high"] or 0) - (ids.metrics["low"] or 0)) // (
            NUM_ID_RANGES - 1
        ) + 1
        ranges = (
            ids.frame.groupBy(F.expr(f"{column} DIV {width}"))
            .agg(*bounds.values())
            .collect()
        )
        predicate = " OR ".join(
            f"{column} >= {low} AND {column} <= {high}" for _, low, high in ranges
        )
        return cls(ids, F.expr(predicate or "false"))


class StoredTable:
    """A Parquet table that supports overwrites, plus either appends or upserts by ``key``.

    Writes may carry an increasing ``step``. A write whose step is already committed is skipped,
    which makes replaying a streaming batch idempotent. A table ``sorted_by`` an integer id is
    range-partitioned on that id, so :meth:`rows_of` scans little more than the requested rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | None = None,
        sorted_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._schema = schema
        self.sorted_by = sorted_by

    def exists(self) -> bool:
        return any(_iter_active_versions_desc(self.spark, self.path))

    def last_step(self) -> int | None:
        steps = (
            version.step
            for version in _iter_active_versions_desc(self.spark, self.path)
        )
        return next((step for step in steps if step is not None), None)

    def has_step(self, step: int | None) -> bool:
        return (
            step is not None and (last := self.last_step()) is not None and step <= last
        )

    def replace(
        self, rows: DataFrame, step: int | None = None, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, SNAPSHOT, step, partition_by)

    def append(self, rows: DataFrame, step: int | None = None) -> None:
        """Append ``rows`` to the table.

        The most recent appends are compacted once enough of them share a tier. The number of
        directories to read and of rewrites per row thus grows logarithmically with the appends.
        """
        self._write(rows, APPEND, step)
        while True:
            recent = list_active_versions(self.spark, self.path)[
                -APPENDS_PER_COMPACTION:
            ]
            tier_paths = [
                v.path for v in recent if v.kind == APPEND and v.tier <= recent[-1].tier
            ]
            if len(tier_paths) < APPENDS_PER_COMPACTION:
                return
            writer = self._writer(
                self.spark.read.schema(rows.schema).parquet(*tier_paths), spread=True
            )
            publish_version(
                self.spark, writer, self.path, APPEND, self.last_step(), recent[0].first
            )

    def merge(self, rows: DataFrame, step: int | None = None) -> None:
        """Upsert ``rows``, one per key; rows with ``TOMBSTONE_COLUMN`` set delete their key.

        Only these rows are written. Patches are periodically compacted into a new snapshot.
        """
        if not self.key:
            raise ValueError("merging needs a table with a key")
        patch = (
            rows
            if TOMBSTONE_COLUMN in rows.columns
            else rows.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        )
        if self.exists():
            self._write(patch, PATCH, step)
        else:
            self.replace(
                patch.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN), step
            )
        if len(list_active_versions(self.spark, self.path)) > PATCHES_PER_SNAPSHOT:
            writer = self._writer(self.read(), spread=True)
            publish_version(self.spark, writer, self.path, SNAPSHOT, self.last_step())

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        versions = list_active_versions(self.spark, self.path)
        if not versions:
            raise FileNotFoundError(f"no complete table at {self.path}")
        if self._schema is None:
            self._schema = (
                self.spark.read.parquet(versions[-1].path).drop(TOMBSTONE_COLUMN).schema
            )
        base_paths = [version.path for version in versions if version.kind != PATCH]
        patch_paths = [version.path for version in versions if version.kind == PATCH]
        rows = (
            self.spark.read.schema(self._schema)
            .parquet(*base_paths)
            .select(*self._schema.names)
        )
        return self._patched(rows, patch_paths) if patch_paths else rows

    def rows_of(self, id_set: IdSet) -> DataFrame:
        """Look up rows by id. Parquet skips the row groups and pages outside the id ranges."""
        candidates = self.read().filter(id_set.within_ranges)
        matched = join_lookup(
            candidates, id_set.ids, id_set.ids.frame.columns, "left_semi"
        )
        return matched.select(*candidates.columns)

    def _writer(self, rows: DataFrame, spread: bool) -> DataFrameWriter:
        """Build a writer. ``spread`` range-partitions the files by id, which reads rows twice."""
        if not self.sorted_by:
            return rows.write.format("parquet")
        partitioned = rows.repartitionByRange(self.sorted_by) if spread else rows
        writer = partitioned.sortWithinPartitions(self.sorted_by).write.format(
            "parquet"
        )
        # With dictionary encoding, reading a single page would require the entire dictionary.
        return writer.option("parquet.enable.dictionary", False)

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        step: int | None,
        partition_by: Sequence[str] = (),
    ) -> None:
        if not self.has_step(step):
            writer = self._writer(rows, spread=kind == SNAPSHOT).partitionBy(
                *partition_by
            )
            publish_version(self.spark, writer, self.path, kind, step)
            self._schema = rows.drop(TOMBSTONE_COLUMN).schema

    def _patched(self, rows: DataFrame, patch_paths: Sequence[str]) -> DataFrame:
        if not self.key:
            raise ValueError(
                f"{self.path} has been merged into, and needs its key to be read"
            )
        schema = StructType(
            [*self._schema, StructField(TOMBSTONE_COLUMN, BooleanType())]
        )
        patches = self.spark.read.schema(schema).parquet(*patch_paths)
        latest_patches = patches
        if len(patch_paths) > 1:
            # Keep the key outside the struct so that filters on it are pushed down to the scan.
            values = F.struct(*(name for name in schema.names if name not in self.key))
            latest_row = F.max_by(values, "_metadata.file_path").alias("row")
            latest_patches = (
                patches.groupBy(*self.key).agg(latest_row).select(*self.key, "row.*")
            )
        upserts = latest_patches.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
        patched_keys = patches.select(
            *(F.col(name).alias(f"_patched_{name}") for name in self.key)
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_patched_{name}")) for name in self.key
        ]
        return rows.join(patched_keys, join_condition, "left_anti").unionByName(upserts)
