"""Equi-joins that handle data skew by broadcasting or by salting hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns
from hinterland.runtime import (
    ROWS_PER_TASK,
    Measured,
    as_dataframe,
    materialize,
    ensure_measured,
)

# Any key outside the 10,000 most frequent has under 0.01% of the rows and needs no salting.
MAX_SALTED_KEYS = 10_000
MAX_SALTS = 10_000
SAMPLED_ROWS_PER_TASK = 50
DENSE_CELL_FAN_OUT = 50
# Broadcast the rows instead of the lookup when the lookup is larger by more than this factor.
MIN_SIZE_RATIO = 2


def join_lookup(
    rows: DataFrame | Measured,
    lookup: DataFrame | Measured,
    on: Sequence[str],
    how: str = "inner",
    fan_out: int = 1,
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup`` table with about ``fan_out`` rows per hot key.

    The lookup is measured first and broadcast if it is small. Otherwise each hot key in ``rows`` is
    salted in proportion to its row count, and only the lookup rows for those keys are replicated.
    Detecting hot keys takes an extra scan, so ``rows`` is materialized first unless it is already
    ``Measured``. If it is, and is much smaller than the lookup, an inner join broadcasts ``rows``
    instead. ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    _validate_join_type(how)
    lookup = ensure_measured(lookup)
    if isinstance(rows, Measured):
        if (
            how == "inner"
            and rows.fits_broadcast
            and rows.size * MIN_SIZE_RATIO < lookup.size
        ):
            return rows.join_side.join(lookup.frame, list(on))
    if lookup.fits_broadcast:
        return as_dataframe(rows).join(lookup.join_side, list(on), how)

    rows = (
        rows.frame
        if isinstance(rows, Measured)
        else materialize(rows, columnar=True).frame
    )
    return join_salted(rows, lookup, on, how, fan_out)


def join_salted(
    rows: DataFrame,
    lookup: Measured,
    on: Sequence[str],
    how: str = "inner",
    fan_out: int = 1,
) -> DataFrame:
    """Run :func:`join_lookup` as a shuffle join, for a lookup that scales with materialized rows."""
    _validate_join_type(how)
    rows, lookup, salt_cols = salt_hot_keys(rows, lookup, on, fan_out)
    return rows.join(lookup.shuffle_side, [*on, *salt_cols], how).drop(*salt_cols)


def salt_hot_keys(
    rows: DataFrame, lookup: Measured, on: Sequence[str], fan_out: int = 1
) -> tuple[DataFrame, Measured, list[str]]:
    """Return both sides of a :func:`join_salted` and any salt columns to add to the join key."""
    # Cast before hashing: the hash depends on the data type, which may differ between the sides.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in on)
    )
    rows_per_task = math.ceil(ROWS_PER_TASK.get(rows.sparkSession) / fan_out)
    hot_keys = materialize(
        _estimate_hot_keys(rows.select(key_hash.alias("_key_hash")), rows_per_task)
    )
    if not hot_keys.rows:
        return rows, lookup, []

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(hot_keys.frame), key_hash == F.col("_key_hash"), "left"
        )

    # Derive the salt from the row's content so partitioning is deterministic across task retries.
    num_salts = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*rows.columns), num_salts).alias("_salt")
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    salted_rows = with_salt_count(rows).select(*rows.columns, row_salt)
    replicated_lookup = with_salt_count(lookup.frame).select(
        *lookup.frame.columns, exploded_salts
    )
    return salted_rows, lookup.derive(replicated_lookup), ["_salt"]


def join_cells(
    probe_side: DataFrame | Measured,
    build_side: DataFrame | Measured,
    on: Sequence[str],
) -> DataFrame:
    """Join rows that share a grid cell, lowering the hot key threshold for the high fan-out."""
    return join_lookup(probe_side, build_side, on, fan_out=DENSE_CELL_FAN_OUT)


def with_group_aggregates(
    rows: Measured, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group ``aggregates`` to each row. The ``by`` columns must not be null.

    A window processes each group in a single task, so it is only used if the whole table fits one.
    """
    if rows.fits_task:
        window = Window.partitionBy(*by)
        return rows.frame.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
    return join_lookup(
        rows.frame, rows.frame.groupBy(*by).agg(*alias_columns(**aggregates)), by
    )


def _validate_join_type(how: str) -> None:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")


def _estimate_hot_keys(key_hashes: DataFrame, rows_per_task: int) -> DataFrame:
    """Estimate from a sample which keys exceed ``rows_per_task`` and how many salts each needs."""
    fraction = min(1.0, SAMPLED_ROWS_PER_TASK / rows_per_task)
    num_tasks = F.ceil(F.count("*") / (rows_per_task * fraction))
    return (
        key_hashes.sample(fraction, seed=0)
        .groupBy("_key_hash")
        .agg(F.least(num_tasks, F.lit(MAX_SALTS)).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )
