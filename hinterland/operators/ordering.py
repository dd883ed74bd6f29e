"""Window calculations that split a large group over many tasks instead of sorting it in one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hinterland.functions.columns import ColumnOrName, as_column, alias_columns
from hinterland.operators.joins import join_lookup
from hinterland.runtime import ROWS_PER_TASK, materialize


def with_running_total(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    weight: ColumnOrName | int = 1,
) -> DataFrame:
    """Add the ``running_total`` of a weight within each group, and the ``group_total``.

    Rows are range-partitioned and each partition is summed independently, so the group-wide window
    only processes partition totals. ``by`` must not be null, and ``order_by`` must be unique within
    a group.
    """
    range_partitioned = df.repartitionByRange(*by, *order_by)
    sliced = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    ).frame
    slice_keys = [*by, "_slice"]
    weight = as_column(weight)

    group_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_totals = sliced.groupBy(*slice_keys).agg(F.sum(weight).alias("_weight"))
    offsets = slice_totals.select(
        *slice_keys,
        F.coalesce(F.sum("_weight").over(preceding_slices), F.lit(0)).alias("_offset"),
        F.sum("_weight").over(all_slices).alias("group_total"),
    )

    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("_offset") + F.sum(weight).over(running_window)
    return join_lookup(sliced, offsets, slice_keys).select(
        *df.columns, running_total.alias("running_total"), "group_total"
    )


def compute_group_medians(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each group's ``group_size`` and exact column medians. Values must not be null.

    Groups that fit in one task are sorted in memory. Larger ones are ranked across many tasks.
    """
    rows_per_task = ROWS_PER_TASK.get(df.sparkSession)
    large_groups = materialize(
        df.groupBy(*by).count().filter(F.col("count") > rows_per_task).select(*by)
    )
    agg_exprs = [
        F.count("*").alias("group_size"),
        *(_median(c).alias(c) for c in columns),
    ]
    if not large_groups.rows:
        return df.groupBy(*by).agg(*agg_exprs)
    small_medians = (
        join_lookup(df, large_groups, by, "left_anti").groupBy(*by).agg(*agg_exprs)
    )
    large_medians = _compute_medians_by_rank(
        join_lookup(df, large_groups, by, "left_semi"), by, columns
    )
    return small_medians.unionByName(large_medians)


def _median(column: str) -> Column:
    """Compute an exact median by sorting the collected values.

    Several times faster than Spark's ``median``, which keeps a hash map of boxed values.
    """
    sorted_values = F.sort_array(F.collect_list(column))
    count = F.count("*").cast("int")
    return (
        sorted_values[F.shiftright(count - 1, 1)]
        + sorted_values[F.shiftright(count, 1)]
    ) / 2


def _compute_medians_by_rank(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    unpivoted = df.unpivot(list(by), list(columns), "column", "value")
    value_counts = unpivoted.groupBy(*by, "column", "value").count()
    ranked = with_running_total(value_counts, [*by, "column"], ["value"], "count")
    reaches_midpoint = F.col("running_total") * 2 >= F.col("group_total")
    starts_by_midpoint = (F.col("running_total") - F.col("count")) * 2 <= F.col(
        "group_total"
    )
    median_exprs = {
        c: F.avg(F.when(F.col("column") == c, F.col("value"))) for c in columns
    }
    return (
        ranked.filter(reaches_midpoint & starts_by_midpoint)
        .groupBy(*by)
        .agg(*alias_columns(group_size=F.max("group_total"), **median_exprs))
    )


def with_previous_value(
    df: DataFrame, by: Sequence[str], order: Column, block: Column, value: Column
) -> DataFrame:
    """Add ``previous``: the non-null ``value`` of the preceding row within each group.

    ``block`` is a coarser form of ``order`` whose values each cover a bounded number of rows.
    The lag is computed per block, and only a block's last value is carried over to the next.
    """
    blocked = df.withColumn("_block", block)
    block_keys = [*by, "_block"]
    previous_block_value = F.lag("_last").over(
        Window.partitionBy(*by).orderBy("_block")
    )
    carryover = (
        blocked.groupBy(*block_keys)
        .agg(F.max_by(value, order).alias("_last"))
        .select(*block_keys, previous_block_value.alias("_inherited"))
    )
    previous_in_block = F.lag(value).over(
        Window.partitionBy(*block_keys).orderBy(order)
    )
    return blocked.join(carryover, block_keys).select(
        *df.columns, F.coalesce(previous_in_block, "_inherited").alias("previous")
    )
