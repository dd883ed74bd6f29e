"""Merge and replace text spans, given as code point offsets with exclusive ends."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns


def merge_overlaps(
    df: DataFrame, key_cols: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Merge overlapping ``start``/``end`` spans per key, computing ``aggregations`` for each."""
    window = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_island_start = F.coalesce(F.col("start") >= prev_max_end, F.lit(True))
    return (
        df.withColumn("opens", is_island_start)
        .withColumn("island", F.count_if("opens").over(window))
        .groupBy(*key_cols, "island")
        .agg(*alias_columns(start=F.min("start"), end=F.max("end"), **aggregations))
        .drop("island")
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text``. The ``spans`` must be sorted and non-overlapping.

    The text is split into characters once, since ``substring`` would rescan it for every span.
    """

    def rebuild_text(chars: Column) -> Column:
        def slice_after_span(span_index: Column, end: Column) -> Column:
            start = F.coalesce(F.get(spans, span_index)["end"], F.lit(0))
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, index: Column) -> Column:
            return F.concat(
                slice_after_span(index - 1, span["start"]), replacement(span)
            )

        suffix = slice_after_span(F.array_size(spans) - 1, F.array_size(chars))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    replaced = F.transform(F.array(F.split(F.make_valid_utf8(text), "")), rebuild_text)[
        0
    ]
    return F.when(F.array_size(spans) > 0, replaced).otherwise(text)
