"""Read and parse gazetteer dumps: headerless UTF-8 lines of 19 unquoted, tab-separated fields.

Files, tables of raw lines and streams all use the same parser.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from hinterland.functions.columns import with_pushdown_barrier
from hinterland.functions.geo import is_out_of_range
from hinterland.functions.numbers import parse_decimal, parse_integer
from hinterland.schemas import GAZETTEER_SCHEMA


def read_gazetteer_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory recursively, into ``file_name`` and ``line`` columns."""
    return _normalize_lines(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    )


def stream_gazetteer_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_gazetteer_lines`, but stream files as they arrive in a directory."""
    return _normalize_lines(
        spark.readStream.text(path, lineSep="\n", recursiveFileLookup=True)
    )


def read_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory recursively, with the fixed gazetteer schema."""
    return parse_lines(read_gazetteer_lines(spark, path).select("line"))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank ``line`` into typed gazetteer columns, preserving other columns.

    Missing, empty and unparsable fields become null, and extra fields are ignored. Quotes and
    backslashes are treated as literal characters, and strings are not trimmed.
    """
    return _with_parsed_columns(lines_df.filter(~_is_blank())).drop("line", "_fields")


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add the typed columns and a ``reason`` naming the first failed check, or null if valid."""

    def any_unparsable(names: Iterable[str]) -> Column:
        return reduce(
            or_, (F.isnotnull(_get_raw_field(name)) & F.isnull(name) for name in names)
        )

    reason = (
        F.when(_is_blank(), "blank")
        .when(F.size("_fields") != len(GAZETTEER_SCHEMA), "field_count")
        .when(F.isnull("geonameid"), "bad_id")
        .when(
            any_unparsable(["population", "elevation", "latitude", "longitude"]),
            "bad_number",
        )
        .when(is_out_of_range(), "out_of_range")
    )
    return (
        _with_parsed_columns(lines_df)
        .withColumn("reason", with_pushdown_barrier(reason))
        .drop("_fields")
    )


def _normalize_lines(raw_df: DataFrame) -> DataFrame:
    """Select the file name and line, stripping a trailing carriage return but not embedded ones."""
    line_expr = (
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
    )
    return raw_df.selectExpr("_metadata.file_name", line_expr)


def _is_blank() -> Column:
    return F.col("line").rlike(r"\A[ \t]*\z")


def _get_raw_field(name: str) -> Column:
    return F.nullif(F.get("_fields", GAZETTEER_SCHEMA.names.index(name)), F.lit(""))


def _parse_field(name: str) -> Column:
    raw_value = _get_raw_field(name)
    data_type = GAZETTEER_SCHEMA[name].dataType
    if isinstance(data_type, StringType):
        return raw_value
    return (
        parse_decimal(raw_value)
        if data_type == DoubleType()
        else parse_integer(raw_value, data_type)
    )


def _with_parsed_columns(lines_df: DataFrame) -> DataFrame:
    split_df = lines_df.withColumn(
        "_fields", with_pushdown_barrier(F.split("line", "\t"))
    )
    return split_df.withColumns(
        {name: _parse_field(name) for name in GAZETTEER_SCHEMA.names}
    )
