"""Read and write places as CSV, the exchange format between the cleaning and catchment jobs."""

import csv
import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hinterland.functions.columns import ColumnOrName
from hinterland.functions.numbers import parse_integer
from hinterland.operators.cleaning import coerce_numeric, dedup_by_key, drop_incomplete
from hinterland.runtime import create_small_dataframe
from hinterland.schemas import PLACE_COLUMNS, PLACES_SCHEMA
from hinterland.sources.files import (
    list_dir,
    exists,
    move_file_into_place,
    temporary_folder,
    write_text,
)

log = logging.getLogger(__name__)

FILE_ORDER_COLUMN = "file_order"
REQUIRED_COLUMNS = ("geonameid", "population", "latitude", "longitude")

# RFC 4180 quoting: backslashes are literal, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_PART_FILE_PATTERN = re.compile(r"places-\d{6,}\.csv")
_NUMBER_PATTERN = re.compile(r"[+-]?[\d.]+")


class MissingColumnsError(ValueError):
    """Raised when a file's header is missing required ``columns``."""

    def __init__(self, path: str, columns: Sequence[str]) -> None:
        super().__init__(f"{path} lacks the columns {', '.join(columns)}")
        self.columns = columns


@dataclass(frozen=True)
class PlacesFile:
    """The path that was read, if any, and its rows as returned by :func:`read_place_rows`."""

    path: str | None
    rows: DataFrame


def write_places(places: DataFrame, path: str) -> str:
    """Write places as CSV files with headers directly under ``path``, and return ``path``.

    Executors write part files to a staging directory; these are then renamed to
    ``places-000000.csv`` and so on. A rerun overwrites the previous export and truncates stale
    part files to just the header. The directory is never cleared, and ``ValueError`` is raised if
    it contains other non-hidden files. A job interrupted while renaming must be rerun.
    """
    spark = places.sparkSession
    existing_files = {
        name for name in list_dir(spark, path) if not name.startswith(("_", "."))
    }
    if unexpected_files := sorted(
        name for name in existing_files if not _PART_FILE_PATTERN.fullmatch(name)
    ):
        raise ValueError(
            f"{path} holds {unexpected_files[0]}, which is no part of an export"
        )

    with temporary_folder(spark, path, "_staging") as staging_dir:
        places.write.mode("append").options(header=True, **_CSV_OPTIONS).csv(
            staging_dir
        )
        staged_files = (
            name for name in list_dir(spark, staging_dir) if name.startswith("part-")
        )
        staged_by_target = {
            f"places-{index:06d}.csv": name for index, name in enumerate(staged_files)
        }
        for name, staged_name in staged_by_target.items():
            move_file_into_place(
                spark, f"{staging_dir}/{staged_name}", f"{path}/{name}"
            )
    for name in existing_files - staged_by_target.keys():
        write_text(spark, f"{path}/{name}", ",".join(places.columns) + "\n")
    return path


def read_export(
    spark: SparkSession, path: str, schema: StructType | None = PLACES_SCHEMA
) -> DataFrame:
    """Read well-formed CSV files with headers, such as those written by :func:`write_places`.

    A header that does not match the schema is an error. Without a schema, column names come from
    the header and types are inferred, which takes an extra pass and parses codes like ``0201`` as
    numbers.
    """
    reader = spark.read.options(
        header=True, multiLine=True, inferSchema=not schema, **_CSV_OPTIONS
    )
    return reader.csv(path, schema, enforceSchema=False)


def parse_csv_line(
    line: ColumnOrName, columns: Sequence[str] = PLACE_COLUMNS
) -> Column:
    """Parse one CSV line, such as a message or an archived row, into a struct of string fields."""
    return F.from_csv(line, _build_string_schema(columns).simpleString(), _CSV_OPTIONS)


def read_place_text(
    spark: SparkSession, path: str, columns: Sequence[str] = PLACE_COLUMNS
) -> DataFrame:
    """Read all non-blank lines, including headers, as string columns plus ``FILE_ORDER_COLUMN``.

    ``path`` is a file, or a directory of part files, from a single producer. The header determines
    the positions of ``columns``: unknown columns are ignored, missing optional columns are null, and
    missing required columns raise :class:`MissingColumnsError`. The read fails if a later header has
    a different column order. A file with no leading header is assumed to contain exactly ``columns``.
    """
    header = _read_header(spark, path) or list(columns)
    if missing := [
        name for name in REQUIRED_COLUMNS if name in columns and name not in header
    ]:
        raise MissingColumnsError(path, missing)
    raw_columns = [f"_{position}" for position in range(len(header))]
    fields = {
        name: F.col(raw_columns[header.index(name)])
        for name in columns
        if name in header
    }

    header_match_count = F.array_size(
        F.array_intersect(F.array(*raw_columns), F.lit(header))
    )
    has_mismatch = F.greatest(
        *(field != name for name, field in fields.items()), F.lit(False)
    )
    is_header = F.lit("geonameid").isin(*map(F.col, raw_columns)) & (
        header_match_count > 2
    )
    file_order = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    header_error = F.raise_error(f"{path} has headers that differ").cast("boolean")
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        path, _build_string_schema(raw_columns)
    )
    validated_df = raw_df.filter(
        F.when(is_header & has_mismatch, header_error).otherwise(True)
    )
    output_columns = (
        fields.get(name, F.lit(None).cast("string")).alias(name) for name in columns
    )
    return validated_df.select(*output_columns, file_order.alias(FILE_ORDER_COLUMN))


def read_place_rows(
    spark: SparkSession, path: str, columns: Sequence[str] = PLACE_COLUMNS
) -> DataFrame:
    """Read the rows that have an integer id, which also filters out headers at any position."""
    raw_df = read_place_text(spark, path, columns)
    parsed_df = raw_df.withColumn("geonameid", parse_integer("geonameid"))
    return coerce_numeric(parsed_df.filter(F.isnotnull("geonameid")))


def read_first_available(spark: SparkSession, paths: Sequence[str]) -> PlacesFile:
    """Read the first existing path, or log a warning and return an empty table if none exists.

    A path that exists but is unreadable raises an error rather than falling back to the next one.
    """
    for path in paths:
        if exists(spark, path):
            return PlacesFile(path, read_place_rows(spark, path))
    log.warning("No places file found at %s", ", ".join(paths))
    return PlacesFile(
        None,
        create_small_dataframe(spark, [], PLACES_SCHEMA).withColumn(
            FILE_ORDER_COLUMN, F.lit(0)
        ),
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate by ``geonameid``, keeping the first row in file order."""
    return dedup_by_key(df, ["geonameid"], [FILE_ORDER_COLUMN]).drop(FILE_ORDER_COLUMN)


def select_valid_places(df: DataFrame) -> DataFrame:
    """Deduplicate by id first, then drop rows with a missing population."""
    return drop_incomplete(deduplicate_by_id(df), ["population"])


def _build_string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def _read_header(spark: SparkSession, path: str) -> list[str] | None:
    """Return the fields of the first non-blank line, or None if a numeric field marks it as data."""
    lines_df = spark.read.text(path).filter(F.trim("value") != "")
    for file_path in sorted(lines_df.inputFiles()):
        if first_row := lines_df.filter(
            F.col("_metadata.file_name") == file_path.rpartition("/")[2]
        ).first():
            fields = [
                name.strip()
                for name in next(csv.reader([first_row.value.lstrip("\ufeff")]))
            ]
            return None if any(map(_NUMBER_PATTERN.fullmatch, fields)) else fields
    return None
