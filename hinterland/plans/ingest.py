"""Ingestion jobs for raw gazetteer text: typed tables, quarantine, and the cleaned export."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hinterland.operators.cities import ListedCities
from hinterland.operators.cleaning import (
    CLEANING_COLUMNS,
    DISTRICT_KEY,
    drop_incomplete,
    filter_inhabited,
    suppress_non_anchors,
)
from hinterland.runtime import materialize
from hinterland.schemas import GAZETTEER_SCHEMA, PLACE_COLUMNS
from hinterland.sources.gazetteer_text import validate_lines, read_gazetteer
from hinterland.sources.places_csv import write_places
from hinterland.sources.stored import StoredTable

log = logging.getLogger(__name__)

COUNTRY_PARTITION_COLUMN = "country"


@dataclass(frozen=True)
class LineValidationResult:
    """The accepted and quarantine tables, which together contain every input line."""

    accepted: StoredTable
    quarantine: StoredTable


@dataclass(frozen=True)
class ExportResult:
    """The row count after cleaning, the number of complete rows written, and the output path."""

    cleaned: int
    saved: int
    folder: str


def ingest_gazetteer(
    spark: SparkSession, input_path: str, table_path: str
) -> StoredTable:
    """Load raw files into a typed table partitioned by country, so downstream jobs skip parsing."""
    partition_value = _country_partition_value(F.col("country_code"))
    records = read_gazetteer(spark, input_path).withColumn(
        COUNTRY_PARTITION_COLUMN, partition_value
    )
    StoredTable(spark, table_path).replace(
        records, partition_by=[COUNTRY_PARTITION_COLUMN]
    )
    return StoredTable(spark, table_path, schema=GAZETTEER_SCHEMA)


def read_country(
    spark: SparkSession, table_path: str, country_code: str | None
) -> DataFrame:
    """Read the ingested records matching ``country_code`` (null-safe), using partition pruning."""
    schema = StructType(GAZETTEER_SCHEMA.fields[:])
    code = F.lit(country_code).cast("string")
    records = StoredTable(
        spark, table_path, schema=schema.add(COUNTRY_PARTITION_COLUMN, "string")
    ).read()
    partition_df = records.filter(
        F.col(COUNTRY_PARTITION_COLUMN) == _country_partition_value(code)
    )
    return partition_df.filter(F.col("country_code").eqNullSafe(code)).drop(
        COUNTRY_PARTITION_COLUMN
    )


def _country_partition_value(code: Column) -> Column:
    """Map null or malformed codes to one partition, since raw values may not be path-safe."""
    return F.when(code.rlike(r"\A[A-Z0-9]{2}\z"), code).otherwise("other")


def validate_and_store_lines(
    lines: DataFrame, output_path: str
) -> LineValidationResult:
    """Write valid lines to a typed table and quarantine the rest unchanged, with a ``reason``."""
    spark = lines.sparkSession
    validated = validate_lines(lines)
    accepted = StoredTable(spark, f"{output_path}/accepted")
    quarantine = StoredTable(spark, f"{output_path}/quarantine")
    accepted.replace(validated.filter(F.isnull("reason")).drop("line", "reason"))
    quarantine.replace(
        validated.filter(F.isnotnull("reason")).select(*lines.columns, "reason")
    )
    return LineValidationResult(accepted, quarantine)


def clean_files(
    spark: SparkSession,
    input_path: str,
    cities: ListedCities,
    district_key: Sequence[str] = DISTRICT_KEY,
) -> DataFrame:
    """Return the inhabited, unsuppressed places in raw files, including those without coordinates.

    Cleaning scans its input twice, so the inhabited rows are materialized to avoid reparsing.
    """
    inhabited = filter_inhabited(read_gazetteer(spark, input_path))
    projected = inhabited.select(*dict.fromkeys((*CLEANING_COLUMNS, *district_key)))
    return suppress_non_anchors(
        materialize(projected, columnar=True).frame, cities, district_key
    )


def export_clean_places(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    cities: ListedCities,
    district_key: Sequence[str] = DISTRICT_KEY,
) -> ExportResult:
    """Clean raw gazetteer files and export the places that have coordinates as CSV."""
    cleaned_obs = Observation()
    saved_obs = Observation()
    row_count = F.count("*").alias("rows")
    places = clean_files(spark, input_path, cities, district_key).select(*PLACE_COLUMNS)
    complete = drop_incomplete(places.observe(cleaned_obs, row_count))
    export_path = write_places(complete.observe(saved_obs, row_count), output_path)
    result = ExportResult(cleaned_obs.get["rows"], saved_obs.get["rows"], export_path)
    log.info(
        "Cleaning kept %d places; saved %d to %s",
        result.cleaned,
        result.saved,
        export_path,
    )
    return result
