"""Queries that read and write gazetteer TSV and places CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns
from hinterland.operators import cleaning
from hinterland.plans import ingest
from hinterland.queries import inputs
from hinterland.queries.inputs import FALLBACK_FILE, PLACES_FILE
from hinterland.runtime import new_scratch_path, union_all
from hinterland.sources import places_csv
from hinterland.sources.gazetteer_text import read_gazetteer
from hinterland.sources.tables import read_table


def scan_gazetteer_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw gazetteer files with the fixed schema."""
    return read_gazetteer(spark, inputs.restore_gazetteer_files(spark, folder))


def ingest_gazetteer_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw gazetteer files into a typed table and read it back."""
    source = inputs.restore_gazetteer_files(spark, folder)
    target = new_scratch_path(spark, "gazetteer")
    return ingest.ingest_gazetteer(spark, source, target).read()


def quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return raw lines that are malformed or have out-of-range coordinates."""
    lines = read_table(spark, folder, "gazetteer_lines")
    return ingest.validate_and_store_lines(
        lines, new_scratch_path(spark, "screening")
    ).quarantine.read()


def clean_gazetteer_export(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw gazetteer files, export the places as CSV, and read them back."""
    source = inputs.restore_gazetteer_files(spark, folder)
    target = new_scratch_path(spark, "export")
    ingest.export_clean_places(spark, source, target, inputs.cities(spark, folder))
    return places_csv.read_export(spark, target)


def sink_places_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the places as CSV and read them back."""
    target = new_scratch_path(spark, "export")
    places_csv.write_places(inputs.places(spark, folder), target)
    return places_csv.read_export(spark, target)


def _read_place_rows(spark: SparkSession, folder: str) -> DataFrame:
    paths = inputs.restore_place_files(spark, folder, PLACES_FILE)
    return places_csv.read_first_available(spark, paths).rows


def scan_places_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read every row of the places CSV that has an ID, including duplicates."""
    return _read_place_rows(spark, folder).drop(places_csv.FILE_ORDER_COLUMN)


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the places CSV by ID, keeping the first row in file order."""
    return places_csv.deduplicate_by_id(_read_place_rows(spark, folder))


def load_places_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the places CSV, keeping the first row per ID and then dropping null populations."""
    return places_csv.select_valid_places(_read_place_rows(spark, folder))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the population and coordinate strings of every archived CSV line to numeric types."""
    lines = read_table(spark, folder, "place_lines")
    parsed_df = lines.select(
        "line_no", places_csv.parse_csv_line("line").alias("fields")
    )
    return cleaning.coerce_numeric(parsed_df.select("line_no", "fields.*")).select(
        "line_no", *cleaning.MEASURE_COLUMNS
    )


def scan_first_available(spark: SparkSession, folder: str) -> DataFrame:
    """Report which places file is read when both files, only the fallback, or neither exists."""
    preferred_path, fallback_path = inputs.restore_place_files(
        spark, folder, PLACES_FILE, FALLBACK_FILE
    )
    missing_dir = new_scratch_path(spark, "landing")
    paths_by_case = {
        "both": [preferred_path, fallback_path],
        "fallback_only": [f"{missing_dir}/{PLACES_FILE}", fallback_path],
        "neither": [f"{missing_dir}/{PLACES_FILE}", f"{missing_dir}/{FALLBACK_FILE}"],
    }

    def summarize_case(case_name: str) -> DataFrame:
        result = places_csv.read_first_available(spark, paths_by_case[case_name])
        file_name = F.lit(result.path and result.path.rpartition("/")[2]).cast("string")
        return result.rows.agg(
            *alias_columns(situation=F.lit(case_name), file_name=file_name),
            *alias_columns(
                row_count=F.count("*"), place_count=F.count_distinct("geonameid")
            ),
        )

    return union_all(map(summarize_case, paths_by_case))
