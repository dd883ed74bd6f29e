"""Input readers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from hinterland.operators.cities import ListedCities
from hinterland.operators.cleaning import MEASURE_COLUMNS
from hinterland.sources.replay import write_ordered_files, write_text_files
from hinterland.sources.tables import read_table

PLACES_FILE = "places.csv"
FALLBACK_FILE = "fallback.csv"


def read_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gazetteer")


def places(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "places")


def read_weighted_places(
    spark: SparkSession, folder: str, *extra_columns: str
) -> DataFrame:
    """Read places pruned to ID, population, coordinates and any extra columns.

    Intended for operators that materialize all of their input columns.
    """
    return places(spark, folder).select("geonameid", *MEASURE_COLUMNS, *extra_columns)


def cities(spark: SparkSession, folder: str) -> ListedCities:
    return ListedCities(read_table(spark, folder, "listed_cities"))


def read_generic_words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "generic_words")


def read_letter_map(spark: SparkSession, folder: str) -> dict[str, str]:
    """Collect the letter-to-Latin transliteration map, which has at most one rule per character."""
    return dict(
        read_table(spark, folder, "letter_map").filter("length(letter) = 1").collect()
    )


def read_change_feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the modification feed and the deletion feed."""
    changes = read_table(spark, folder, "gazetteer_changes")
    return changes, read_table(spark, folder, "gazetteer_deletes")


def restore_gazetteer_files(spark: SparkSession, folder: str) -> str:
    """Restore the archived gazetteer dump as text files and return their directory."""
    return write_text_files(read_table(spark, folder, "gazetteer_lines"))


def restore_place_files(
    spark: SparkSession, folder: str, *file_names: str
) -> list[str]:
    """Restore the archived places CSV files and return their paths."""
    return write_ordered_files(read_table(spark, folder, "place_lines"), file_names)
