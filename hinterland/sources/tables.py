"""Input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from hinterland import schemas

TABLE_SCHEMAS = {
    "gazetteer": schemas.GAZETTEER_SCHEMA,
    "gazetteer_lines": schemas.LINES_SCHEMA,
    "gazetteer_changes": schemas.GAZETTEER_CHANGES_SCHEMA,
    "gazetteer_deletes": schemas.GAZETTEER_DELETES_SCHEMA,
    "places": schemas.PLACES_SCHEMA,
    "place_lines": schemas.LINES_SCHEMA,
    "place_updates": schemas.PLACE_UPDATES_SCHEMA,
    "listed_cities": schemas.LISTED_CITIES_SCHEMA,
    "letter_map": schemas.LETTER_MAP_SCHEMA,
    "generic_words": schemas.GENERIC_WORDS_SCHEMA,
    "scenarios": schemas.SCENARIOS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
