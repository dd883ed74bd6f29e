"""Queries that clean the typed gazetteer, per stage and end to end, and audit the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland.operators import audits, cleaning, enrichment
from hinterland.queries import inputs
from hinterland.schemas import PLACE_COLUMNS


def project_places(spark: SparkSession, folder: str) -> DataFrame:
    """Select the place columns from the gazetteer."""
    return cleaning.project_places(inputs.read_gazetteer(spark, folder))


def filter_inhabited(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the gazetteer to inhabited settlements."""
    return cleaning.filter_inhabited(inputs.read_gazetteer(spark, folder))


def filter_anchor_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the inhabited rows that match a listed city by name, ASCII name or alias."""
    return inputs.cities(spark, folder).candidates(filter_inhabited(spark, folder))


def group_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each district's anchor (its most populous listed city) and candidate count."""
    candidates = filter_anchor_candidates(spark, folder)
    anchors = cleaning.select_district_anchors(
        cleaning.select_distinct_records(candidates, *PLACE_COLUMNS[1:])
    )
    population = F.col("anchor_population").alias("population")
    return anchors.select(
        "admin2_code", "anchor_id", "anchor_name", population, "candidates"
    )


def suppress_non_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the inhabited rows not suppressed by an anchor, including those without coordinates."""
    inhabited = filter_inhabited(spark, folder)
    return cleaning.suppress_non_anchors(inhabited, inputs.cities(spark, folder))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Drop places with a missing population, latitude or longitude."""
    return cleaning.drop_incomplete(inputs.places(spark, folder))


def clean_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the gazetteer, using only ``admin2_code`` as the district key."""
    return cleaning.clean_gazetteer(
        inputs.read_gazetteer(spark, folder), inputs.cities(spark, folder)
    )


def clean_gazetteer_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the gazetteer, keying districts by country and province too to avoid code collisions."""
    gazetteer = inputs.read_gazetteer(spark, folder)
    cities = inputs.cities(spark, folder)
    return cleaning.clean_gazetteer(
        gazetteer, cities, cleaning.GLOBAL_DISTRICT_KEY
    ).distinct()


def count_places(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows of the cleaned gazetteer."""
    return clean_gazetteer(spark, folder).agg(F.count("*").alias("place_count"))


def suppressed_places(spark: SparkSession, folder: str) -> DataFrame:
    """Return each inhabited place suppressed during cleaning, with the anchor that suppressed it."""
    return audits.find_suppressed_places(
        inputs.read_gazetteer(spark, folder), inputs.cities(spark, folder)
    )


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records per country after each cleaning stage."""
    return audits.compute_cleaning_funnel(
        inputs.read_gazetteer(spark, folder), inputs.cities(spark, folder)
    )


def listed_city_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return gazetteer match statistics for each listed city."""
    gazetteer = inputs.read_gazetteer(spark, folder)
    cities = inputs.cities(spark, folder)
    return audits.compute_listed_city_coverage(gazetteer, cities)


def coordinate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find records located far from their district's median position."""
    return audits.find_coordinate_outliers(inputs.read_gazetteer(spark, folder))


def fill_missing_admin_code(spark: SparkSession, folder: str) -> DataFrame:
    """Impute a district code for inhabited places that are missing one."""
    return enrichment.fill_missing_admin_code(inputs.read_gazetteer(spark, folder))
