"""Queries that run data quality checks on the gazetteer before and after cleaning."""

from pyspark.sql import DataFrame, SparkSession

from hinterland.operators import audits, quality
from hinterland.operators.cleaning import filter_inhabited
from hinterland.plans.quality_gate import audit_anchors, run_quality_gate
from hinterland.queries import inputs


def check_between(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the raw gazetteer's populations and coordinates are within valid ranges."""
    checks = [
        quality.expect_positive_population(),
        quality.between("latitude_range", "latitude", -90, 90),
        quality.between("longitude_range", "longitude", -180, 180),
    ]
    return quality.validate(inputs.read_gazetteer(spark, folder), checks)


def check_not_in_set(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the raw gazetteer contains no city sections."""
    return quality.validate(
        inputs.read_gazetteer(spark, folder), [quality.expect_no_sections()]
    )


def check_in_set(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the raw gazetteer contains only populated places."""
    return quality.validate(
        inputs.read_gazetteer(spark, folder), [quality.expect_populated_class()]
    )


def check_mostly_in_set(spark: SparkSession, folder: str) -> DataFrame:
    """Check that a minimum share of inhabited rows match a listed city by name."""
    inhabited = filter_inhabited(inputs.read_gazetteer(spark, folder))
    flagged_df = inputs.cities(spark, folder).flag_names(inhabited)
    return quality.validate(flagged_df, [quality.expect_listed_names()])


def raw_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the four place checks on the raw gazetteer, grouped by country."""
    gazetteer = inputs.read_gazetteer(spark, folder)
    cities = inputs.cities(spark, folder)
    return quality.validate_places(gazetteer, cities, ["country_code"])


def top_listed_places(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the ten most populous inhabited records that match a listed city by name."""
    inhabited = filter_inhabited(inputs.read_gazetteer(spark, folder))
    return audits.get_top_listed_places(
        inhabited, inputs.cities(spark, folder), copies_once=True
    )


def anchor_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the other places in the districts of the ten largest listed cities, before cleaning."""
    inhabited = filter_inhabited(inputs.read_gazetteer(spark, folder))
    return audit_anchors(
        inhabited, inputs.cities(spark, folder), copies_once=True
    ).cities


def gazetteer_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw gazetteer files and run all quality checks on the result."""
    source = inputs.restore_gazetteer_files(spark, folder)
    return run_quality_gate(spark, source, inputs.cities(spark, folder)).results
