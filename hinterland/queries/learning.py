"""Queries that train a model and return its output."""

from pyspark.sql import DataFrame, SparkSession

from hinterland.learning import population, sections, sites
from hinterland.queries import inputs


def learn_missing_population(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the population of each held-out or unlabelled settlement."""
    return population.learn_missing_population(
        inputs.read_gazetteer(spark, folder)
    ).predictions


def learn_city_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each populated place is to be a city section."""
    return sections.learn_city_sections(inputs.read_gazetteer(spark, folder)).scores


def learn_hub_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 20 hub sites close to the population they would serve, not limited to existing places."""
    return sites.learn_hub_sites(inputs.places(spark, folder))
