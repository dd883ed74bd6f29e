"""Queries for duplicate detection, clustering, place hierarchies and new hub selection."""

from pyspark.sql import DataFrame, SparkSession

from hinterland.operators import clusters, divisions, duplicates, name_matching, siting
from hinterland.queries import inputs


def near_duplicate_places(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of nearby populated places with identical or nearly identical names."""
    return duplicates.find_near_duplicate_places(inputs.read_gazetteer(spark, folder))


def duplicate_place_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group duplicate places and select the surviving record of each group."""
    return duplicates.group_duplicate_places(inputs.read_gazetteer(spark, folder))


def match_places_across_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Group nearby records whose names differ only in script, spelling, prefix or word order."""
    normalization_rules = inputs.read_generic_words(
        spark, folder
    ), inputs.read_letter_map(spark, folder)
    return name_matching.match_across_scripts(
        inputs.read_gazetteer(spark, folder), *normalization_rules
    )


def link_admin_divisions(spark: SparkSession, folder: str) -> DataFrame:
    """Link each record to its parent administrative division, including the division's name."""
    return divisions.link_admin_divisions(inputs.read_gazetteer(spark, folder))


def hub_conurbations(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each hub to its urban region."""
    return clusters.find_hub_conurbations(inputs.places(spark, folder))


def place_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Build a hierarchy of inhabited places in which each parent is a more populous place."""
    return clusters.build_place_hierarchy(inputs.places(spark, folder))


def uncovered_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find dense clusters of points that lie outside every hub's catchment."""
    return clusters.find_uncovered_clusters(inputs.places(spark, folder))


def greedy_new_hubs(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily select up to ten towns as new hubs, ranked by newly covered population."""
    return siting.select_new_hubs_greedily(inputs.places(spark, folder))
