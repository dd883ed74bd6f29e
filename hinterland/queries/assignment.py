"""Queries for single-pass assignment, in which hub radii stay fixed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland.functions import geo
from hinterland.functions.columns import alias_columns
from hinterland.model import DEFAULT_MODEL
from hinterland.operators import assignment, competition, enrichment, maps, reports
from hinterland.operators.changes import get_latest_values, update_by_key
from hinterland.operators.hub_search import HubSearch
from hinterland.queries import inputs
from hinterland.schemas import PLACE_COLUMNS
from hinterland.sources.tables import read_table


def seed_hubs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hubs before assignment, with their initial radius."""
    return assignment.seed_hubs(inputs.places(spark, folder))


def seed_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the points before assignment."""
    return assignment.seed_points(inputs.places(spark, folder))


def _load_point_positions(spark: SparkSession, folder: str) -> DataFrame:
    return assignment.select_point_positions(inputs.places(spark, folder))


def haversine_km(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance between the original and corrected position of each updated place."""
    position_cols = ("latitude", "longitude")
    places = inputs.places(spark, folder).select(
        "geonameid",
        *position_cols,
        *alias_columns(old_lat="latitude", old_lon="longitude")
    )
    latest_values = get_latest_values(
        read_table(spark, folder, "place_updates"), position_cols
    )
    distance = geo.haversine_km("old_lat", "old_lon", *position_cols).alias(
        "distance_km"
    )
    return update_by_key(places, latest_values, touched_only=True).select(
        "geonameid", distance
    )


def reach_km(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the radius each place would have as a hub."""
    radius = DEFAULT_MODEL.reach().alias("radius_km")
    return inputs.places(spark, folder).select("geonameid", "population", radius)


def radius_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return every point-hub pair within the hub's radius, with distance and score."""
    pairs = assignment.radius_join(
        _load_point_positions(spark, folder), seed_hubs(spark, folder)
    )
    return pairs.select("geonameid", "metro_id", "distance_km", "radius_km", "impact")


def decay_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maximum and total score of each point within reach of a hub."""
    score_aggs = alias_columns(
        best_impact=F.max("impact"), total_impact=F.sum("impact")
    )
    return radius_join(spark, folder).groupBy("geonameid").agg(*score_aggs)


def distance_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance and score from every point to each of the ten largest hubs."""
    return competition.compute_distance_matrix(inputs.places(spark, folder))


def best_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest-scoring hub for each point within reach of one."""
    best_matches = assignment.best_hubs(
        _load_point_positions(spark, folder), seed_hubs(spark, folder)
    )
    return best_matches.select("geonameid", "metro_id", "distance_km", "impact")


def attach_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full row of each assigned point, with its assignment columns."""
    return assignment.assign_once(seed_points(spark, folder), seed_hubs(spark, folder))


def assign_once(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each point to the highest-scoring hub within reach."""
    columns = ("geonameid", "name", "population", *assignment.ASSIGNMENT_COLUMNS)
    return attach_hub(spark, folder).select(*columns)


def split_by_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the points that remain unassigned after one pass."""
    points = HubSearch(seed_hubs(spark, folder)).best(seed_points(spark, folder))
    return assignment.split_by_assignment(points)[1].select(*PLACE_COLUMNS)


def apply_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hub table after one pass."""
    hubs = assignment.compute_single_pass_hubs(inputs.places(spark, folder))
    return hubs.drop("next_radius_km")


def hub_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hub's gains from one pass and its resulting radius."""
    hubs = assignment.compute_single_pass_hubs(
        inputs.read_weighted_places(spark, folder, "name")
    )
    return hubs.select(*reports.SUMMARY_COLUMNS, "next_radius_km")


def growth_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hub's gain from one pass as a percentage of its own population."""
    return hub_gains(spark, folder).select(
        "geonameid", "population", "added_pop", "growth_pct"
    )


def format_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Format each hub's metrics after one pass as display strings."""
    return reports.format_metrics(hub_gains(spark, folder))


def distinct_hub_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct hub names."""
    return maps.select_distinct_names(seed_hubs(spark, folder))


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catchment name and palette index of every hub and point."""
    return maps.build_category_index(inputs.places(spark, folder))


def nearest_hubs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the three nearest hubs for each point outside every hub's radius."""
    return competition.find_nearest_hubs(inputs.places(spark, folder))


def contested_points(spark: SparkSession, folder: str) -> DataFrame:
    """Find the points within reach of multiple hubs, with their top two hubs."""
    return competition.find_contested_points(inputs.places(spark, folder))


def shared_population(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each hub's share of the population within its radius, weighted by score."""
    return competition.apportion_population(inputs.places(spark, folder))


def hub_closure_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how each hub's points would be reassigned if it closed."""
    return competition.compute_hub_closure_impact(inputs.places(spark, folder))


def hub_reach_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find hub pairs with overlapping radii, with the town count and population they share."""
    return competition.find_hub_reach_overlaps(inputs.places(spark, folder))


def features_per_catchment(spark: SparkSession, folder: str) -> DataFrame:
    """Count the landmarks in each hub's catchment by feature class."""
    return enrichment.count_features_per_catchment(inputs.read_gazetteer(spark, folder))


def nearest_inhabited_place(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest inhabited place for each landmark."""
    return enrichment.find_nearest_inhabited_place(inputs.read_gazetteer(spark, folder))
