"""Queries that grow catchments to convergence and report on the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland.operators import growth, outlines, reports, scenarios, timeline
from hinterland.operators.changes import union_change_feeds
from hinterland.operators.cleaning import (
    MEASURE_COLUMNS,
    select_distinct_records,
    filter_inhabited,
)
from hinterland.plans import catchments
from hinterland.plans.resumable import grow_with_checkpoints
from hinterland.queries import inputs
from hinterland.runtime import materialize, new_scratch_path
from hinterland.sources.tables import read_table

_CAPTURE_COLUMNS = ("iteration_captured", "distance_km", "impact")


def _run_growth(
    spark: SparkSession, folder: str, *extra_columns: str
) -> growth.Catchments:
    return growth.grow_catchments(
        inputs.read_weighted_places(spark, folder, *extra_columns)
    )


def _run_scenarios(spark: SparkSession, folder: str) -> list[scenarios.ScenarioBatch]:
    parameters = read_table(spark, folder, "scenarios")
    return scenarios.grow_scenarios(inputs.places(spark, folder), parameters)


def grow_catchments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final hub assignment for every point."""
    points = reports.get_final_points(_run_growth(spark, folder, "name"))
    return points.select(
        "geonameid", "name", "population", "metro_id", "metro_name", *_CAPTURE_COLUMNS
    )


def grow_catchments_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Grow catchments for all countries in one run, assigning points only to same-country hubs."""
    inhabited = filter_inhabited(inputs.read_gazetteer(spark, folder)).filter(
        F.isnotnull("country_code")
    )
    places = materialize(
        select_distinct_records(inhabited, "country_code", *MEASURE_COLUMNS)
    ).frame
    points = reports.get_points_with_hub_ids(
        growth.grow_catchments(places, by=["country_code"])
    )
    return points.select("geonameid", "country_code", "metro_id", *_CAPTURE_COLUMNS)


def grow_catchments_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a run after its first round, resume from the checkpoint, and return the assignments."""
    places = inputs.read_weighted_places(spark, folder)
    checkpoint_path = new_scratch_path(spark, "growth")
    grow_with_checkpoints(places, checkpoint_path, stop_after=1)
    return grow_with_checkpoints(places, checkpoint_path).assignments.select(
        "geonameid", "metro_id", *_CAPTURE_COLUMNS
    )


def catchments_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end assignment job on a places CSV and return the persisted hubs."""
    sources = inputs.restore_place_files(
        spark, folder, inputs.PLACES_FILE, inputs.FALLBACK_FILE
    )
    target = new_scratch_path(spark, "catchments")
    result = catchments.grow_catchments_from_csv(
        spark, sources, target, missing_ok=True
    )
    return result.hubs.select(*reports.SUMMARY_COLUMNS)


def gazetteer_to_catchments(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the gazetteer, grow catchments from the persisted places, and label each place's role."""
    gazetteer = inputs.read_gazetteer(spark, folder)
    cities = inputs.cities(spark, folder)
    target = new_scratch_path(spark, "catchments")
    result = catchments.grow_catchments_from_gazetteer(gazetteer, cities, target)
    labelled_df = reports.label_places(result.hubs, result.points)
    return labelled_df.select("geonameid", "role", "metro_id", "iteration_captured")


def catchment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hub's final population, added places and population, growth and radius."""
    return reports.summarize_catchments(_run_growth(spark, folder, "name"))


def catchments_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the cleaned gazetteer's catchments before the first daily feed and after the last."""
    gazetteer = inputs.read_gazetteer(spark, folder)
    cities = inputs.cities(spark, folder)
    events = union_change_feeds(*inputs.read_change_feeds(spark, folder))
    date_bounds = events.agg(
        F.date_sub(F.min("file_date"), 1), F.max("file_date")
    ).first()
    as_of_dates = [day for day in date_bounds if day is not None]
    return reports.summarize_catchments(
        timeline.grow_catchments_as_of(gazetteer, events, cities, as_of_dates)
    )


def catchment_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hub's starting population, radius and gains per growth round."""
    return reports.summarize_catchment_rounds(_run_growth(spark, folder))


def hub_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top hub for each of population, added population, growth rate and added places."""
    return reports.get_top_hubs(_run_growth(spark, folder, "name").hubs)


def place_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Label every place as hub, assigned or unassigned for map display."""
    return reports.build_place_roles(_run_growth(spark, folder, "name"))


def assignment_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return each assigned point with its hub's coordinates."""
    return reports.build_assignment_links(_run_growth(spark, folder, "name"))


def catchment_regret(spark: SparkSession, folder: str) -> DataFrame:
    """Return the points that would be assigned to a different hub if rescored with the final radii."""
    return reports.compute_catchment_regret(_run_growth(spark, folder))


def catchment_coverage_by_admin(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catchment coverage and dominant hub for each district."""
    return reports.compute_coverage_by_area(_run_growth(spark, folder, "admin2_code"))


def catchment_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum and population-weighted distances to the hub for each catchment."""
    return reports.compute_catchment_extent(_run_growth(spark, folder))


def catchment_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """Return one non-overlapping map polygon per catchment, containing its places."""
    return outlines.catchment_outlines(_run_growth(spark, folder, "name"))


def catchment_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final hubs for each valid scenario."""
    return scenarios.get_scenario_hubs(_run_scenarios(spark, folder))


def catchment_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the convergence status and coverage of each valid scenario."""
    return scenarios.compute_scenario_status(_run_scenarios(spark, folder))


def scenario_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Count the places and population reassigned in each scenario relative to the first."""
    return scenarios.count_scenario_switches(_run_scenarios(spark, folder))
