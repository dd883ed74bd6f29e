"""Tests for hub assignment and catchment growth, using cases that can be verified by hand."""

import logging
import math

import pytest
from pyspark.sql import functions as F

from hinterland import (
    CatchmentModel,
    assign_once,
    grow_catchments,
    seed_hubs,
    seed_points,
)
from hinterland.operators import reports, scenarios
from hinterland.operators.assignment import split_by_assignment
from hinterland.operators.competition import find_nearest_hubs
from hinterland.queries import growth_sql
from hinterland.runtime import CELL_CAPACITY
from hinterland.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    index_by_id,
    make_places_df,
    run_sql,
    settings,
)

KM_PER_DEGREE = 6371 * math.pi / 180

# Two cities, a suburb of the first, and a village far from both.
FOUR_PLACES = [
    (1, 1_700_000, 52.2297, 21.0122),
    (2, 60_000, 52.16, 20.8),
    (3, 700_000, 51.7592, 19.456),
    (4, 100, 0.0, 0.0),
]


def reach(population):
    return 10 + 80 * (1 - math.exp(-population / 1_443_000))


def run_single_pass(spark, *rows):
    places_df = make_places_df(spark, *rows)
    return index_by_id(assign_once(seed_points(places_df), seed_hubs(places_df)))


def test_population_threshold_splits_hubs_from_points(spark):
    places_df = make_places_df(spark, (1, 200_000), (2, 199_999), (3, None), (4, 0))
    assigned_df, unassigned_df = split_by_assignment(seed_points(places_df))
    assert set(index_by_id(seed_hubs(places_df))) == {1}
    assert assigned_df.isEmpty() and set(index_by_id(unassigned_df)) == {2, 4}


def test_assigns_suburb_to_city_and_leaves_remote_village_unassigned(spark):
    (assignment,) = run_single_pass(spark, *FOUR_PLACES).values()
    assert (assignment.geonameid, assignment.metro_id, assignment.metro_name) == (
        2,
        1,
        "Place 1",
    )
    assert (assignment.distance_km, assignment.impact) == pytest.approx(
        (16.409183, 0.703686), abs=1e-6
    )


def test_prefers_small_nearby_hub_to_large_distant_hub_regardless_of_input_radii(spark):
    hubs_df = spark.createDataFrame(
        [
            (1, "Large", 1_000_000, 52.0, 21.5, 5000.0),
            (2, "Small", 250_000, 52.0, 21.05, 1.0),
        ],
        ["geonameid", "name", "current_pop", "latitude", "longitude", "radius_km"],
    )
    points_df = spark.createDataFrame(
        [(99, None, 52.0, 21.0), (98, 1, 52.0, 21.0)],
        "geonameid long, metro_id long, latitude double, longitude double",
    )
    (assignment,) = assign_once(points_df, hubs_df, round_no=3).collect()
    assert (
        assignment.geonameid,
        assignment.metro_id,
        assignment.iteration_captured,
    ) == (99, 2, 3)
    assert assignment.impact == pytest.approx(0.809883, abs=1e-6)


def test_prefers_farther_hub_when_its_radius_is_large_enough(spark):
    assignments = run_single_pass(
        spark, (2, 1_700_000, 0.0, 0.3), (1, 200_000, 0.0, -0.15), (3, 10)
    )
    assert (assignments[3].metro_id, assignments[3].impact) == (
        2,
        pytest.approx(0.489479, abs=1e-6),
    )


def test_breaks_ties_by_lowest_hub_id(spark):
    assignments = run_single_pass(
        spark, (2, 200_000, 0.0, 0.1), (1, 200_000, 0.0, -0.1), (3, 10)
    )
    assert assignments[3].metro_id == 1


def test_nearest_hubs_returns_all_hubs_with_coordinates_when_fewer_than_requested(
    spark,
):
    places_df = make_places_df(
        spark, (1, 200_000), (2, 200_000, 1.0), (3, 200_000, None), (4, 10, 9.0)
    )
    nearest_hubs = find_nearest_hubs(places_df).orderBy("rank_no").collect()
    assert [(row.geonameid, row.metro_id) for row in nearest_hubs] == [(4, 2), (4, 1)]


def test_assigned_population_increases_hub_radius(spark):
    places_df = make_places_df(
        spark,
        (1, 200_000),
        (2, 150_000, 0.0, 0.15),
        (3, 1000, 0.0, 0.22),
        (4, 500, 0.0, 1.0),
    )
    run = grow_catchments(places_df)
    points = index_by_id(reports.get_final_points(run))
    hub = reports.summarize_catchments(run).first()
    assert [points[i].iteration_captured for i in (2, 3, 4)] == [1, 2, None]
    assert [points[i].impact for i in (2, 3)] == pytest.approx(
        [0.317510, 0.284299], abs=1e-6
    )
    assert (hub.added_towns, hub.current_pop, hub.growth_pct) == (2, 351_000, 75.5)
    assert hub.radius_km == pytest.approx(reach(351_000))
    assert tuple(reports.compute_catchment_status(run).first()) == (
        1,
        3,
        2,
        151_000,
        2,
        True,
    )
    assert run.round_no == 3, "growth stops after the first round that assigns nothing"


def test_radius_lags_population_when_max_rounds_is_reached(spark):
    chain = [
        (k, 100_000, 0.0, (reach(100_000 * (k + 1)) - 0.1) / KM_PER_DEGREE)
        for k in range(1, 21)
    ]
    run = grow_catchments(make_places_df(spark, (0, 200_000), *chain))
    points = index_by_id(reports.get_final_points(run))
    hub = run.hubs.first()
    assert [points[k].iteration_captured for k in range(1, 21)] == [*range(1, 20), None]
    assert (hub.current_pop, hub.radius_km) == (2_100_000, pytest.approx(69.994140))
    assert not reports.compute_catchment_status(run).first().converged


def test_point_stays_assigned_when_hub_radius_shrinks(spark):
    places_df = make_places_df(
        spark, (1, 200_000), (2, 150_000, 0.0, 0.1), (3, -300_000, 0.0, 0.22)
    )
    run = grow_catchments(places_df)
    point = index_by_id(run.assignments)[3]
    assert (
        point.iteration_captured == 2 and point.distance_km > run.hubs.first().radius_km
    )


def test_growth_prunes_unreachable_candidate_pairs(spark):
    within_max_km = [(i, 1000, 0.0, 0.4 + i / 1000) for i in range(10, 300)]
    run = grow_catchments(
        make_places_df(spark, (1, 200_000), (2, 150_000, 0.0, 0.15), *within_max_km)
    )
    assert [
        [pair.geonameid for pair in pairs_df.collect()] for pairs_df in run.rounds
    ] == [[2], []]


def test_dense_hub_search_matches_default_assignments(spark, awkward_folder):
    places_df = read_table(spark, awkward_folder, "places")
    with settings(spark, {CELL_CAPACITY.key: 2}):
        low_capacity_run = grow_catchments(places_df)
    assert_same_rows(
        low_capacity_run.assignments, grow_catchments(places_df).assignments
    )


def test_all_points_stay_unassigned_without_hubs(spark):
    run = grow_catchments(
        make_places_df(spark, *FOUR_PLACES), CatchmentModel(threshold=10**9)
    )
    assert [point.metro_id for point in reports.get_final_points(run).collect()] == [
        None
    ] * 4
    assert tuple(reports.compute_catchment_status(run).first()) == (0, 4, 0, 0, 0, True)
    assert (
        reports.get_top_hubs(run.hubs).isEmpty()
        and reports.summarize_catchment_rounds(run).isEmpty()
    )


def test_growth_conserves_population_and_is_independent_of_partitioning(
    spark, awkward_folder
):
    places_df = read_table(spark, awkward_folder, "places")
    run = grow_catchments(places_df)
    assert_same_rows(
        grow_catchments(places_df.repartition(7, "name")).assignments, run.assignments
    )
    assigned_totals = run.assignments.agg(
        F.count_distinct("geonameid"), F.sum("population")
    ).first()
    assert tuple(
        run.hubs.agg(F.sum("added_towns"), F.sum("added_pop")).first()
    ) == tuple(assigned_totals)


def test_batched_scenarios_match_reference_sql_and_invalid_scenarios_are_logged(
    spark, awkward_folder, caplog
):
    input_dfs = (
        read_table(spark, awkward_folder, name) for name in ("places", "scenarios")
    )
    with caplog.at_level(logging.WARNING, "hinterland"):
        batches = scenarios.grow_scenarios(*input_dfs, page_size=3)
    assert [batch.scenario_ids for batch in batches] == [[3, 4, 5], [6]]
    assert [log_record.args[0] for log_record in caplog.records] == [1, 7, 8]
    expected = run_sql(growth_sql.SCENARIO_SWITCHES, awkward_folder)
    assert_same_rows(scenarios.count_scenario_switches(batches), expected)
