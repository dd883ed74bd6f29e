"""Tests comparing spatial joins and searches with brute force on random, spatially skewed data."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hinterland.model import CatchmentModel
from hinterland.operators import grid, nearest
from hinterland.operators.hub_search import HubSearch
from hinterland.operators.linkage import cluster_overlapping_discs
from hinterland.operators.nearest import find_best_sites, find_nearest_sites
from hinterland.operators.siting import (
    approx_population_in_reach,
    sum_demand_within_radius,
)
from hinterland.operators.spatial import as_sites, find_pairs_within_radius
from hinterland.runtime import CELL_CAPACITY, ROWS_PER_TASK, materialize
from tests.support import (
    index_by_id,
    great_circle_km,
    find_connected_components,
    make_places_df,
    settings,
)

INVALID_COORDINATE_ROWS = [
    (-1, 5, None, 0.0),
    (-2, 5, 0.0, math.nan),
    (-3, 5, math.inf, 0.0),
]


def generate_places(seed, count):
    """Generate polar, antimeridian, co-located, clustered and globally scattered places."""
    rng = random.Random(seed)
    position_samplers = [
        lambda: (rng.choice([-90, 90]) + rng.uniform(-1, 1), rng.uniform(-180, 360)),
        lambda: (rng.uniform(-1, 1), rng.choice([-180, 180]) + rng.uniform(-1, 1)),
        lambda: (30.0, 30.0),
        lambda: (30 + rng.gauss(0, 0.01), 30 + rng.gauss(0, 0.01)),
        lambda: (30 + rng.gauss(0, 0.3), 30 + rng.gauss(0, 0.3)),
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
    ]
    ids = rng.sample(range(10 * count), count)
    return [
        (i, int(10 ** rng.uniform(0, 7)), *rng.choice(position_samplers)()) for i in ids
    ]


def place_distance_km(place_a, place_b):
    return great_circle_km(*place_a[2:], *place_b[2:])


def sort_sites_by_distance(point, sites):
    return sorted((place_distance_km(point, site), site[0]) for site in sites)


def collect_ranked_sites(ranked_df):
    return sorted(ranked_df.select("geonameid", "site_rank", "site_id").collect())


@pytest.fixture(params=[1000, 1], ids=["sparse", "crowded"])
def any_crowding(request, spark):
    with settings(spark, {CELL_CAPACITY.key: request.param}):
        yield


@pytest.mark.parametrize("max_km", [0.5, 20, 200, 15_000])
def test_radius_join_finds_every_pair_once(spark, max_km):
    points = generate_places(1, 200)
    sites = generate_places(2, 60)
    radius_col = max_km / (1 + F.col("geonameid") % 3)
    pairs_df = find_pairs_within_radius(
        make_places_df(spark, *points, *INVALID_COORDINATE_ROWS),
        as_sites(make_places_df(spark, *sites), radius_col),
        max_km,
    )
    expected = [
        (p[0], s[0])
        for p in points
        for s in sites
        if place_distance_km(p, s) <= max_km / (1 + s[0] % 3)
    ]
    assert sorted(
        (pair.geonameid, pair.site_id) for pair in pairs_df.collect()
    ) == sorted(expected)


@pytest.mark.parametrize("k", [1, 3])
def test_best_sites_are_k_nearest_within_radius(spark, any_crowding, k):
    points = generate_places(3, 200)
    sites = generate_places(4, 300)
    ranked_df = find_best_sites(
        make_places_df(spark, *points),
        as_sites(make_places_df(spark, *sites, *INVALID_COORDINATE_ROWS), 25),
        25,
        k=k,
    )
    expected = [
        (point[0], rank, site_id)
        for point in points
        for rank, (distance, site_id) in enumerate(
            sort_sites_by_distance(point, sites)[:k], 1
        )
        if distance <= 25
    ]
    assert collect_ranked_sites(ranked_df) == sorted(expected)


@pytest.mark.parametrize("k, point_count", [(1, 400), (3, 400), (3, 120)])
def test_candidates_are_pruned_before_ranking_for_large_inputs(
    spark, monkeypatch, any_crowding, k, point_count
):
    points = generate_places(13, point_count)
    sites = [s for s in generate_places(14, 400) if s[2:] != (30, 30)]
    captured_candidates = []
    original_candidates = nearest._candidates

    def candidates_spy(*args):
        captured_candidates.append(materialize(original_candidates(*args)))
        return captured_candidates[-1].frame

    monkeypatch.setattr(nearest, "_candidates", candidates_spy)
    with settings(spark, {ROWS_PER_TASK.key: 100}):
        sites_df = as_sites(make_places_df(spark, *sites), 25)
        actual = collect_ranked_sites(
            find_best_sites(
                make_places_df(spark, *points, *INVALID_COORDINATE_ROWS),
                sites_df,
                25,
                k=k,
            )
        )
    assert actual == sorted(
        (point[0], rank, site_id)
        for point in points
        for rank, (distance, site_id) in enumerate(
            sort_sites_by_distance(point, sites)[:k], 1
        )
        if distance <= 25
    )
    assert captured_candidates[0].rows <= 3 * k * point_count


def test_keep_unmatched_returns_one_row_per_unmatched_point(spark, any_crowding):
    points = generate_places(3, 200)
    sites = generate_places(4, 300)
    rows = find_best_sites(
        make_places_df(spark, *points, *INVALID_COORDINATE_ROWS),
        as_sites(make_places_df(spark, *sites), 5),
        5,
        k=2,
        keep_unmatched=True,
    ).collect()
    out_of_range_ids = [
        point[0] for point in points if sort_sites_by_distance(point, sites)[0][0] > 5
    ]
    unmatched_rows = [row for row in rows if row.site_id is None]
    assert sorted(row.geonameid for row in unmatched_rows) == sorted(
        [-1, -2, -3, *out_of_range_ids]
    )
    assert {(row.site_rank, row.sites_found) for row in unmatched_rows} == {(1, 0)}


def test_hubs_are_ranked_by_distance_to_radius_ratio(spark, any_crowding):
    points = generate_places(11, 200)
    hubs = generate_places(12, 150)
    hubs_df = make_places_df(spark, *hubs).withColumn(
        "radius_km", F.expr("10D + population % 80")
    )
    ranked = index_by_id(
        HubSearch(hubs_df).ranked(
            make_places_df(spark, *points, *INVALID_COORDINATE_ROWS), k=3
        )
    )

    def find_top_three_hubs(point):
        ratios = sorted(
            (place_distance_km(point, hub) / (10 + hub[1] % 80), hub[0]) for hub in hubs
        )
        return [hub_id for ratio, hub_id in ratios[:3] if ratio <= 1]

    assert {
        i: [match.metro_id for match in row.matches] for i, row in ranked.items()
    } == {
        **{point[0]: find_top_three_hubs(point) for point in points},
        **{point[0]: [] for point in INVALID_COORDINATE_ROWS},
    }


@pytest.mark.parametrize("site_count", [0, 2, 40])
def test_unbounded_search_finds_nearest_sites_at_any_distance(spark, site_count):
    points = generate_places(5, 100)
    sites = generate_places(6, site_count)
    ranked_df = find_nearest_sites(
        make_places_df(spark, *points, *INVALID_COORDINATE_ROWS),
        as_sites(make_places_df(spark, *sites), 1),
        3,
        400,
    )
    expected = [
        (point[0], rank, site_id)
        for point in points
        for rank, (_, site_id) in enumerate(sort_sites_by_distance(point, sites)[:3], 1)
    ]
    assert collect_ranked_sites(ranked_df) == sorted(expected)


def test_demand_totals_within_radius_are_exact(spark, any_crowding):
    points = generate_places(7, 400)
    sites = generate_places(8, 60)
    demand = materialize(
        grid.with_valid_position(
            make_places_df(spark, *points).withColumn("towns", F.lit(1))
        )
    )
    totals = index_by_id(
        sum_demand_within_radius(
            as_sites(make_places_df(spark, *sites), 30), demand, 30
        ),
        "site_id",
    )
    populations_by_site = {
        site[0]: [p[1] for p in points if place_distance_km(p, site) <= 30]
        for site in sites
    }
    assert {
        site_id: (row.towns, row.population) for site_id, row in totals.items()
    } == {
        site_id: (len(populations), sum(populations))
        for site_id, populations in populations_by_site.items()
        if populations
    }


@pytest.mark.parametrize(
    "model", [CatchmentModel(), CatchmentModel(min_km=0.5, max_km=4000)]
)
def test_approx_population_in_reach_is_within_tolerance(spark, model):
    places = generate_places(9, 500)
    places_df = make_places_df(
        spark, *places, *INVALID_COORDINATE_ROWS, (-4, 0), (-5, None)
    )
    estimates = index_by_id(approx_population_in_reach(places_df, model))
    assert set(estimates) == {place[0] for place in places}
    for place in places:
        _, radius_km, estimate = estimates[place[0]]
        ratios = [
            (place_distance_km(place, other) / radius_km, other[1]) for other in places
        ]
        lower_bound, upper_bound = (
            sum(population for ratio, population in ratios if ratio <= r)
            for r in (0.9, 1.1)
        )
        assert lower_bound <= estimate <= upper_bound


def test_disc_clusters_are_connected_components_of_overlaps(spark, any_crowding):
    discs = generate_places(10, 400)
    discs_df = make_places_df(spark, *discs, *INVALID_COORDINATE_ROWS).withColumn(
        "disc_km", F.expr("3 + population % 4")
    )
    overlaps = [
        (a[0], b[0])
        for a, b in combinations(discs, 2)
        if place_distance_km(a, b) <= 6 + a[1] % 4 + b[1] % 4
    ]
    clustered_rows = (
        cluster_overlapping_discs(discs_df).filter("component IS NOT NULL").collect()
    )
    assert find_connected_components(
        (row.geonameid, row.component) for row in clustered_rows
    ) == find_connected_components(overlaps)
