"""Tests that each catchment polygon contains its own places and none from other catchments."""

import math
import random
import re

import pytest

from hinterland import grow_catchments
from hinterland.operators.outlines import catchment_outlines
from tests.support import index_by_id, great_circle_km, make_places_df, winding_number

# Tiles include their south and west edges, so lookups are offset slightly to the north-east.
EPSILON = 1e-12


def parse_wkt_rings(wkt):
    rings = re.findall(r"\(([^()]+)\)", wkt)
    return [
        [tuple(map(float, vertex.split())) for vertex in ring.split(",")]
        for ring in rings
    ]


def compute_destination_point(latitude, longitude, km, bearing):
    phi = math.radians(latitude)
    angular_distance = km / 6371
    sin_dest_lat = math.sin(phi) * math.cos(angular_distance) + math.cos(
        phi
    ) * math.sin(angular_distance) * math.cos(bearing)
    east_component = math.sin(bearing) * math.sin(angular_distance) * math.cos(phi)
    delta_lon = math.atan2(
        east_component, math.cos(angular_distance) - math.sin(phi) * sin_dest_lat
    )
    return math.degrees(math.asin(sin_dest_lat)), longitude + math.degrees(delta_lon)


def test_interlocking_catchments_have_disjoint_outlines_containing_their_places(spark):
    rng = random.Random(1)

    def random_position():
        near_pole = rng.uniform(89.5, 90), rng.uniform(-180, 180)
        near_antimeridian = rng.uniform(-0.4, 0.4), rng.uniform(179.6, 180.4)
        return near_pole if rng.random() < 0.3 else near_antimeridian

    rows = [
        (i, 250_000 if i < 10 else rng.randrange(30_000), *random_position())
        for i in range(250)
    ]
    result = grow_catchments(
        make_places_df(spark, *rows, (900, 10**6, None), (901, None), (902, 5, 40.0))
    )
    outlines = index_by_id(catchment_outlines(result), "metro_id")
    rings_by_hub = {hub: parse_wkt_rings(row.outline) for hub, row in outlines.items()}
    hub_by_place = {hub: hub for hub in range(10)}
    hub_by_place.update(result.assignments.select("geonameid", "metro_id").collect())

    def find_containing_hubs(latitude, longitude):
        x = (longitude + 180) % 360 - 180 + EPSILON
        y = latitude + EPSILON
        return [
            hub for hub, rings in rings_by_hub.items() if winding_number(rings, x, y)
        ]

    assert set(outlines) == set(range(10)) and result.productive_rounds > 1
    assert sum(row.places for row in outlines.values()) == len(hub_by_place)
    for geonameid, assigned_hub in hub_by_place.items():
        assert find_containing_hubs(*rows[geonameid][2:]) == [assigned_hub]
    assert all(len(find_containing_hubs(*random_position())) <= 1 for _ in range(300))
    assert find_containing_hubs(40.0, 0.0) == []

    for geonameid, assigned_hub in hub_by_place.items():
        nearby_point = compute_destination_point(
            *rows[geonameid][2:], km=2.999, bearing=rng.uniform(0, math.tau)
        )
        other_catchment_points = (
            rows[other_id][2:]
            for other_id in hub_by_place
            if hub_by_place[other_id] != assigned_hub
        )
        if all(
            great_circle_km(*nearby_point, *other_point) > 10
            for other_point in other_catchment_points
        ):
            assert find_containing_hubs(*nearby_point) == [assigned_hub]


def test_outline_is_empty_only_for_hub_with_duplicate_coordinates(spark):
    near_duplicates = [
        (3, 7.1, 3.1),
        (4, 7.1 + 1e-10, 3.1),
        (5, 7.1, 3.1 + 1e-10),
        (6, 7.1 + 4e-6, 3.1),
    ]
    hubs = [(1, 50.0, 10.0), (2, 50.0, 10.0), *near_duplicates]
    result = grow_catchments(
        make_places_df(spark, *((hub, 10**6, *position) for hub, *position in hubs))
    )
    outlines = index_by_id(catchment_outlines(result), "metro_id")
    assert outlines[1].area_km2 == pytest.approx(math.pi * 49.99414**2, rel=0.05)
    assert outlines[1].outline.startswith("MULTIPOLYGON (((")
    assert (outlines[2].outline, outlines[2].area_km2) == ("MULTIPOLYGON EMPTY", 0)
    assert {
        hub: row.places_outside for hub, row in outlines.items() if row.places_outside
    } == {2: 1}
    for hub, latitude, longitude in near_duplicates:
        hub_rings = (
            (hub_id, parse_wkt_rings(row.outline)) for hub_id, row in outlines.items()
        )
        assert [
            hub_id
            for hub_id, rings in hub_rings
            if winding_number(rings, longitude, latitude)
        ] == [hub]
