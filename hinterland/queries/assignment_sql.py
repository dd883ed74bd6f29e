"""DuckDB reference SQL for the expected results of the single-pass assignment queries."""

from hinterland.queries.shared_sql import (
    IS_INHABITED,
    IS_LANDMARK,
    PLACE_FIELDS,
    RECORDS_CTE,
    build_corrections_sql,
    distance,
    build_matching_ctes,
    build_single_pass_ctes,
    reach,
    score,
)

_ONE_PASS_CTE = f"WITH {build_single_pass_ctes()}"
_ASSIGNMENT_FIELDS = (
    "metro_id, metro_name, distance_km, impact, 1 AS iteration_captured"
)

SEED_HUBS = f"""
SELECT *, 0::BIGINT AS added_towns, 0::BIGINT AS added_pop, population AS current_pop,
    0e0 AS growth_pct, {reach("population")} AS radius_km
FROM places WHERE population >= 200000"""

SEED_POINTS = """
SELECT *, NULL::BIGINT AS metro_id, NULL::VARCHAR AS metro_name, NULL::DOUBLE AS distance_km,
    NULL::DOUBLE AS impact, NULL::INTEGER AS iteration_captured
FROM places WHERE population < 200000"""

CORRECTION_DISTANCES = f"""
SELECT geonameid, {distance("was", "now")} AS distance_km
FROM places AS was JOIN ({build_corrections_sql("places")}) AS now USING (geonameid)
WHERE geonameid IN (SELECT geonameid FROM place_updates)"""

PLACE_REACHES = (
    f"SELECT geonameid, population, {reach('population')} AS radius_km FROM places"
)

PAIRS_IN_REACH = f"""
{_ONE_PASS_CTE} SELECT geonameid, metro_id, distance_km, radius_km, impact FROM pairs"""

POINT_SCORES = f"""
{_ONE_PASS_CTE}
SELECT geonameid, max(impact) AS best_impact, sum(impact) AS total_impact FROM pairs GROUP BY ALL"""

DISTANCE_MATRIX = f"""
{_ONE_PASS_CTE}
SELECT p.geonameid, h.geonameid AS metro_id, {distance("p", "h")} AS distance_km,
    CASE WHEN distance_km <= radius_km THEN {score()} ELSE 0 END AS impact
FROM points AS p, (
    SELECT *, {reach("population")} AS radius_km FROM hubs
    ORDER BY population DESC, geonameid LIMIT 10) AS h"""

BEST_HUBS = (
    f"{_ONE_PASS_CTE} SELECT geonameid, metro_id, distance_km, impact FROM winners"
)

ASSIGNED_POINTS = (
    f"{_ONE_PASS_CTE} SELECT {PLACE_FIELDS}, {_ASSIGNMENT_FIELDS} FROM winners"
)

ASSIGNMENTS = f"{_ONE_PASS_CTE} SELECT geonameid, name, population, {_ASSIGNMENT_FIELDS} FROM winners"

UNASSIGNED_POINTS = (
    f"{_ONE_PASS_CTE} SELECT * FROM points ANTI JOIN winners USING (geonameid)"
)

HUBS_WITH_GAINS = f"""
{_ONE_PASS_CTE}
SELECT *, population + added_pop AS current_pop, 100e0 * added_pop / population AS growth_pct,
    {reach("population")} AS radius_km
FROM (
    SELECT h.*, count(w.geonameid) AS added_towns,
        coalesce(sum(w.population), 0)::BIGINT AS added_pop
    FROM hubs AS h LEFT JOIN winners AS w ON w.metro_id = h.geonameid GROUP BY ALL)"""

HUB_GAINS = f"""
SELECT geonameid, name, population, added_towns, added_pop, current_pop, growth_pct, radius_km,
    {reach("current_pop")} AS next_radius_km
FROM ({HUBS_WITH_GAINS})"""

HUB_GROWTH = (
    f"SELECT geonameid, population, added_pop, growth_pct FROM ({HUBS_WITH_GAINS})"
)

FORMATTED_METRICS = f"""
SELECT geonameid, name, format('{{:,}}', current_pop) AS current_pop,
    format('+{{:,}}', added_pop) AS added_pop,
    printf('+%.1f%%', round_even(1000e0 * added_pop / population, 0) / 10) AS growth_pct,
    added_towns::VARCHAR AS added_towns, radius_km * 1000 AS radius_meters
FROM ({HUBS_WITH_GAINS})"""

HUB_NAMES = "SELECT DISTINCT name FROM places WHERE population >= 200000"

CATCHMENT_SLOTS = f"""
{_ONE_PASS_CTE},
slots AS (
    SELECT name AS catchment_name, (row_number() OVER (ORDER BY name) - 1) % 21 AS slot
    FROM (SELECT DISTINCT name FROM hubs WHERE name IS NOT NULL)),
members AS (
    SELECT geonameid, name AS catchment_name FROM hubs
    UNION ALL SELECT geonameid, metro_name FROM points LEFT JOIN winners USING (geonameid))
SELECT geonameid, catchment_name, coalesce(slot, -1)::INTEGER AS slot
FROM members LEFT JOIN slots USING (catchment_name)"""

NEAREST_HUBS = f"""
{_ONE_PASS_CTE}
SELECT geonameid,
    row_number() OVER (PARTITION BY geonameid ORDER BY distance_km, metro_id)::INTEGER AS rank_no,
    metro_id, distance_km, radius_km
FROM (
    SELECT p.geonameid, h.geonameid AS metro_id, {distance("p", "h")} AS distance_km,
        {reach("h.population")} AS radius_km
    FROM (SELECT * FROM points ANTI JOIN winners USING (geonameid)) AS p, hubs AS h)
WHERE distance_km IS NOT NULL QUALIFY rank_no <= 3"""

CONTESTED_POINTS = f"""
{_ONE_PASS_CTE}
SELECT geonameid, w.population,
    (SELECT count(*) FROM pairs WHERE pairs.geonameid = w.geonameid) AS hubs_in_reach,
    w.metro_id, w.impact, rival.metro_id AS rival_id, rival.impact AS rival_impact
FROM winners AS w JOIN pairs AS rival USING (geonameid) WHERE rival.hub_rank = 2"""

SHARED_POPULATION = f"""
{_ONE_PASS_CTE},
shares AS (SELECT *, impact / sum(impact) OVER (PARTITION BY geonameid) AS share FROM pairs)
SELECT h.geonameid AS metro_id, count(s.geonameid) AS points_in_reach,
    coalesce(sum(s.population), 0)::BIGINT AS pop_in_reach,
    coalesce(sum(s.population * share), 0) AS shared_pop
FROM hubs AS h LEFT JOIN shares AS s ON s.metro_id = h.geonameid GROUP BY ALL"""

CLOSURE_IMPACT = f"""
{_ONE_PASS_CTE}
SELECT w.metro_id, rival.metro_id AS fallback_id, count(*) AS moved_towns,
    sum(w.population)::BIGINT AS moved_pop
FROM winners AS w LEFT JOIN (SELECT * FROM pairs WHERE hub_rank = 2) AS rival USING (geonameid)
GROUP BY ALL"""

REACH_OVERLAPS = f"""
{_ONE_PASS_CTE},
touching AS (
    SELECT a.geonameid AS metro_id, b.geonameid AS other_id, {distance("a", "b")} AS distance_km
    FROM hubs AS a JOIN hubs AS b ON a.geonameid < b.geonameid
    WHERE distance_km <= {reach("a.population")} + {reach("b.population")}),
common AS (
    SELECT a.metro_id, b.metro_id AS other_id, a.population
    FROM pairs AS a JOIN pairs AS b USING (geonameid))
SELECT metro_id, other_id, distance_km, count(population) AS common_towns,
    coalesce(sum(population), 0)::BIGINT AS common_pop
FROM touching LEFT JOIN common USING (metro_id, other_id) GROUP BY ALL"""

_LANDMARKS_CTE = f"""
WITH {RECORDS_CTE},
inhabited AS (SELECT * FROM records WHERE {IS_INHABITED}),
landmarks AS (SELECT * FROM records WHERE {IS_LANDMARK})"""

LANDMARKS_PER_CATCHMENT = f"""
{_LANDMARKS_CTE},
hubs AS (SELECT * FROM inhabited WHERE population >= 200000),
{build_matching_ctes("landmarks", "hubs")}
SELECT metro_id, feature_class, count(*) AS features, avg(distance_km) AS mean_distance_km
FROM winners GROUP BY ALL"""

NEAREST_INHABITED_PLACES = f"""
{_LANDMARKS_CTE},
nearest AS (
    SELECT l.geonameid, p.geonameid AS place_id, p.name AS place_name,
        {distance("l", "p")} AS distance_km
    FROM landmarks AS l, inhabited AS p WHERE distance_km <= 5
    QUALIFY row_number() OVER (PARTITION BY l.geonameid ORDER BY distance_km, place_id) = 1)
SELECT geonameid, place_id, place_name, distance_km
FROM landmarks LEFT JOIN nearest USING (geonameid)"""
