"""DuckDB reference SQL for the expected results of the growth queries."""

from hinterland.queries.shared_sql import (
    APPLY_EVENTS_CTES,
    CSV_ROWS_CTES,
    IS_INHABITED,
    RECORDS_CTE,
    build_cleaning_ctes,
    distance,
    reach,
    score,
)

# Grows catchments per ``run`` using the parameter columns in ``members``. Each recursive step carries
# forward all previous rows (one per hub and one per assigned point) and appends the new assignments.
_GROWTH_CTES = f"""
hubs AS MATERIALIZED (SELECT * FROM members WHERE population >= threshold),
points AS MATERIALIZED (SELECT * FROM members WHERE population < threshold),
pairs AS MATERIALIZED (
    SELECT run, p.geonameid, p.population, h.geonameid AS metro_id,
        {distance("p", "h")} AS distance_km, h.min_km, h.max_km, h.max_rounds
    FROM points AS p JOIN hubs AS h USING (run) WHERE distance_km <= h.max_km),
steps AS (
    SELECT 0 AS step, run, NULL::BIGINT AS geonameid, population, hubs.geonameid AS metro_id,
        0e0 AS distance_km, 0e0 AS impact, 0 AS iteration_captured
    FROM hubs
    UNION ALL (
        SELECT * REPLACE (step + 1 AS step) FROM steps
        QUALIFY max(iteration_captured) OVER (PARTITION BY run) = steps.step
        UNION ALL
        SELECT step + 1, run, geonameid, population, metro_id, distance_km, {score()}, step + 1
        FROM (
            SELECT *, {reach("weight", "min_km", "max_km")} AS radius_km
            FROM (SELECT * FROM pairs ANTI JOIN steps USING (run, geonameid))
            JOIN (SELECT step, run, metro_id, sum(population) AS weight FROM steps GROUP BY ALL)
                USING (run, metro_id))
        WHERE distance_km <= radius_km AND step < max_rounds
        QUALIFY row_number() OVER (
            PARTITION BY run, geonameid ORDER BY {score()} DESC, metro_id) = 1)),
assignments AS MATERIALIZED (
    SELECT * EXCLUDE (step) FROM steps WHERE step = iteration_captured AND step > 0),
final_hubs AS (
    SELECT *, population + added_pop AS current_pop, 100e0 * added_pop / population AS growth_pct,
        {reach("population + counted_pop", "min_km", "max_km")} AS radius_km
    FROM (
        SELECT h.*, count(a.geonameid) AS added_towns,
            coalesce(sum(a.population), 0)::BIGINT AS added_pop,
            coalesce(sum(a.population) FILTER (iteration_captured < max_rounds), 0) AS counted_pop
        FROM hubs AS h LEFT JOIN assignments AS a ON a.run = h.run AND a.metro_id = h.geonameid
        GROUP BY ALL)),
final_points AS (
    SELECT p.*, metro_id, h.name AS metro_name, iteration_captured, distance_km, impact,
        h.latitude AS target_lat, h.longitude AS target_lon
    FROM points AS p LEFT JOIN assignments USING (run, geonameid)
    LEFT JOIN hubs AS h ON h.run = p.run AND h.geonameid = metro_id)"""


def _build_growth_ctes(source: str, run_key: str = "0") -> str:
    return f"""
members AS (
    SELECT *, {run_key} AS run, 200000 AS threshold, 10e0 AS min_km, 90e0 AS max_km, 19 AS max_rounds
    FROM {source}),
{_GROWTH_CTES}"""


_PLACES_CTE = f"WITH RECURSIVE {_build_growth_ctes('places')}"

_SCENARIOS_CTE = f"""
WITH RECURSIVE
valid AS (SELECT * FROM scenarios WHERE 0 < min_km AND min_km <= max_km AND max_rounds > 0),
members AS (SELECT *, scenario_id AS run FROM places, valid),
{_GROWTH_CTES}"""

_CAPTURE_FIELDS = "iteration_captured, distance_km, impact"
_SUMMARY_FIELDS = "geonameid, name, population, added_towns, added_pop, current_pop, growth_pct, radius_km"
_SUMMARY_SQL = f"SELECT {_SUMMARY_FIELDS} FROM final_hubs"

FINAL_POINTS = f"""
{_PLACES_CTE} SELECT geonameid, name, population, metro_id, metro_name, {_CAPTURE_FIELDS} FROM final_points"""

FINAL_POINTS_BY_COUNTRY = f"""
WITH RECURSIVE {RECORDS_CTE},
{_build_growth_ctes(f"records WHERE {IS_INHABITED} AND country_code IS NOT NULL", "country_code")}
SELECT geonameid, country_code, metro_id, {_CAPTURE_FIELDS} FROM final_points"""

FINAL_ASSIGNMENTS = (
    f"{_PLACES_CTE} SELECT geonameid, metro_id, {_CAPTURE_FIELDS} FROM assignments"
)

CSV_CATCHMENT_SUMMARY = f"""
WITH RECURSIVE {CSV_ROWS_CTES},
loaded AS (
    SELECT * FROM first_rows WHERE file_name = if(
        'places.csv' IN (SELECT file_name FROM place_lines), 'places.csv', 'fallback.csv')),
{_build_growth_ctes("loaded")} {_SUMMARY_SQL}"""

GAZETTEER_ROLES = f"""
WITH RECURSIVE {RECORDS_CTE}, {build_cleaning_ctes("records")}, {_build_growth_ctes("clean")}
SELECT geonameid, if(metro_id IS NULL, 'unassigned', 'assigned') AS role, metro_id,
    iteration_captured
FROM final_points
UNION ALL SELECT geonameid, 'hub', geonameid, NULL FROM hubs"""

CATCHMENT_SUMMARY = f"{_PLACES_CTE} {_SUMMARY_SQL}"

CATCHMENTS_BEFORE_AND_AFTER_FEEDS = f"""
WITH RECURSIVE {APPLY_EVENTS_CTES},
states AS (
    SELECT *, (SELECT min(file_date) - 1 FROM events) AS day FROM records
    UNION ALL SELECT *, (SELECT max(file_date) FROM events) FROM current_records),
{build_cleaning_ctes("states", "day, admin2_code")}, {_build_growth_ctes("clean WHERE day IS NOT NULL", "day")}
SELECT day, {_SUMMARY_FIELDS} FROM final_hubs"""

CATCHMENT_ROUNDS = f"""
{_PLACES_CTE}
SELECT metro_id, round_no, start_pop, {reach("start_pop")} AS radius_km, gained_towns, gained_pop
FROM (
    SELECT h.geonameid AS metro_id, round_no::INTEGER AS round_no,
        (h.population + coalesce(sum(a.population) FILTER (iteration_captured < round_no), 0))
            ::BIGINT AS start_pop,
        count(*) FILTER (iteration_captured = round_no) AS gained_towns,
        coalesce(sum(a.population) FILTER (iteration_captured = round_no), 0)::BIGINT AS gained_pop
    FROM hubs AS h LEFT JOIN assignments AS a ON a.metro_id = h.geonameid,
        range(1, 20) AS numbers(round_no)
    WHERE round_no <= (SELECT max(iteration_captured) FROM assignments)
    GROUP BY h.geonameid, h.population, round_no)"""

HUB_LEADERS = f"""
{_PLACES_CTE}
SELECT metric, geonameid AS metro_id, name, metric_value, display
FROM final_hubs, LATERAL (VALUES
    ('added_towns', added_towns::DOUBLE, added_towns::VARCHAR),
    ('added_pop', added_pop, format('+{{:,}}', added_pop)),
    ('current_pop', current_pop, format('{{:,}}', current_pop)),
    ('growth_pct', growth_pct,
        printf('+%.1f%%', round_even(1000e0 * added_pop / population, 0) / 10))
    ) AS metrics(metric, metric_value, display)
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY metric_value DESC, geonameid) = 1"""

PLACE_ROLES = f"""
{_PLACES_CTE}
SELECT geonameid, name, population, 'hub' AS role, name AS catchment_name,
    'N/A (Center)' AS impact_label, radius_km * 1000 AS radius_meters
FROM final_hubs
UNION ALL
SELECT geonameid, name, population, 'assigned', metro_name, printf('%.4f', impact), NULL
FROM final_points WHERE metro_id IS NOT NULL
UNION ALL
SELECT geonameid, name, population, 'unassigned', 'None', 'None', NULL
FROM final_points WHERE metro_id IS NULL"""

ASSIGNMENT_LINKS = f"""
{_PLACES_CTE}
SELECT geonameid, population, latitude, longitude, metro_id, metro_name, target_lat, target_lon,
    distance_km
FROM final_points WHERE metro_id IS NOT NULL"""

CATCHMENT_REGRET = f"""
{_PLACES_CTE},
rescored AS (
    SELECT pairs.geonameid, metro_id, {score(radius=reach("current_pop"))} AS impact
    FROM pairs JOIN final_hubs AS h ON h.geonameid = metro_id),
preferred AS (
    SELECT * FROM rescored WHERE impact >= exp(-1.4e0)
    QUALIFY row_number() OVER (PARTITION BY geonameid ORDER BY impact DESC, metro_id) = 1)
SELECT geonameid, iteration_captured, a.metro_id, preferred.metro_id AS preferred_id,
    own.impact AS final_impact, preferred.impact AS preferred_impact
FROM assignments AS a JOIN rescored AS own USING (geonameid, metro_id)
JOIN preferred USING (geonameid) WHERE preferred.metro_id <> a.metro_id"""

COVERAGE_BY_DISTRICT = f"""
{_PLACES_CTE},
weighed AS (
    SELECT *, sum(population) OVER (PARTITION BY admin2_code, metro_id) AS won FROM final_points)
SELECT admin2_code, count(*) AS points, sum(population)::BIGINT AS point_pop,
    count(metro_id) AS assigned,
    coalesce(sum(population) FILTER (metro_id IS NOT NULL), 0)::BIGINT AS assigned_pop,
    count(DISTINCT metro_id) AS hubs,
    first(metro_id ORDER BY won DESC, metro_id) FILTER (metro_id IS NOT NULL) AS main_metro_id
FROM weighed GROUP BY ALL"""

CATCHMENT_EXTENT = f"""
{_PLACES_CTE},
outward AS (
    SELECT *, sum(population) OVER (PARTITION BY metro_id ORDER BY distance_km) AS nearer,
        sum(population) OVER (PARTITION BY metro_id) AS everyone
    FROM assignments WHERE population > 0)
SELECT metro_id, count(*) AS points, max(distance_km) AS max_km,
    sum(distance_km * population) / sum(population) AS mean_km,
    min(distance_km) FILTER (2 * nearer >= everyone) AS p50_km,
    min(distance_km) FILTER (5 * nearer >= 4 * everyone) AS p80_km
FROM outward GROUP BY ALL"""

SCENARIO_HUBS = f"""
{_SCENARIOS_CTE}
SELECT scenario_id, geonameid AS metro_id, added_towns, added_pop, current_pop, radius_km
FROM final_hubs"""

SCENARIO_STATUS = f"""
{_SCENARIOS_CTE}
SELECT scenario_id,
    (SELECT count(*) FROM hubs WHERE run = valid.scenario_id) AS hubs,
    (SELECT count(*) FROM points WHERE run = valid.scenario_id) AS points,
    count(geonameid) AS assigned, coalesce(sum(population), 0)::BIGINT AS assigned_pop,
    coalesce(max(iteration_captured), 0) AS rounds, rounds < max_rounds AS converged
FROM valid LEFT JOIN assignments ON run = scenario_id GROUP BY scenario_id, max_rounds"""

SCENARIO_SWITCHES = f"""
{_SCENARIOS_CTE},
catchments AS (
    SELECT scenario_id, geonameid, population, metro_id FROM final_points
    UNION ALL SELECT scenario_id, geonameid, population, geonameid FROM hubs)
SELECT other.scenario_id, base.metro_id AS from_metro_id, other.metro_id AS to_metro_id,
    count(*) AS moved_towns, sum(base.population)::BIGINT AS moved_pop
FROM catchments AS base JOIN catchments AS other USING (geonameid)
WHERE base.scenario_id = (SELECT min(scenario_id) FROM valid)
    AND base.metro_id IS DISTINCT FROM other.metro_id
GROUP BY ALL"""
