"""DuckDB reference SQL for the final results of the streaming queries."""

from hinterland.queries.shared_sql import (
    DUMP_CTES,
    EVENTS_CTES,
    HAS_COORDINATES,
    IS_INHABITED,
    PLACE_FIELDS,
    RECORDS_CTE,
    build_cleaning_ctes,
    build_corrections_sql,
    build_matching_ctes,
)

_CHANGES_CTE = "changes AS (SELECT DISTINCT * FROM gazetteer_changes)"

INHABITED_LINES_SQL = f"""
WITH {DUMP_CTES} SELECT line_no, {PLACE_FIELDS} FROM dump WHERE {IS_INHABITED} AND {HAS_COORDINATES}"""

CLEAN_RECORDS_SQL = f"WITH {RECORDS_CTE}, {build_cleaning_ctes('records')} SELECT {PLACE_FIELDS} FROM clean"

ASSIGNED_CHANGES_SQL = f"""
WITH {RECORDS_CTE}, {_CHANGES_CTE},
hubs AS (SELECT * FROM records WHERE {IS_INHABITED} AND population >= 200000),
points AS (SELECT * FROM changes WHERE {IS_INHABITED} AND population < 200000),
{build_matching_ctes("points", "hubs", "change_id")}
SELECT change_id, points.geonameid, metro_id, distance_km, impact
FROM points LEFT JOIN winners USING (change_id)"""

CORRECTED_HUB_GAINS_SQL = f"""
WITH hubs AS (SELECT * FROM places WHERE population >= 200000),
points AS ({build_corrections_sql("(SELECT * FROM places WHERE population < 200000)")}),
{build_matching_ctes("points", "hubs")}
SELECT h.geonameid AS metro_id, count(w.geonameid) AS added_towns,
    coalesce(sum(w.population), 0)::BIGINT AS added_pop
FROM hubs AS h LEFT JOIN winners AS w ON w.metro_id = h.geonameid GROUP BY ALL"""

LATEST_RECORDS_SQL = f"""
WITH {EVENTS_CTES}
SELECT geonameid, file_date, deleted, change_id, name, population, latitude, longitude
FROM last_events"""

DAILY_CHANGE_COUNTS_SQL = f"""
WITH {_CHANGES_CTE}
SELECT file_date, country_code, count(*) AS changes,
    count(*) FILTER (epoch(received_at) >= epoch(file_date) + 48 * 3600) AS late_changes,
    count(*) - count(*) FILTER (abs(latitude) <= 90 AND abs(longitude) <= 180) AS bad_coordinates,
    max(received_at) AS last_received_at
FROM changes GROUP BY ALL"""

THRESHOLD_CROSSINGS_SQL = f"""
WITH {RECORDS_CTE}, {_CHANGES_CTE},
versions AS (
    SELECT *, coalesce({IS_INHABITED} AND population >= 200000, false) AS is_hub
    FROM (SELECT * FROM changes UNION ALL BY NAME SELECT * FROM records))
SELECT change_id, geonameid, file_date, if(is_hub, 'promoted', 'demoted') AS direction,
    lag(population) OVER in_order AS old_population, population AS new_population
FROM versions
WINDOW in_order AS (PARTITION BY geonameid ORDER BY file_date NULLS FIRST, change_id)
QUALIFY change_id IS NOT NULL AND is_hub <> lag(is_hub, 1, false) OVER in_order"""
