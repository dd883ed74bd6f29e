"""DuckDB reference SQL for the expected results of the update and change feed queries."""

from hinterland.queries.shared_sql import (
    APPLY_EVENTS_CTES,
    EVENTS_CTES,
    PLACE_FIELDS,
    RECORDS_CTE,
    build_cleaning_ctes,
    build_corrections_sql,
    build_single_pass_ctes,
)

_CURRENT_RECORDS_CTE = f"WITH {APPLY_EVENTS_CTES}"

CORRECTED_PLACES = build_corrections_sql("places")

REASSIGNED_PLACES = f"""
WITH corrected AS ({CORRECTED_PLACES}),
{build_single_pass_ctes("places", "old_")}, {build_single_pass_ctes("corrected", "new_")}
SELECT geonameid, coalesce(old_hubs.geonameid, old_winners.metro_id) AS old_metro_id,
    coalesce(new_hubs.geonameid, new_winners.metro_id) AS new_metro_id
FROM places
LEFT JOIN old_hubs USING (geonameid) LEFT JOIN old_winners USING (geonameid)
LEFT JOIN new_hubs USING (geonameid) LEFT JOIN new_winners USING (geonameid)
WHERE old_metro_id IS DISTINCT FROM new_metro_id"""

CURRENT_RECORDS = f"{_CURRENT_RECORDS_CTE} SELECT * FROM current_records"

RECORD_HISTORY = f"""
WITH {RECORDS_CTE}, {EVENTS_CTES},
counting AS (
    SELECT file_date, deleted, {PLACE_FIELDS} FROM events
    QUALIFY row_number() OVER (
        PARTITION BY geonameid, file_date ORDER BY deleted DESC, change_id DESC) = 1
    UNION ALL SELECT NULL, false, {PLACE_FIELDS} FROM records)
SELECT geonameid, file_date AS valid_from,
    lead(file_date) OVER (PARTITION BY geonameid ORDER BY file_date NULLS FIRST) AS valid_to,
    * EXCLUDE (geonameid, file_date, deleted)
FROM counting QUALIFY NOT deleted"""

CLEAN_PLACES_DELTA = f"""
{_CURRENT_RECORDS_CTE}, {build_cleaning_ctes("records", prefix="old_")}, {build_cleaning_ctes("current_records", prefix="new_")}
SELECT geonameid,
    CASE WHEN was.geonameid IS NULL THEN 'added' WHEN now.geonameid IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    was.population AS old_population, now.population AS new_population
FROM (SELECT {PLACE_FIELDS} FROM old_clean) AS was
FULL JOIN (SELECT {PLACE_FIELDS} FROM new_clean) AS now USING (geonameid)
WHERE was IS DISTINCT FROM now"""
