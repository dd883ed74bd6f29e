"""DuckDB reference SQL for the expected results of the file queries."""

from hinterland.queries.shared_sql import (
    CSV_ROWS_CTES,
    DUMP_CTES,
    PLACE_FIELDS,
    build_cleaning_ctes,
)

TYPED_DUMP = f"WITH {DUMP_CTES} SELECT * EXCLUDE (line_no) FROM dump"

MALFORMED_LINES = f"""
WITH {DUMP_CTES}
SELECT line_no, file_name, line, CASE
    WHEN is_blank THEN 'blank'
    WHEN len(f) <> 19 THEN 'field_count'
    WHEN geonameid IS NULL THEN 'bad_id'
    WHEN (f[5] IS NOT NULL AND latitude IS NULL) OR (f[6] IS NOT NULL AND longitude IS NULL)
        OR (f[15] IS NOT NULL AND population IS NULL) OR (f[16] IS NOT NULL AND elevation IS NULL)
        THEN 'bad_number'
    WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range' END AS reason
FROM dump_lines WHERE reason IS NOT NULL"""

CLEAN_DUMP = (
    f"WITH {DUMP_CTES}, {build_cleaning_ctes('dump')} SELECT {PLACE_FIELDS} FROM clean"
)

PLACES_AFTER_CSV = """
SELECT * REPLACE (
    nullif(name, '') AS name, nullif(feature_code, '') AS feature_code,
    nullif(feature_class, '') AS feature_class, nullif(admin2_code, '') AS admin2_code)
FROM places"""

CSV_PLACES = f"WITH {CSV_ROWS_CTES} SELECT {PLACE_FIELDS} FROM csv_rows WHERE file_name = 'places.csv'"

FIRST_CSV_PLACES = f"""
WITH {CSV_ROWS_CTES} SELECT {PLACE_FIELDS} FROM first_rows WHERE file_name = 'places.csv'"""

USABLE_CSV_PLACES = f"{FIRST_CSV_PLACES} AND population IS NOT NULL"

CSV_NUMBERS = f"WITH {CSV_ROWS_CTES} SELECT line_no, population, latitude, longitude FROM csv_lines"

FIRST_AVAILABLE_FILE = f"""
WITH {CSV_ROWS_CTES},
chosen AS (
    SELECT situation, (
        SELECT first(file_name ORDER BY list_position(arrived, file_name)) FROM place_lines
        WHERE list_contains(arrived, file_name)) AS file_name
    FROM (VALUES ('both', ['places.csv', 'fallback.csv']), ('fallback_only', ['fallback.csv']),
        ('neither', [])) AS situations(situation, arrived))
SELECT situation, file_name, count(geonameid) AS row_count, count(DISTINCT geonameid) AS place_count
FROM chosen LEFT JOIN csv_rows USING (file_name) GROUP BY ALL"""
