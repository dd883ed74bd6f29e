"""DuckDB reference SQL for the expected results of the cleaning queries."""

from hinterland.queries.shared_sql import (
    HAS_COORDINATES,
    IS_INHABITED,
    IS_LOCATED,
    PLACE_FIELDS,
    RECORDS_CTE,
    build_cleaning_ctes,
    distance,
)

_CLEAN_ROWS_CTE = f"WITH {build_cleaning_ctes('gazetteer')}"
_CLEAN_RECORDS_CTE = f"WITH {RECORDS_CTE}, {build_cleaning_ctes('records')}"

PLACE_PROJECTION = f"SELECT {PLACE_FIELDS} FROM gazetteer"

INHABITED_ROWS = f"SELECT * FROM gazetteer WHERE {IS_INHABITED}"

ANCHOR_CANDIDATES = f"{_CLEAN_ROWS_CTE} SELECT * FROM candidates"

GROUP_ANCHORS = f"""
{_CLEAN_RECORDS_CTE}
SELECT admin2_code, geonameid AS anchor_id, name AS anchor_name, population,
    count(*) OVER (PARTITION BY admin2_code) AS candidates
FROM candidates
QUALIFY row_number() OVER (PARTITION BY admin2_code ORDER BY population DESC, geonameid) = 1"""

UNSUPPRESSED_ROWS = f"{_CLEAN_ROWS_CTE} SELECT {PLACE_FIELDS} FROM kept"

COMPLETE_PLACES = (
    f"SELECT * FROM places WHERE population IS NOT NULL AND {HAS_COORDINATES}"
)

CLEAN_ROWS = f"{_CLEAN_ROWS_CTE} SELECT {PLACE_FIELDS} FROM clean"

CLEAN_RECORDS_BY_COUNTRY = f"""
WITH {RECORDS_CTE}, {build_cleaning_ctes("records", "country_code, admin1_code, admin2_code")}
SELECT {PLACE_FIELDS}, country_code, admin1_code FROM clean"""

CLEAN_ROW_COUNT = f"{_CLEAN_ROWS_CTE} SELECT count(*) AS place_count FROM clean"

SUPPRESSED_PLACES = f"""
{_CLEAN_RECORDS_CTE}
SELECT p.geonameid, p.name, p.population, p.admin2_code, anchor_id,
    p.population > a.population AS larger_than_anchor, {distance("p", "a")} AS distance_km
FROM inhabited AS p JOIN anchors USING (admin2_code) JOIN records AS a ON a.geonameid = anchor_id
WHERE p.geonameid <> anchor_id"""

CLEANING_FUNNEL = f"""
{_CLEAN_RECORDS_CTE},
staged AS (
    SELECT country_code, population, 'raw' AS stage FROM gazetteer
    UNION ALL SELECT country_code, population, 'record' FROM records
    UNION ALL SELECT country_code, population, 'inhabited' FROM inhabited
    UNION ALL SELECT country_code, population, 'kept' FROM kept
    UNION ALL SELECT country_code, population, 'clean' FROM clean)
SELECT country_code,
    count(*) FILTER (stage = 'raw') AS raw_rows,
    count(*) FILTER (stage = 'record') AS records,
    count(*) FILTER (stage = 'inhabited') AS inhabited,
    count(*) FILTER (stage = 'kept') AS unsuppressed,
    count(*) FILTER (stage = 'clean') AS clean,
    coalesce(sum(population) FILTER (stage = 'clean'), 0)::BIGINT AS clean_pop
FROM staged GROUP BY ALL"""

LISTED_CITY_COVERAGE = f"""
{_CLEAN_RECORDS_CTE}
SELECT city_name,
    count(*) FILTER (name = city_name) AS by_name,
    count(*) FILTER (asciiname = city_name) AS by_ascii,
    count(*) FILTER (contains(alternatenames, alias)) AS by_alias,
    count(geonameid) AS matches,
    count(DISTINCT admin2_code) AS districts,
    first(geonameid ORDER BY population DESC, geonameid) AS largest_id
FROM listed_cities
LEFT JOIN candidates ON city_name IN (name, asciiname) OR contains(alternatenames, alias)
GROUP BY ALL"""

COORDINATE_OUTLIERS = f"""
WITH {RECORDS_CTE},
located AS (SELECT * FROM records WHERE {IS_LOCATED}),
centres AS (
    SELECT country_code, admin1_code, admin2_code,
        median(cos(radians(located.latitude)) * cos(radians(located.longitude))) AS x,
        median(cos(radians(located.latitude)) * sin(radians(located.longitude))) AS y,
        median(sin(radians(located.latitude))) AS z,
        degrees(atan2(z, sqrt(x * x + y * y))) AS latitude, degrees(atan2(y, x)) AS longitude
    FROM located GROUP BY country_code, admin1_code, admin2_code HAVING count(*) >= 3)
SELECT geonameid, country_code, admin1_code, admin2_code, {distance("r", "c")} AS distance_km
FROM located AS r JOIN centres AS c USING (country_code, admin1_code, admin2_code)
WHERE (x <> 0 OR y <> 0 OR z <> 0) AND distance_km > 250"""

PROPOSED_ADMIN_CODES = f"""
WITH {RECORDS_CTE},
uncoded AS (SELECT * FROM records WHERE {IS_INHABITED} AND admin2_code IS NULL),
donors AS (
    SELECT u.geonameid, d.geonameid AS donor_id, d.admin2_code, {distance("u", "d")} AS distance_km
    FROM uncoded AS u JOIN records AS d USING (country_code)
    WHERE d.admin2_code IS NOT NULL AND distance_km <= 10
    QUALIFY row_number() OVER (PARTITION BY u.geonameid ORDER BY distance_km, donor_id) = 1)
SELECT geonameid, donor_id, donors.admin2_code, distance_km
FROM uncoded LEFT JOIN donors USING (geonameid)"""
