"""DuckDB reference SQL for the expected results of the exact (non-approximate) profiling queries."""

from hinterland.queries.shared_sql import IS_INHABITED, IS_LOCATED, RECORDS_CTE

ADMIN_ROLLUP = f"""
WITH {RECORDS_CTE}
SELECT (3 - bit_count(grouping(country_code, admin1_code, admin2_code)))::INTEGER AS admin_level,
    country_code, admin1_code, admin2_code, count(*) AS place_count,
    sum(population)::BIGINT AS population, count(*) FILTER (population >= 200000) AS hubs,
    coalesce(sum(population) FILTER (population >= 200000), 0) / sum(population) AS hub_share
FROM records WHERE {IS_INHABITED}
GROUP BY ROLLUP (country_code, admin1_code, admin2_code) HAVING count(*) > 0"""

NAME_INDEX = f"""
WITH uses AS (
    SELECT DISTINCT geonameid, population, country_code, lower(trim(spelling, ' ')) AS term
    FROM gazetteer,
        unnest([name, asciiname] || string_split(coalesce(alternatenames, ''), ',')) AS s(spelling)
    WHERE {IS_INHABITED})
SELECT term, count(*) AS place_count, count(DISTINCT country_code) AS countries,
    first(geonameid ORDER BY population DESC, geonameid) AS best_id
FROM uses WHERE term <> '' GROUP BY ALL"""

POPULATION_GRID = f"""
SELECT zoom, floor(latitude / size)::BIGINT AS cell_y, floor(longitude / size)::BIGINT AS cell_x,
    count(*) AS place_count, coalesce(sum(population), 0)::BIGINT AS population,
    count(*) FILTER (population >= 200000) AS hubs,
    first(geonameid ORDER BY population DESC NULLS LAST, geonameid) AS label_id
FROM places, (VALUES (0, 4e0), (1, 1e0), (2, 0.25e0)) AS zooms(zoom, size)
WHERE {IS_LOCATED} GROUP BY ALL"""

FREQUENT_NAMES = """
SELECT name, count(*) AS occurrences FROM gazetteer WHERE name IS NOT NULL
GROUP BY name HAVING 500 * count(*) >= (SELECT count(name) FROM gazetteer)"""
