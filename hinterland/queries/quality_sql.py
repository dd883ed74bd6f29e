"""DuckDB reference SQL for the expected results of the data quality queries."""

from hinterland.queries.shared_sql import (
    DUMP_CTES,
    IS_INHABITED,
    RECORDS_CTE,
    build_cleaning_ctes,
)

# Check name -> (column, SQL predicate, minimum percentage of non-null values that must pass).
_CHECKS = {
    "population_min": ("population", "population >= 1", 100),
    "no_sections": ("feature_code", "feature_code <> 'PPLX'", 100),
    "class_p": ("feature_class", "feature_class = 'P'", 100),
    "listed_names": ("name", "name IN (SELECT city_name FROM listed_cities)", 1),
    "latitude_range": ("latitude", "latitude BETWEEN -90 AND 90", 100),
    "longitude_range": ("longitude", "longitude BETWEEN -180 AND 180", 100),
}
_PLACE_CHECKS = ("population_min", "no_sections", "class_p", "listed_names")


def _build_checks_sql(source: str, *check_names: str, by: str = "") -> str:
    def build_check_sql(check_name: str) -> str:
        column, predicate, min_percent = _CHECKS[check_name]
        valid_count_sql = f"count({column}) FILTER ({predicate})"
        return f"""
SELECT {by and by + ","} '{check_name}' AS check_name, count(*) AS element_count,
    count(*) - count({column}) AS missing_count, count({column}) - {valid_count_sql} AS unexpected_count,
    100 * {valid_count_sql} >= {min_percent} * count({column}) AS success
FROM {source} GROUP BY ({by})"""

    return " UNION ALL ".join(map(build_check_sql, check_names))


def _build_top_listed_sql(source: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY population DESC, geonameid, admin2_code)::INTEGER AS rank_no,
    geonameid, name, admin2_code, population
FROM {source} WHERE name IN (SELECT city_name FROM listed_cities) QUALIFY rank_no <= 10"""


def _build_conflicts_sql(source: str) -> str:
    return f"""
SELECT *, (
    SELECT count(*) FROM {source} AS other
    WHERE other.admin2_code = city.admin2_code AND other.geonameid <> city.geonameid) AS conflicts
FROM ({_build_top_listed_sql(source)}) AS city"""


_INHABITED_RECORDS_CTE = (
    f"WITH {RECORDS_CTE}, inhabited AS (SELECT * FROM records WHERE {IS_INHABITED})"
)

RANGE_CHECKS_SQL = _build_checks_sql(
    "gazetteer", "population_min", "latitude_range", "longitude_range"
)

SECTION_CHECK_SQL = _build_checks_sql("gazetteer", "no_sections")

CLASS_CHECK_SQL = _build_checks_sql("gazetteer", "class_p")

LISTED_NAME_CHECK_SQL = _build_checks_sql(
    f"(SELECT * FROM gazetteer WHERE {IS_INHABITED})", "listed_names"
)

CHECKS_BY_COUNTRY_SQL = _build_checks_sql(
    "gazetteer", *_PLACE_CHECKS, by="country_code"
)

TOP_LISTED_PLACES_SQL = f"{_INHABITED_RECORDS_CTE} {_build_top_listed_sql('inhabited')}"

ANCHOR_CONFLICTS_SQL = f"{_INHABITED_RECORDS_CTE} {_build_conflicts_sql('inhabited')}"

QUALITY_GATE_SQL = f"""
WITH {DUMP_CTES}, {build_cleaning_ctes("dump")}
SELECT * EXCLUDE (missing_count) FROM ({_build_checks_sql("kept", *_PLACE_CHECKS)})
UNION ALL
SELECT 'anchor_conflicts', (SELECT count(*) FROM kept),
    coalesce(sum(conflicts), 0)::BIGINT AS total, total = 0
FROM ({_build_conflicts_sql("kept")})"""
