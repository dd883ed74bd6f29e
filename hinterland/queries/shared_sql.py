"""Shared DuckDB SQL fragments used to build the reference queries.

The SQL is deliberately naive: it compares all pairs and shares no code with the Spark jobs, so
it serves as an independent check of their results.
"""

PLACE_FIELDS = "geonameid, name, population, latitude, longitude, feature_code, feature_class, admin2_code"

IS_INHABITED = """(feature_class = 'P' AND population > 0
    AND feature_code IN ('PPL', 'PPLA', 'PPLA2', 'PPLA3', 'PPLA4', 'PPLC', 'PPLL', 'PPLF'))"""
IS_LANDMARK = "feature_class IN ('H', 'L', 'R', 'S', 'T', 'U', 'V')"
IS_LOCATED = "(isfinite(latitude) AND isfinite(longitude))"
HAS_COORDINATES = "(NOT isnan(latitude) AND NOT isnan(longitude))"

RECORDS_CTE = "records AS (SELECT DISTINCT * FROM gazetteer)"


def distance(a: str, b: str) -> str:
    """Return SQL for the haversine distance in km between table aliases ``a`` and ``b``."""
    return f"""CASE WHEN isfinite({a}.latitude + {a}.longitude + {b}.latitude + {b}.longitude)
    THEN 2 * 6371 * asin(sqrt(least(1, greatest(0,
        pow(sin((radians({b}.latitude) - radians({a}.latitude)) / 2), 2)
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
        * pow(sin((radians({b}.longitude) - radians({a}.longitude)) / 2), 2))))) END"""


def reach(weight: str, min_km: str = "10", max_km: str = "90") -> str:
    return f"({min_km} + ({max_km} - {min_km}) * (1 - exp(-({weight}) / 1443000)))"


def score(distance_km: str = "distance_km", radius: str = "radius_km") -> str:
    return f"exp(-1.4e0 * {distance_km} / {radius})"


def build_cleaning_ctes(
    source: str, district_column: str = "admin2_code", prefix: str = ""
) -> str:
    """Build the ``inhabited``, ``candidates``, ``anchors``, ``kept`` and ``clean`` CTEs."""
    return f"""
{prefix}inhabited AS (SELECT * FROM {source} WHERE {IS_INHABITED}),
{prefix}candidates AS (
    SELECT * FROM {prefix}inhabited AS i WHERE EXISTS (
        SELECT 1 FROM listed_cities AS c
        WHERE c.city_name IN (i.name, i.asciiname) OR contains(i.alternatenames, c.alias))),
{prefix}anchors AS (
    SELECT {district_column}, first(geonameid ORDER BY population DESC, geonameid NULLS LAST) AS anchor_id
    FROM {prefix}candidates GROUP BY ALL),
{prefix}kept AS (
    SELECT i.* FROM {prefix}inhabited AS i LEFT JOIN {prefix}anchors USING ({district_column})
    WHERE anchor_id IS NULL OR anchor_id = geonameid),
{prefix}clean AS (SELECT * FROM {prefix}kept WHERE {HAS_COORDINATES})"""


def build_matching_ctes(
    points: str, hubs: str, key: str = "geonameid", prefix: str = ""
) -> str:
    """Build CTEs for in-range ``pairs``, ranked per point by ``hub_rank``, and top ``winners``."""
    return f"""
{prefix}pairs AS (
    SELECT *, {score()} AS impact,
        row_number() OVER (PARTITION BY {key} ORDER BY {score()} DESC, metro_id) AS hub_rank
    FROM (
        SELECT p.*, h.geonameid AS metro_id, h.name AS metro_name,
            {distance("p", "h")} AS distance_km, {reach("h.population")} AS radius_km
        FROM {points} AS p, {hubs} AS h)
    WHERE distance_km <= radius_km),
{prefix}winners AS (SELECT * FROM {prefix}pairs WHERE hub_rank = 1)"""


def build_single_pass_ctes(source: str = "places", prefix: str = "") -> str:
    """Split places into ``hubs`` and ``points`` CTEs, then add :func:`build_matching_ctes`."""
    return f"""
{prefix}hubs AS (SELECT * FROM {source} WHERE population >= 200000),
{prefix}points AS (SELECT * FROM {source} WHERE population < 200000),
{build_matching_ctes(f"{prefix}points", f"{prefix}hubs", prefix=prefix)}"""


def build_corrections_sql(source: str) -> str:
    """Build a query that applies the latest correction to each column of a places table."""

    def build_latest_value_sql(column: str) -> str:
        is_float = column in ("latitude", "longitude")
        has_value = f"NOT isnan(u.{column})" if is_float else f"u.{column} IS NOT NULL"
        return f"""coalesce((
        SELECT u.{column} FROM place_updates AS u WHERE u.geonameid = p.geonameid AND {has_value}
        ORDER BY updated_at DESC, update_id DESC LIMIT 1), p.{column}) AS {column}"""

    columns = ", ".join(map(build_latest_value_sql, PLACE_FIELDS.split(", ")[1:]))
    return f"SELECT geonameid, {columns} FROM {source} AS p"


EVENTS_CTES = """
events AS (
    SELECT DISTINCT * EXCLUDE (received_at), false AS deleted FROM gazetteer_changes
    UNION ALL BY NAME
    SELECT DISTINCT geonameid, file_date, true AS deleted FROM gazetteer_deletes),
last_events AS (
    SELECT * FROM events QUALIFY row_number() OVER (
        PARTITION BY geonameid ORDER BY file_date DESC, deleted DESC, change_id DESC) = 1)"""

APPLY_EVENTS_CTES = f"""
{RECORDS_CTE}, {EVENTS_CTES},
current_records AS (
    SELECT * FROM records ANTI JOIN last_events USING (geonameid)
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_date, deleted, change_id) FROM last_events WHERE NOT deleted)"""


def _parse_integer_sql(text: str, sql_type: str = "BIGINT") -> str:
    return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), try_cast({text} AS {sql_type}), NULL)"


def _parse_decimal_sql(text: str) -> str:
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return (
        f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS DOUBLE), NULL)"
    )


# ``dump_lines`` parses each archived line into raw fields ``f`` and typed columns;
# ``dump`` filters out the blank lines.
DUMP_CTES = f"""
dump_lines AS (
    SELECT *, regexp_full_match(line, '[ \\t]*') AS is_blank,
        {_parse_integer_sql("f[1]")} AS geonameid, f[2] AS name, f[3] AS asciiname, f[4] AS alternatenames,
        {_parse_decimal_sql("f[5]")} AS latitude, {_parse_decimal_sql("f[6]")} AS longitude,
        f[7] AS feature_class, f[8] AS feature_code, f[9] AS country_code, f[10] AS cc2,
        f[11] AS admin1_code, f[12] AS admin2_code, f[13] AS admin3_code, f[14] AS admin4_code,
        {_parse_integer_sql("f[15]")} AS population, {_parse_integer_sql("f[16]", "INTEGER")} AS elevation,
        f[17] AS dem, f[18] AS timezone, f[19] AS modification_date
    FROM (
        SELECT *, [nullif(field, '') FOR field IN string_split(line, chr(9))] AS f
        FROM gazetteer_lines)),
dump AS (SELECT * EXCLUDE (file_name, line, f, is_blank) FROM dump_lines WHERE NOT is_blank)"""

# ``csv_lines`` parses each archived CSV line into typed columns; ``csv_rows`` keeps those with an id.
CSV_ROWS_CTES = f"""
csv_lines AS (
    SELECT line_no, file_name, {_parse_integer_sql("f[1]")} AS geonameid, f[2] AS name,
        try_cast(trunc({_parse_decimal_sql("f[3]")}) AS BIGINT) AS population,
        {_parse_decimal_sql("f[4]")} AS latitude, {_parse_decimal_sql("f[5]")} AS longitude,
        f[6] AS feature_code, f[7] AS feature_class, f[8] AS admin2_code
    FROM (
        SELECT *, [
            nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
        FROM place_lines)),
csv_rows AS (SELECT * FROM csv_lines WHERE geonameid IS NOT NULL),
first_rows AS (
    SELECT * FROM csv_rows
    QUALIFY row_number() OVER (PARTITION BY file_name, geonameid ORDER BY line_no) = 1)"""
