"""DuckDB reference SQL for the duplicate, clustering, hierarchy and hub selection queries."""

from hinterland.queries.shared_sql import (
    IS_LOCATED,
    RECORDS_CTE,
    distance,
    build_single_pass_ctes,
    reach,
    score,
)

# Label each node in the edge list ``links (a, b)`` with the lowest id in its connected component.
_CONNECTED_COMPONENTS_CTES = """
both_ways AS MATERIALIZED (SELECT a, b FROM links UNION SELECT b, a FROM links),
reachable AS (
    SELECT a AS geonameid, a AS label FROM both_ways
    UNION SELECT b, label FROM reachable JOIN both_ways ON a = geonameid WHERE label < b),
components AS (SELECT geonameid, min(label) AS component FROM reachable GROUP BY ALL)"""

# Keys are within edit distance 1 if their common prefix and suffix cover all but one character.
_DUPLICATES_CTES = f"""
{RECORDS_CTE},
named AS MATERIALIZED (
    SELECT geonameid, population, latitude, longitude, lower(trim(asciiname, ' ')) AS key,
        6371 * sin(radians(latitude)) AS height
    FROM records WHERE feature_class = 'P' AND key <> '' AND {IS_LOCATED}),
near AS MATERIALIZED (
    SELECT a.geonameid, b.geonameid AS other_id, {distance("a", "b")} AS distance_km,
        a.key, b.key AS other_key, greatest(length(a.key), length(b.key)) AS longest
    FROM named AS a JOIN named AS b ON b.height BETWEEN a.height - 2 AND a.height + 2
    WHERE a.geonameid < b.geonameid AND distance_km <= 1),
duplicates AS (
    SELECT geonameid, other_id, distance_km, (key <> other_key)::INTEGER AS name_edits FROM near
    WHERE abs(length(key) - length(other_key)) <= 1 AND list_bool_or([
        left(key, n) = left(other_key, n)
            AND right(key, longest - n - 1) = right(other_key, longest - n - 1)
        FOR n IN range(longest)]))"""

DUPLICATE_PAIRS_SQL = f"WITH {_DUPLICATES_CTES} SELECT * FROM duplicates"

DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE {_DUPLICATES_CTES},
links AS (SELECT geonameid AS a, other_id AS b FROM duplicates), {_CONNECTED_COMPONENTS_CTES}
SELECT geonameid,
    first(geonameid) OVER (PARTITION BY component ORDER BY population DESC NULLS LAST, geonameid)
        AS survivor_id,
    count(*) OVER (PARTITION BY component) AS group_size
FROM components JOIN named USING (geonameid)"""

CONURBATIONS_SQL = f"""
WITH RECURSIVE
hubs AS (SELECT *, {reach("population")} AS radius_km FROM places WHERE population >= 200000),
links AS (
    SELECT a.geonameid AS a, b.geonameid AS b FROM hubs AS a, hubs AS b
    WHERE a.geonameid = b.geonameid OR {distance("a", "b")} <= a.radius_km + b.radius_km),
{_CONNECTED_COMPONENTS_CTES}
SELECT geonameid,
    first(geonameid) OVER (PARTITION BY component ORDER BY population DESC, geonameid) AS region_id,
    count(*) OVER (PARTITION BY component) AS region_hubs,
    (sum(population) OVER (PARTITION BY component))::BIGINT AS region_pop
FROM hubs JOIN components USING (geonameid)"""

PLACE_HIERARCHY_SQL = f"""
WITH RECURSIVE
nodes AS (SELECT *, {reach("population")} AS radius_km FROM places WHERE population > 0),
parents AS MATERIALIZED (
    SELECT c.geonameid, p.geonameid AS parent_id, {distance("c", "p")} AS distance_km
    FROM nodes AS c JOIN nodes AS p ON p.population > c.population WHERE distance_km <= p.radius_km
    QUALIFY row_number() OVER (
        PARTITION BY c.geonameid ORDER BY {score(radius="p.radius_km")} DESC, parent_id) = 1),
lineage AS (
    SELECT geonameid, population, geonameid AS ancestor, 0 AS steps FROM nodes
    UNION ALL
    SELECT lineage.geonameid, population, parent_id, steps + 1
    FROM lineage JOIN parents ON parents.geonameid = ancestor),
roots AS (
    SELECT geonameid, arg_max(ancestor, steps) AS root_id, max(steps) AS depth
    FROM lineage GROUP BY ALL),
subtrees AS (
    SELECT ancestor AS geonameid, sum(population)::BIGINT AS subtree_pop
    FROM lineage GROUP BY ancestor)
SELECT geonameid, parent_id, root_id, depth, subtree_pop
FROM roots JOIN subtrees USING (geonameid) LEFT JOIN parents USING (geonameid)"""

_UNCOVERED_CTES = f"""
{build_single_pass_ctes()},
uncovered AS MATERIALIZED (
    SELECT * FROM points ANTI JOIN winners USING (geonameid) WHERE {IS_LOCATED})"""

UNCOVERED_CLUSTERS_SQL = f"""
WITH RECURSIVE {_UNCOVERED_CTES},
near AS MATERIALIZED (
    SELECT p.geonameid AS a, q.geonameid AS b, {distance("p", "q")} AS distance_km
    FROM uncovered AS p, uncovered AS q WHERE distance_km <= 3),
cores AS (SELECT a AS geonameid FROM near GROUP BY a HAVING count(*) >= 4),
links AS (SELECT a, b FROM near WHERE a IN (FROM cores) AND b IN (FROM cores)),
{_CONNECTED_COMPONENTS_CTES}
SELECT a AS geonameid, count(*) >= 4 AS is_core,
    first(component ORDER BY distance_km, b) FILTER (component IS NOT NULL) AS cluster_id
FROM near LEFT JOIN components ON components.geonameid = b GROUP BY a"""

GREEDY_PICKS_SQL = f"""
WITH RECURSIVE {_UNCOVERED_CTES},
offers AS MATERIALIZED (
    SELECT c.geonameid AS candidate, u.geonameid AS point, u.population
    FROM points AS c, uncovered AS u
    WHERE c.population >= 20000 AND {distance("u", "c")} <= {reach("c.population")}),
picks AS (
    SELECT 0 AS pick_no, NULL::BIGINT AS geonameid, 0::BIGINT AS gained_towns,
        0::BIGINT AS gained_pop, []::BIGINT[] AS covered
    UNION ALL (
        SELECT pick_no + 1, candidate, count(*), sum(population)::BIGINT AS gain,
            any_value(covered) || list(point)
        FROM picks, offers WHERE pick_no < 10 AND NOT list_contains(covered, point)
        GROUP BY pick_no, candidate HAVING gain > 0
        QUALIFY row_number() OVER (ORDER BY gain DESC, candidate) = 1))
SELECT * EXCLUDE (covered) FROM picks WHERE pick_no > 0"""

DIVISION_LINKS_SQL = """
WITH records AS (
    SELECT DISTINCT geonameid, name, admin1_code,
        [country_code, admin1_code, admin2_code, admin3_code, admin4_code] AS codes,
        if(feature_class = 'A', list_position(['ADM1', 'ADM2', 'ADM3', 'ADM4'], feature_code), NULL)
            AS own_level
    FROM gazetteer),
paths AS (
    SELECT *, codes[:level + 1] AS path FROM records, (VALUES (1), (2), (3), (4)) AS levels(level)
    WHERE admin1_code <> '00' AND list_count(codes[:level + 1]) = level + 1),
divisions AS (
    SELECT path, min(geonameid) AS parent_id, first(name ORDER BY geonameid) AS parent_name
    FROM paths WHERE level = own_level GROUP BY path),
ancestry AS (
    SELECT geonameid, level, parent_id, parent_name FROM paths JOIN divisions USING (path)
    WHERE level < coalesce(own_level, 5))
SELECT geonameid, count(level)::INTEGER AS ancestors,
    first(parent_id ORDER BY level DESC) AS parent_id,
    first(parent_name ORDER BY level DESC) AS parent_name, max(level) AS parent_level
FROM records LEFT JOIN ancestry USING (geonameid) GROUP BY geonameid"""
