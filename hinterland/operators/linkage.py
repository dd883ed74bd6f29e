"""Spatial self-joins that link nearby rows into pairs or connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns
from hinterland.functions.geo import chord_to_arc_km, haversine_km, is_located
from hinterland.functions.names import with_one_deletion
from hinterland.operators import grid
from hinterland.operators.crowding import crowded_cells
from hinterland.operators.graph import connected_components
from hinterland.operators.grid import CELL, POINT, TOLERANCE_KM
from hinterland.operators.joins import join_cells, join_lookup
from hinterland.operators.nearest import SiteRanking, find_best_sites
from hinterland.operators.spatial import as_sites
from hinterland.runtime import Measured, materialize

_CUBE = ("_cube_x", "_cube_y", "_cube_z")


def find_close_pairs(
    rows: Measured, typical_km: float, alike: str | None = None
) -> DataFrame:
    """Find row pairs whose distance is at most the sum of their ``extent_km``.

    ``typical_km`` approximates that sum and sets the grid cell size. Each pair is returned as the
    structs ``one`` and ``other``, where ``one`` has the larger extent, or the lower id on a tie.
    If ``alike`` names a text column, its edit distance, returned as ``edits``, must be at most 1.
    Rows are joined on grid cell. In dense cells they are also blocked on the single-deletion
    variants of the text, so density alone does not generate candidate pairs.
    """
    edge_km = 4 * typical_km
    row = F.struct(*rows.frame.columns).alias("row")
    build_side = grid.with_valid_position(rows.frame).select(
        row, grid.cell_key(POINT, edge_km).alias(CELL)
    )
    probe_rows = grid.with_valid_position(rows.over_all_cores("geonameid").frame)
    probe_side = grid.explode_covering_cells(
        probe_rows, POINT, 2 * F.col("extent_km"), edge_km
    ).select(row, CELL)

    lookup = rows.derive(build_side)
    join_keys = [CELL]
    dedup_filter = F.lit(True)
    if alike and (dense_cells := crowded_cells(lookup, [CELL])):
        lookup = materialize(_explode_text_variants(build_side, dense_cells, alike))
        probe_side = _explode_text_variants(probe_side, dense_cells, alike)
        join_keys = [CELL, "_variant"]
        # Texts one edit apart share one variant, but equal texts share all and need deduplicating.
        dedup_filter = F.col("_is_whole") | (
            F.col("one")[alike] != F.col("other")[alike]
        )

    left, right = F.col("one"), F.col("other")
    right_rows = lookup.derive(
        lookup.frame.select(F.col("row").alias("other"), *join_keys)
    )
    id_tiebreak = F.when(
        left.extent_km == right.extent_km, left.geonameid < right.geonameid
    )
    pairs = (
        join_cells(probe_side.withColumnRenamed("row", "one"), right_rows, join_keys)
        .filter(id_tiebreak.otherwise(left.extent_km > right.extent_km) & dedup_filter)
        .select("one", "other")
    )
    if alike:
        edit_distance = F.levenshtein(left[alike], right[alike], threshold=1)
        pairs = pairs.withColumn("edits", edit_distance).filter(F.col("edits") >= 0)
    distance = haversine_km(
        left.latitude, left.longitude, right.latitude, right.longitude
    )
    return pairs.withColumn("distance_km", distance).filter(
        "distance_km <= one.extent_km + other.extent_km"
    )


def _explode_text_variants(
    rows: DataFrame, dense_cells: Measured, alike: str
) -> DataFrame:
    """Explode rows in dense cells by text ``_variant``. All other rows get a constant variant."""
    cell_flags = dense_cells.derive(
        dense_cells.frame.withColumn("is_crowded", F.lit(True))
    )
    deletions = with_one_deletion(F.col("row")[alike])
    variants = F.when(F.col("is_crowded"), deletions).otherwise(F.lit([""]))
    return (
        join_lookup(rows, cell_flags, [CELL], "left")
        .select("row", CELL, F.posexplode(variants).alias("position", "variant"))
        .selectExpr(
            "row", CELL, "xxhash64(variant) AS _variant", "position = 0 AS _is_whole"
        )
    )


def cluster_overlapping_discs(discs: DataFrame, alike: str | None = None) -> DataFrame:
    """Add a ``component`` column that labels the connected components of overlapping discs.

    Each row is a disc with a positive radius ``disc_km``. Rows that overlap no other id get null.
    If ``alike`` names a text column, overlapping rows must also be within edit distance 1 on it.

    The overlapping pairs are never enumerated. All rows in a small grid cube overlap, so each such
    *clique* is collapsed into one graph node, and a single overlap is enough to link two nodes.
    """
    measured = materialize(discs, least=F.min("disc_km"), most=F.max("disc_km"))
    min_radius_km = measured.metrics["least"] or 1.0
    max_radius_km = measured.metrics["most"] or 1.0
    cube = grid.cube_indices(
        grid.to_cartesian(), grid.edge_for_diameter(2 * min_radius_km)
    )
    clique_keys = [*_CUBE, alike] if alike else [*_CUBE]
    members = measured.frame.withColumns(
        {name: F.when(is_located(), index) for name, index in zip(_CUBE, cube)}
    )

    typical_km = F.expr("greatest(2 * min(extent_km), max(extent_km) / 2)")
    nodes = materialize(_build_clique_nodes(members, clique_keys), usual_km=typical_km)
    links = _find_candidate_links(nodes, alike)
    node_ids = nodes.derive(
        nodes.frame.select(
            *clique_keys, *alias_columns(node="geonameid"), "has_several"
        )
    )
    edges = links.frame.filter("certain").select("a", "b")
    if links.metrics["doubtful"]:
        unconfirmed_links = links.derive(
            links.frame.filter("NOT certain").select("a", "b")
        )
        edges = edges.unionByName(
            _confirm_links(
                unconfirmed_links, members, node_ids, clique_keys, max_radius_km
            )
        )

    fallback_component = F.when(F.col("has_several"), F.col("node"))
    labels = (
        node_ids.frame.join(connected_components(edges), "node", "left")
        .select(
            *clique_keys, F.coalesce("component", fallback_component).alias("component")
        )
        .filter(F.isnotnull("component"))
    )
    return join_lookup(members, labels, clique_keys, "left").select(
        *discs.columns, "component"
    )


def _build_clique_nodes(members: DataFrame, clique_keys: list[str]) -> DataFrame:
    """Collapse each clique into one node, represented by its lowest id and its largest disc.

    A disc of radius ``extent_km`` around the representative contains every disc in the clique.
    """
    # One aggregate per column keeps hash aggregation; a struct would force a sort aggregate. Both
    # pick the same row because they use the same ordering.
    center_aggs = {
        axis: F.max_by(axis, "disc_km") for axis in ("latitude", "longitude")
    }
    extent = (
        F.col("disc_km")
        + chord_to_arc_km(grid.max_distance_to_box(POINT))
        + TOLERANCE_KM
    )
    cliques = (
        grid.with_valid_position(members)
        .groupBy(*clique_keys)
        .agg(
            *alias_columns(
                geonameid=F.min("geonameid"), disc_km=F.max("disc_km"), **center_aggs
            ),
            F.expr("min(geonameid) < max(geonameid) AS has_several"),
            *grid.bounding_box(POINT),
        )
    )
    return grid.with_position(cliques).select(
        *clique_keys,
        "geonameid",
        *center_aggs,
        "disc_km",
        "has_several",
        extent.alias("extent_km"),
    )


def _find_candidate_links(nodes: Measured, alike: str | None) -> Measured:
    """Find node pairs ``(a, b)`` that may overlap, flagged ``certain`` if their representatives do."""
    is_certain = F.expr("distance_km <= one.disc_km + other.disc_km")
    representatives = nodes.derive(nodes.frame.drop(*_CUBE, "has_several"))
    pairs = find_close_pairs(representatives, nodes.metrics["usual_km"] or 1.0, alike)
    return materialize(
        pairs.select(
            *alias_columns(a="one.geonameid", b="other.geonameid", certain=is_certain)
        ),
        doubtful=F.count_if(~F.col("certain")),
    )


def _confirm_links(
    links: Measured,
    members: DataFrame,
    node_ids: Measured,
    clique_keys: list[str],
    max_radius_km: float,
) -> DataFrame:
    """Keep the node pairs ``(a, b)`` where at least one disc of ``a`` overlaps a disc of ``b``."""
    endpoints = links.frame.select(F.explode(F.array("a", "b")).alias("node"))
    endpoint_nodes = node_ids.frame.join(endpoints, "node", "left_semi")
    discs = materialize(
        join_lookup(members, node_ids.derive(endpoint_nodes), clique_keys)
        .select("node", "geonameid", "latitude", "longitude", "disc_km")
        .distinct()
    )
    query_points = join_lookup(discs.frame.withColumnRenamed("node", "a"), links, ["a"])
    sites = as_sites(
        discs.frame, F.col("disc_km") + max_radius_km, b="node", site_km="disc_km"
    )
    radius_sum = F.col("disc_km") + F.col("site_km")
    overlap_ranking = SiteRanking(
        cost=F.col("distance_km") / radius_sum, limit=radius_sum
    )
    overlaps = find_best_sites(
        query_points,
        discs.derive(sites),
        2 * max_radius_km,
        overlap_ranking,
        by=["b"],
        cell_km=16 * max_radius_km,
    )
    return overlaps.select("a", "b")
