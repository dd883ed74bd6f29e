"""Entity resolution for nearby records that refer to the same place under different spellings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hinterland.functions.columns import with_pushdown_barrier, alias_columns
from hinterland.functions.geo import is_located
from hinterland.functions.names import name_key, romanise, sound_skeleton, name_variants
from hinterland.operators import grid
from hinterland.operators.cleaning import dedup_by_key
from hinterland.operators.graph import connected_components
from hinterland.operators.joins import join_lookup, with_group_aggregates
from hinterland.operators.nearest import SiteRanking, find_best_sites
from hinterland.operators.spatial import as_sites, find_pairs_within_radius
from hinterland.runtime import Measured, materialize

# Confidence score for each type of match evidence, from strongest to weakest.
EVIDENCE_SCORES = {
    "same_spelling": 1.0,
    "transliteration": 0.9,
    "word_order": 0.8,
    "prefix": 0.6,
}
# Grid cell width in search radii. Cells can be large because few records share a name.
RADII_PER_CELL = 32

_RECORD_COLUMNS = ("geonameid", "feature_class", "latitude", "longitude")


def match_across_scripts(
    gazetteer: DataFrame,
    generic_words: DataFrame | None = None,
    transliterations: Mapping[str, str] | None = None,
    max_km: float = 2.0,
) -> DataFrame:
    """Cluster records of the same place and find each record's best match among lower ids.

    Two records with the same feature class and within ``max_km`` match if any of their spellings
    have the same words, ignoring script, romanisation and word order, or differ only by an extra
    ``word`` from ``generic_words``. Whether a pair matches does not depend on any other record.
    ``transliterations`` maps additional alphabets to Latin; Cyrillic and Greek are built in.

    Returns one row per matched record rather than per pair, so large duplicate groups do not
    produce quadratic output. ``group_id`` is the lowest id in the record's connected component. The
    match columns are null if all of a record's matches have higher ids. Spellings are lowercased,
    and ``score`` is the confidence of the ``evidence``, decaying linearly to half at ``max_km``.
    """
    forms = materialize(_build_name_forms(gazetteer, transliterations or {}))
    all_forms = forms.frame
    if generic_words is not None:
        all_forms = all_forms.unionByName(
            _strip_generic_words(forms.frame, generic_words, transliterations or {})
        )

    components = materialize(
        connected_components(_build_match_edges(all_forms, forms, max_km))
    )
    groups = with_group_aggregates(components, ["component"], group_id=F.min("node"))
    groups = materialize(groups.select(F.col("node").alias("geonameid"), "group_id"))
    grouped_forms = materialize(
        join_lookup(all_forms, groups, ["geonameid"]).distinct()
    )
    return groups.frame.join(
        _find_best_matches(grouped_forms.frame, max_km), "geonameid", "left"
    )


def _word_skeletons(name: Column, transliterations: Mapping[str, str]) -> Column:
    return F.split(sound_skeleton(romanise(name, transliterations)), " ")


def _build_name_forms(
    gazetteer: DataFrame, transliterations: Mapping[str, str]
) -> DataFrame:
    """Return one row per record and distinct ``spelling``, with phonetic keys in ``words``."""
    distinct_spellings = F.array_distinct(F.transform(name_variants(), name_key))
    return (
        gazetteer.filter(is_located() & F.isnotnull("feature_class"))
        .select(*_RECORD_COLUMNS, F.explode(distinct_spellings).alias("spelling"))
        .withColumn(
            "words",
            with_pushdown_barrier(_word_skeletons(F.col("spelling"), transliterations)),
        )
        .filter("words[0] != ''")
        .withColumn("is_stem", F.lit(False))
    )


def _strip_generic_words(
    forms: DataFrame, generic_words: DataFrame, transliterations: Mapping[str, str]
) -> DataFrame:
    """Return one stem per generic word in each name form, with that word removed."""
    generic_keys = generic_words.select(
        F.array_join(_word_skeletons(F.col("word"), transliterations), " ").alias(
            "word"
        )
    )
    exploded_words = forms.filter("size(words) > 1").withColumn(
        "word", F.explode("words")
    )
    stems = join_lookup(
        exploded_words, generic_keys, ["word"], "left_semi"
    ).withColumns(
        {"words": F.array_remove("words", F.col("word")), "is_stem": F.lit(True)}
    )
    return stems.filter("size(words) > 0").drop("word")


def _word_set_hash() -> Column:
    return F.xxhash64("feature_class", F.sort_array("words"))


def _build_match_edges(
    all_forms: DataFrame, full_forms: Measured, max_km: float
) -> DataFrame:
    """Build edges ``(a, b)`` with the same connected components as the full match graph.

    Full names with the same words in a small grid cube all match, so they form a *clique*
    represented by its lowest id. A name or stem then needs only one edge to each nearby clique.
    """
    cube = grid.cube_indices(grid.to_cartesian(), grid.edge_for_diameter(max_km))
    point_cols = ("geonameid", "latitude", "longitude", _word_set_hash().alias("block"))
    full_names = full_forms.frame.select(*point_cols).withColumn(
        "clique", F.xxhash64("block", *cube)
    )
    cliques = full_names.groupBy("block", "clique").agg(
        *alias_columns(geonameid=F.min("geonameid"), last_id=F.max("geonameid")),
        *(
            F.min_by(axis, "geonameid").alias(axis)
            for axis in ("latitude", "longitude")
        ),
    )
    sites = as_sites(cliques, 2 * max_km, "block", "clique", "last_id")
    candidates = materialize(
        find_pairs_within_radius(
            all_forms.select(*point_cols), sites, RADII_PER_CELL * max_km, ["block"]
        )
        .filter("site_id != geonameid")
        .withColumn("is_certain", F.col("distance_km") <= max_km)
        .filter("is_certain OR site_id != last_id")
        .select(*point_cols[:3], "clique", "is_certain", F.col("site_id").alias("b")),
        doubtful=F.count_if(~F.col("is_certain")),
    )

    edges = candidates.frame.filter("is_certain").select("geonameid", "b")
    if candidates.metrics["doubtful"]:
        unconfirmed = materialize(candidates.frame.filter("NOT is_certain").distinct())
        clique_members = join_lookup(
            full_names, unconfirmed.frame.select("clique").distinct(), ["clique"]
        )
        confirmed = find_best_sites(
            unconfirmed,
            as_sites(clique_members, max_km, "clique"),
            max_km,
            by=["clique"],
        )
        edges = edges.union(confirmed.select("geonameid", "b"))
    return edges.toDF("a", "b")


def _find_best_matches(forms: DataFrame, max_km: float) -> DataFrame:
    """Find the nearest lower-id match per evidence type and keep each record's top-scoring one."""
    is_stem = F.col("is_stem")
    blocking_keys = {
        "same_spelling": "spelling",
        "transliteration": "words",
        "word_order": _word_set_hash(),
    }

    def assign_blocks(stem_side: Column) -> DataFrame:
        """Explode forms by blocking key. Inverting ``stem_side`` pairs stems with full names."""
        blocking_rules = [
            (evidence, ~is_stem, [key]) for evidence, key in blocking_keys.items()
        ]
        blocking_rules.append(("prefix", F.lit(True), [_word_set_hash(), stem_side]))
        blocks = (
            F.when(
                condition,
                F.struct(
                    *alias_columns(
                        evidence=F.lit(evidence), block=F.xxhash64(*key_cols)
                    )
                ),
            )
            for evidence, condition, key_cols in blocking_rules
        )
        exploded = forms.select("*", F.inline(F.array_compact(F.array(*blocks))))
        block = F.xxhash64("group_id", "evidence", "block").alias("block")
        return exploded.groupBy(*_RECORD_COLUMNS, "evidence", block).agg(
            F.min("spelling").alias("spelling")
        )

    sites = as_sites(
        assign_blocks(~is_stem), max_km, "block", match_spelling="spelling"
    )
    lower_id_ranking = SiteRanking(
        eligible=F.col("site_id") < F.col("geonameid"),
        strength=F.bitwise_not("site_id"),
    )
    query_points = materialize(assign_blocks(is_stem))
    cell_km = RADII_PER_CELL * max_km
    confidence = F.create_map(
        *(F.lit(item) for pair in EVIDENCE_SCORES.items() for item in pair)
    )
    matches = find_best_sites(
        query_points, sites, max_km, lower_id_ranking, by=["block"], cell_km=cell_km
    ).select(
        "geonameid",
        F.col("site_id").alias("match_id"),
        "spelling",
        "match_spelling",
        "distance_km",
        "evidence",
        (
            confidence[F.col("evidence")] * (1 - F.col("distance_km") / (2 * max_km))
        ).alias("score"),
    )
    sort_order = [F.desc("score"), "match_id", "spelling", "match_spelling"]
    return dedup_by_key(matches, ["geonameid"], sort_order)
