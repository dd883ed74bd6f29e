"""Detect duplicate places that appear in a gazetteer under different ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.functions.columns import max_by_size
from hinterland.functions.geo import is_located
from hinterland.functions.names import name_key
from hinterland.operators.cleaning import (
    MEASURE_COLUMNS,
    select_distinct_records,
    is_populated_place,
)
from hinterland.operators.joins import with_group_aggregates
from hinterland.operators.linkage import find_close_pairs, cluster_overlapping_discs
from hinterland.runtime import materialize


def _select_place_name_keys(gazetteer: DataFrame) -> DataFrame:
    places = gazetteer.filter(
        is_populated_place() & is_located() & (F.trim("asciiname") != "")
    )
    return places.select(
        "geonameid", name_key("asciiname").alias("key"), *MEASURE_COLUMNS
    )


def find_near_duplicate_places(gazetteer: DataFrame, max_km: float = 1.0) -> DataFrame:
    """Find pairs of populated places within ``max_km`` whose ASCII names are within edit distance 1."""
    places = materialize(
        select_distinct_records(
            _select_place_name_keys(gazetteer), "key", "latitude", "longitude"
        )
    )
    discs = places.derive(places.frame.withColumn("extent_km", F.lit(max_km / 2)))
    return find_close_pairs(discs, max_km, alike="key").selectExpr(
        "one.geonameid",
        "other.geonameid AS other_id",
        "distance_km",
        "edits AS name_edits",
    )


def group_duplicate_places(gazetteer: DataFrame, max_km: float = 1.0) -> DataFrame:
    """Group near duplicates transitively and pick each group's most populous record as the survivor."""
    discs = _select_place_name_keys(gazetteer).withColumn("disc_km", F.lit(max_km / 2))
    duplicates = cluster_overlapping_discs(discs, alike="key").filter(
        F.isnotnull("component")
    )
    members = materialize(
        duplicates.select("geonameid", "population", "component").distinct()
    )
    group_aggs = {"survivor_id": max_by_size("geonameid"), "group_size": F.count("*")}
    return with_group_aggregates(members, ["component"], **group_aggs).select(
        "geonameid", *group_aggs
    )
