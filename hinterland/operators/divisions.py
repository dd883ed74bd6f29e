"""Resolve the administrative hierarchy from the admin codes in a gazetteer dump."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns
from hinterland.operators.joins import join_lookup

DIVISION_CLASS = "A"
DIVISION_CODES = ("ADM1", "ADM2", "ADM3", "ADM4")
PATH_COLUMNS = (
    "country_code",
    "admin1_code",
    "admin2_code",
    "admin3_code",
    "admin4_code",
)
UNKNOWN_PROVINCE = "00"


def link_admin_divisions(gazetteer: DataFrame) -> DataFrame:
    """Link each record to the deepest named division that contains it, and count its ``ancestors``.

    The join key at level n is a path of the country code and the first n admin codes. Divisions are
    deduplicated by path, keeping the lowest id, and only have ancestors at levels above their own.
    Levels without a division are skipped, and duplicate rows are counted once.
    """
    code_position = F.array_position(
        F.lit(list(DIVISION_CODES)), F.col("feature_code")
    ).cast("int")
    own_level = F.when(
        (F.col("feature_class") == DIVISION_CLASS) & (code_position > 0), code_position
    )
    division = F.struct(
        *alias_columns(
            parent_level=own_level, parent_id="geonameid", parent_name="name"
        )
    )
    divisions = (
        gazetteer.filter(F.col("feature_code").isin(*DIVISION_CODES))
        .select(*alias_columns(path=_admin_path(own_level), division=division))
        .filter("path IS NOT NULL")
        .groupBy("path")
        .agg(F.min("division").alias("division"))
    )

    levels = range(1, len(DIVISION_CODES) + 1)
    paths = [
        F.when(F.isnull(own_level) | (own_level > n), _admin_path(F.lit(n)))
        for n in levels
    ]
    ancestor_paths = gazetteer.select(
        "geonameid", F.explode_outer(F.array_compact(F.array(*paths)))
    )
    # Count distinct levels with a bitmask so that duplicate rows do not inflate the count.
    ancestor_count = F.expr(
        "coalesce(bit_count(bit_or(shiftleft(1, division.parent_level))), 0)"
    )
    return (
        join_lookup(
            ancestor_paths.toDF("geonameid", "path"), divisions, ["path"], "left"
        )
        .groupBy("geonameid")
        .agg(*alias_columns(ancestors=ancestor_count, lowest=F.max("division")))
        .select("geonameid", "ancestors", "lowest.*")
        .select("geonameid", "ancestors", "parent_id", "parent_name", "parent_level")
    )


def _admin_path(level: Column) -> Column:
    """Return the country and admin codes down to ``level``, or null if any of them is unknown."""
    codes = F.slice(F.array(*PATH_COLUMNS), 1, level + 1)
    return F.when(
        ~F.exists(codes, F.isnull) & (F.col("admin1_code") != UNKNOWN_PROVINCE), codes
    )
