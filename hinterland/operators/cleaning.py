"""Clean a raw gazetteer into a table of places.

A gazetteer lists many neighbourhoods of a large city as separate towns, alongside the city itself.
Keeping both would double-count the city's population. Cleaning selects each district's *anchor*,
the most populous listed city in it, and drops all other records in that district.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hinterland.functions.columns import ColumnOrName, alias_columns, max_by_size
from hinterland.functions.numbers import parse_decimal, parse_truncated
from hinterland.operators.cities import ListedCities
from hinterland.operators.joins import join_lookup
from hinterland.runtime import materialize
from hinterland.schemas import PLACE_COLUMNS

# Feature codes of inhabited settlements: general places, administrative seats, capitals,
# localities and farm villages. Excludes city sections (PPLX) and abandoned places.
INHABITED_CODES = ("PPL", "PPLA", "PPLA2", "PPLA3", "PPLA4", "PPLC", "PPLL", "PPLF")
POPULATED_CLASS = "P"
SECTION_CODE = "PPLX"

# Feature classes that are neither populated places nor administrative areas.
LANDMARK_CLASSES = ("H", "L", "R", "S", "T", "U", "V")

# District codes are not globally unique, so DISTRICT_KEY only suits single-country data.
DISTRICT_KEY = ("admin2_code",)
GLOBAL_DISTRICT_KEY = ("country_code", "admin1_code", "admin2_code")

# Gazetteer columns required for cleaning, in addition to the district key.
CLEANING_COLUMNS = (*PLACE_COLUMNS, "asciiname", "alternatenames")
MEASURE_COLUMNS = ("population", "latitude", "longitude")


def is_populated_place() -> Column:
    """True for any populated place, including city sections and abandoned places."""
    return F.col("feature_class") == POPULATED_CLASS


def is_settlement() -> Column:
    """True for villages, towns and cities, whether or not their population is known."""
    return is_populated_place() & F.col("feature_code").isin(*INHABITED_CODES)


def is_inhabited() -> Column:
    """True for settlements with a positive population."""
    return is_settlement() & (F.col("population") > 0)


def filter_inhabited(df: DataFrame) -> DataFrame:
    """Filter to inhabited places. Rows with a null class, code or population are dropped."""
    return df.filter(is_inhabited())


def filter_landmarks(df: DataFrame) -> DataFrame:
    """Filter to landmarks such as lakes, hotels, roads and peaks."""
    return df.filter(F.col("feature_class").isin(*LANDMARK_CLASSES))


def select_distinct_records(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``geonameid`` and ``columns`` and deduplicate, assuming rows with one id are identical.

    Projecting first keeps long text columns out of the shuffle.
    """
    return df.select("geonameid", *columns).distinct()


def drop_duplicate_records(df: DataFrame) -> DataFrame:
    """Like :func:`select_distinct_records`, but for full rows that are wide and cheap to rescan.

    When few ids are duplicated, only the id column and the rows with those ids are shuffled.
    """
    duplicate_ids = materialize(
        df.groupBy("geonameid").count().filter("count > 1").drop("count")
    )
    if not duplicate_ids.fits_broadcast:
        return df.distinct()
    duplicates = df.join(duplicate_ids.join_side, "geonameid", "left_semi")
    return df.join(duplicate_ids.join_side, "geonameid", "left_anti").unionByName(
        duplicates.distinct()
    )


def project_places(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the place columns, followed by any ``extra_columns``."""
    return df.select(*dict.fromkeys((*PLACE_COLUMNS, *extra_columns)))


def as_places(
    df: DataFrame,
    identifier: ColumnOrName,
    weight: ColumnOrName,
    latitude: ColumnOrName = "latitude",
    longitude: ColumnOrName = "longitude",
    name: ColumnOrName = "name",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Map weighted points, such as stores or depots, to the schema the operators expect."""
    columns = alias_columns(
        geonameid=identifier,
        name=name,
        population=weight,
        latitude=latitude,
        longitude=longitude,
    )
    return coerce_numeric(df.select(*columns, *keep))


def coerce_numeric(
    df: DataFrame,
    integer_columns: Sequence[str] = ("population",),
    decimal_columns: Sequence[str] = ("latitude", "longitude"),
) -> DataFrame:
    """Parse columns of any type as numbers. Non-numeric text, NaN and infinity become null."""
    parsers = dict.fromkeys(integer_columns, parse_truncated) | dict.fromkeys(
        decimal_columns, parse_decimal
    )
    return df.withColumns(
        {name: parse(F.col(name).cast("string")) for name, parse in parsers.items()}
    )


def drop_incomplete(
    df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``."""
    return df.dropna(subset=list(columns))


def dedup_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key. Spark limits a hot key to one row per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def select_district_anchors(
    candidates: DataFrame, district: Sequence[str] = DISTRICT_KEY
) -> DataFrame:
    """Return the most populous candidate and the ``candidates`` row count for each district.

    Ties are broken by lowest id. Candidates with a null code form a group that never matches in a join.
    """
    anchor_columns = alias_columns(
        anchor_id="geonameid",
        anchor_name="name",
        anchor_population="population",
        anchor_lat="latitude",
        anchor_lon="longitude",
    )
    return (
        candidates.groupBy(*district)
        .agg(
            *alias_columns(
                anchor=max_by_size(F.struct(*anchor_columns)), candidates=F.count("*")
            )
        )
        .select(*district, "anchor.*", "candidates")
    )


def with_anchor_id(
    df: DataFrame, anchors: DataFrame, district: Sequence[str] = DISTRICT_KEY
) -> DataFrame:
    """Add the ``anchor_id`` of each record's district, or null if the district has no anchor."""
    return join_lookup(df, anchors.select(*district, "anchor_id"), district, "left")


def is_unsuppressed(anchor_id: str = "anchor_id") -> Column:
    """True if the row is an anchor or its district has no anchor."""
    return F.isnull(anchor_id) | F.col("geonameid").eqNullSafe(F.col(anchor_id))


def suppress_non_anchors(
    inhabited: DataFrame, cities: ListedCities, district: Sequence[str] = DISTRICT_KEY
) -> DataFrame:
    """In each district that has an anchor, keep only the anchor.

    Cities are matched by name only, so a village named like a listed city suppresses even its
    larger neighbours. Use :func:`hinterland.operators.audits.find_suppressed_places` to audit this.
    """
    anchors = select_district_anchors(cities.candidates(inhabited), district)
    places = project_places(inhabited, *district)
    return (
        with_anchor_id(places, anchors, district)
        .filter(is_unsuppressed())
        .select(*places.columns)
    )


def clean_gazetteer(
    gazetteer: DataFrame, cities: ListedCities, district: Sequence[str] = DISTRICT_KEY
) -> DataFrame:
    """Filter to inhabited places, then drop listed cities' neighbourhoods and rows without coordinates.

    Coordinates are checked last, so an anchor without them still suppresses the rest of its district.
    Duplicate rows are preserved.
    """
    return drop_incomplete(
        suppress_non_anchors(filter_inhabited(gazetteer), cities, district)
    )
