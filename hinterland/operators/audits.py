"""Data quality reports on the effects of gazetteer cleaning and on inputs that could break it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hinterland.functions.columns import (
    alias_columns,
    max_by_size,
    size_sort_key,
    total,
)
from hinterland.functions.geo import (
    vector_to_lat_lon,
    haversine_km,
    is_located,
    to_unit_vector,
)
from hinterland.functions.numbers import nan_to_null
from hinterland.operators.cities import ListedCities
from hinterland.operators.cleaning import (
    DISTRICT_KEY,
    GLOBAL_DISTRICT_KEY,
    select_distinct_records,
    filter_inhabited,
    select_district_anchors,
    is_inhabited,
    project_places,
    is_unsuppressed,
    with_anchor_id,
)
from hinterland.operators.joins import join_lookup
from hinterland.operators.ordering import compute_group_medians
from hinterland.runtime import materialize


def find_suppressed_places(
    gazetteer: DataFrame,
    cities: ListedCities,
    district_key: Sequence[str] = DISTRICT_KEY,
) -> DataFrame:
    """Return inhabited records suppressed by an anchor. A smaller or distant anchor is suspect."""
    inhabited = filter_inhabited(gazetteer)
    anchors = select_district_anchors(cities.candidates(inhabited), district_key)
    with_anchors = join_lookup(
        project_places(inhabited, *district_key), anchors, district_key
    )
    comparison_cols = alias_columns(
        larger_than_anchor=F.col("population") > F.col("anchor_population"),
        distance_km=haversine_km("latitude", "longitude", "anchor_lat", "anchor_lon"),
    )
    return select_distinct_records(
        with_anchors.filter(~is_unsuppressed()),
        "name",
        "population",
        *district_key,
        "anchor_id",
        *comparison_cols,
    )


def compute_cleaning_funnel(
    gazetteer: DataFrame,
    cities: ListedCities,
    district_key: Sequence[str] = DISTRICT_KEY,
) -> DataFrame:
    """Count the records remaining after each cleaning stage, per country."""
    anchors = select_district_anchors(
        cities.candidates(filter_inhabited(gazetteer)), district_key
    )
    places = project_places(gazetteer, "country_code", *district_key).drop("name")
    has_coordinates = F.isnotnull(nan_to_null("latitude")) & F.isnotnull(
        nan_to_null("longitude")
    )
    stages = {
        "inhabited": is_inhabited(),
        "unsuppressed": is_inhabited() & is_unsuppressed(),
        "clean": is_inhabited() & is_unsuppressed() & has_coordinates,
    }
    records = (
        with_anchor_id(places, anchors, district_key)
        .groupBy("geonameid", "country_code", "population", *alias_columns(**stages))
        .count()
    )
    return records.groupBy("country_code").agg(
        *alias_columns(raw_rows=F.sum("count"), records=F.count("*")),
        *(F.count_if(stage).alias(stage) for stage in stages),
        total(F.when(F.col("clean"), F.col("population"))).alias("clean_pop"),
    )


def compute_listed_city_coverage(
    gazetteer: DataFrame, cities: ListedCities
) -> DataFrame:
    """Count the inhabited records matching each listed city, to find missing or ambiguous ones."""
    match_types = {
        "by_name": "name",
        "by_ascii": "asciiname",
        "by_alias": "alternatenames",
    }
    record_cols = ("geonameid", "population", "admin2_code")
    inhabited = filter_inhabited(gazetteer).select(*record_cols, *match_types.values())
    per_record = (
        cities.matches(inhabited)
        .groupBy("city_name", *record_cols)
        .agg(
            *(
                F.bool_or(F.col("matched_column") == c).alias(match_type)
                for match_type, c in match_types.items()
            )
        )
    )
    per_city = per_record.groupBy("city_name").agg(
        *(F.count_if(match_type).alias(match_type) for match_type in match_types),
        F.count("*").alias("matches"),
        F.count_distinct("admin2_code").alias("districts"),
        max_by_size("geonameid").alias("largest_id"),
    )
    coverage = cities.frame.select("city_name").join(per_city, "city_name", "left")
    return coverage.fillna(0, [*match_types, "matches", "districts"])


def get_top_listed_places(
    places: DataFrame,
    cities: ListedCities,
    k: int = 10,
    district_key: Sequence[str] = DISTRICT_KEY,
    copies_once: bool = False,
) -> DataFrame:
    """Return the ``k`` most populous rows whose ``name`` is listed, ranked by ``rank_no``.

    Set ``copies_once`` to deduplicate rows before ranking. This shuffles only the listed rows.
    """
    columns = ("geonameid", "name", *district_key, "population")
    listed = cities.flag_names(places).filter("is_listed").select(*columns)
    sort_cols = (
        size_sort_key().desc(),
        *map(F.asc_nulls_last, district_key),
        F.col("name"),
    )
    top_k = (listed.distinct() if copies_once else listed).orderBy(*sort_cols).limit(k)
    return top_k.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("rank_no"), *columns
    )


def anchor_conflicts(
    places: DataFrame,
    cities: ListedCities,
    k: int = 10,
    district_key: Sequence[str] = DISTRICT_KEY,
    copies_once: bool = False,
) -> DataFrame:
    """For each :func:`get_top_listed_places` row, count same-district rows with a different id.

    Counts should be zero after cleaning. Rows from other districts are dropped before any shuffle.
    """
    top_k = materialize(
        get_top_listed_places(places, cities, k, district_key, copies_once)
    )
    other_places = places.select(*district_key, F.col("geonameid").alias("other_id"))
    counts = (
        join_lookup(other_places, top_k, district_key)
        .filter(F.col("other_id") != F.col("geonameid"))
        .groupBy("rank_no")
        .agg(
            (F.count_distinct if copies_once else F.count)("other_id").alias(
                "conflicts"
            )
        )
    )
    return top_k.frame.join(top_k.derive(counts).join_side, "rank_no", "left").fillna(
        0, ["conflicts"]
    )


def find_coordinate_outliers(
    gazetteer: DataFrame, max_km: float = 250.0, min_records: int = 3
) -> DataFrame:
    """Return records more than ``max_km`` from their district's centre, e.g. swapped coordinates.

    The centre is the per-axis median of the records' unit vectors, which is robust to outliers.
    """
    axes = ("x", "y", "z")
    valid_df = gazetteer.filter(is_located()).dropna(subset=list(GLOBAL_DISTRICT_KEY))
    records = materialize(
        select_distinct_records(valid_df, *GLOBAL_DISTRICT_KEY, "latitude", "longitude")
    ).frame
    vectors = records.select(
        *GLOBAL_DISTRICT_KEY, *alias_columns(**dict(zip(axes, to_unit_vector())))
    )
    centre_lat, centre_lon = vector_to_lat_lon(*axes)
    centres = (
        compute_group_medians(vectors, GLOBAL_DISTRICT_KEY, axes)
        .filter(F.col("group_size") >= min_records)
        .filter("x != 0 OR y != 0 OR z != 0")
        .select(
            *GLOBAL_DISTRICT_KEY,
            *alias_columns(centre_lat=centre_lat, centre_lon=centre_lon),
        )
    )
    distance = haversine_km("latitude", "longitude", "centre_lat", "centre_lon")
    return (
        join_lookup(records, centres, GLOBAL_DISTRICT_KEY)
        .select("geonameid", *GLOBAL_DISTRICT_KEY, distance.alias("distance_km"))
        .filter(F.col("distance_km") > max_km)
    )
