"""Enrich gazetteer records using spatial joins to nearby records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns
from hinterland.model import DEFAULT_MODEL, CatchmentModel
from hinterland.operators.assignment import best_hubs, select_hub_positions
from hinterland.operators.cleaning import (
    MEASURE_COLUMNS,
    select_distinct_records,
    filter_inhabited,
    filter_landmarks,
)
from hinterland.operators.nearest import find_best_sites
from hinterland.operators.spatial import as_sites
from hinterland.runtime import materialize


def select_gazetteer_hubs(
    gazetteer: DataFrame, model: CatchmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Select the inhabited records of a raw gazetteer that are large enough to be hubs."""
    return select_hub_positions(
        select_distinct_records(filter_inhabited(gazetteer), *MEASURE_COLUMNS), model
    )


def count_features_per_catchment(
    gazetteer: DataFrame, model: CatchmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Assign hotels, lakes and other landmarks to their best hub, and count them by class."""
    landmarks = select_distinct_records(
        filter_landmarks(gazetteer), "feature_class", "latitude", "longitude"
    )
    return (
        best_hubs(landmarks, select_gazetteer_hubs(gazetteer, model), model)
        .groupBy("metro_id", "feature_class")
        .agg(
            *alias_columns(features=F.count("*"), mean_distance_km=F.avg("distance_km"))
        )
    )


def find_nearest_inhabited_place(
    gazetteer: DataFrame, max_km: float = 5.0
) -> DataFrame:
    """Return each landmark's nearest inhabited place within ``max_km``, or nulls if there is none."""
    landmarks = select_distinct_records(
        filter_landmarks(gazetteer), "latitude", "longitude"
    )
    places = as_sites(filter_inhabited(gazetteer), max_km, place_name="name")
    nearest = find_best_sites(
        materialize(landmarks), places, max_km, keep_unmatched=True
    )
    return nearest.select(
        "geonameid", *alias_columns(place_id="site_id"), "place_name", "distance_km"
    )


def fill_missing_admin_code(gazetteer: DataFrame, max_km: float = 10.0) -> DataFrame:
    """Impute a district code for inhabited records that lack one and would otherwise bypass cleaning.

    The donor is the nearest record of any class that has a code, in the same country and within ``max_km``.
    """
    location_columns = ("country_code", "latitude", "longitude")
    has_code = F.isnotnull("admin2_code")
    missing_code = select_distinct_records(
        filter_inhabited(gazetteer).filter(~has_code), *location_columns
    )
    donors = as_sites(gazetteer.filter(has_code), max_km, "country_code", "admin2_code")
    nearest = find_best_sites(
        materialize(missing_code),
        donors,
        max_km,
        by=["country_code"],
        keep_unmatched=True,
    )
    return nearest.select(
        "geonameid", *alias_columns(donor_id="site_id"), "admin2_code", "distance_km"
    )
