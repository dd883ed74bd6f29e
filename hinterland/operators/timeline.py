"""Point-in-time catchments for historical dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.model import DEFAULT_MODEL, CatchmentModel
from hinterland.operators.changes import filter_as_of, build_record_history
from hinterland.operators.cities import ListedCities
from hinterland.operators.cleaning import (
    CLEANING_COLUMNS,
    DISTRICT_KEY,
    MEASURE_COLUMNS,
    clean_gazetteer,
    filter_inhabited,
)
from hinterland.operators.growth import Catchments, grow_catchments
from hinterland.runtime import materialize


def grow_catchments_as_of(
    gazetteer: DataFrame,
    events: DataFrame,
    cities: ListedCities,
    as_of_dates: Sequence[date],
    model: CatchmentModel = DEFAULT_MODEL,
) -> Catchments:
    """Clean the end-of-day gazetteer snapshot for each of ``as_of_dates`` and grow catchments.

    Intended for a small number of dates. All dates share one cleaning pass and one growth run,
    with ``day`` included in every key.
    """
    history = build_record_history(
        filter_inhabited(gazetteer), events, CLEANING_COLUMNS[1:]
    )
    versions = materialize(filter_inhabited(history), columnar=True).frame
    day_col = F.explode(F.lit(sorted(set(as_of_dates))).cast("array<date>"))
    snapshots = filter_as_of(versions.withColumn("day", day_col), F.col("day"))
    cleaned = clean_gazetteer(snapshots, cities, ["day", *DISTRICT_KEY])
    places = materialize(
        cleaned.select("day", "geonameid", "name", *MEASURE_COLUMNS), columnar=True
    )
    return grow_catchments(places.frame, model, by=["day"])
