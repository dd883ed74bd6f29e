"""Jobs that grow catchments from stored places and write the results."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from hinterland.model import DEFAULT_MODEL, CatchmentModel
from hinterland.operators import reports
from hinterland.operators.cities import ListedCities
from hinterland.operators.cleaning import DISTRICT_KEY, clean_gazetteer
from hinterland.operators.growth import grow_catchments
from hinterland.runtime import create_small_dataframe
from hinterland.sources.places_csv import read_first_available, select_valid_places
from hinterland.sources.stored import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CatchmentResult:
    """The stored final hubs and points, the run status, and the top hub for each of four metrics."""

    hubs: DataFrame
    points: DataFrame
    status: Row
    leaders: list[Row]


def grow_and_store(
    places: DataFrame, output_path: str, model: CatchmentModel = DEFAULT_MODEL
) -> CatchmentResult:
    """Grow catchments and overwrite the ``hubs``, ``points``, ``leaders`` and ``status`` tables."""
    spark = places.sparkSession
    catchments = grow_catchments(places, model)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        table = StoredTable(spark, f"{output_path}/{name}")
        table.replace(df)
        return table.read()

    def write_report(name: str, report: DataFrame) -> list[Row]:
        rows = report.collect()
        StoredTable(spark, f"{output_path}/{name}").replace(
            create_small_dataframe(spark, rows, report.schema)
        )
        return rows

    hubs = write_table("hubs", catchments.hubs)
    points = write_table("points", reports.get_final_points(catchments))
    top_hubs = write_report("leaders", reports.get_top_hubs(hubs))
    (status,) = write_report(
        "status", reports.compute_stored_status(hubs, points, model.max_rounds)
    )

    if not status.hubs:
        log.warning("No place has %d people, so there are no hubs", model.threshold)
    elif status.converged:
        log.info(
            "Settled after %d rounds with %d points assigned",
            status.rounds,
            status.assigned,
        )
    else:
        log.warning("Stopped at the cap of %d rounds without settling", status.rounds)
    for hub in top_hubs:
        log.info("Top hub by %(metric)s: %(name)s (%(display)s)", hub.asDict())
    return CatchmentResult(hubs, points, status, top_hubs)


def grow_catchments_from_csv(
    spark: SparkSession,
    input_paths: Sequence[str],
    output_path: str,
    model: CatchmentModel = DEFAULT_MODEL,
    missing_ok: bool = False,
) -> CatchmentResult:
    """Grow catchments from the first places CSV that exists.

    If none exists, raise ``FileNotFoundError``, or write empty results when ``missing_ok`` is set.
    """
    source = read_first_available(spark, input_paths)
    if source.path is None and not missing_ok:
        raise FileNotFoundError(f"no places file at {', '.join(input_paths)}")
    return _store_and_grow(select_valid_places(source.rows), output_path, model)


def grow_catchments_from_gazetteer(
    gazetteer: DataFrame,
    cities: ListedCities,
    output_path: str,
    model: CatchmentModel = DEFAULT_MODEL,
    district_key: Sequence[str] = DISTRICT_KEY,
) -> CatchmentResult:
    """Clean a gazetteer, write it to the ``places`` table, and grow catchments from that table."""
    return _store_and_grow(
        clean_gazetteer(gazetteer, cities, district_key).distinct(), output_path, model
    )


def regrow_from_stored_places(
    spark: SparkSession, output_path: str, model: CatchmentModel = DEFAULT_MODEL
) -> CatchmentResult:
    """Recompute catchments from an existing ``places`` table, optionally with a different model."""
    return grow_and_store(
        _get_places_table(spark, output_path).read(), output_path, model
    )


def _get_places_table(spark: SparkSession, output_path: str) -> StoredTable:
    return StoredTable(spark, f"{output_path}/places")


def _store_and_grow(
    places: DataFrame, output_path: str, model: CatchmentModel
) -> CatchmentResult:
    table = _get_places_table(places.sparkSession, output_path)
    table.replace(places)
    return grow_and_store(table.read(), output_path, model)
