"""Command line for the batch jobs, the ingest stream and the ready-made queries."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hinterland import schemas
from hinterland.model import DEFAULT_MODEL, CatchmentModel
from hinterland.operators.cities import ListedCities
from hinterland.operators.cleaning import DISTRICT_KEY, GLOBAL_DISTRICT_KEY
from hinterland.plans import catchments, ingest
from hinterland.plans.consolidation import consolidate_places
from hinterland.plans.quality_gate import run_quality_gate
from hinterland.plans.sync import GazetteerStore
from hinterland.queries.catalog import all_queries
from hinterland.runtime import create_small_dataframe
from hinterland.sources.gazetteer_text import (
    read_gazetteer_lines,
    stream_gazetteer_lines,
)
from hinterland.sources.stored import StoredTable
from hinterland.streaming.cleaning import ingest_inhabited

log = logging.getLogger(__name__)

CHECKS_FAILED, BAD_INPUT = 1, 2


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("hinterland").setLevel(logging.INFO)
    try:
        return options.run(options) or 0
    except (FileNotFoundError, ValueError) as problem:
        log.error("%s", problem)
        return BAD_INPUT


def _ingest(options: Namespace) -> None:
    """Store raw gazetteer files as a typed table, partitioned by country."""
    ingest.ingest_gazetteer(_get_spark_session(), options.source, options.target)


def _screen(options: Namespace) -> None:
    """Split raw gazetteer lines into an accepted table and a quarantine."""
    ingest.validate_and_store_lines(
        read_gazetteer_lines(_get_spark_session(), options.source), options.target
    )


def _clean(options: Namespace) -> None:
    """Clean raw gazetteer files, and export the places as CSV."""
    paths = options.source, options.target
    ingest.export_clean_places(
        _get_spark_session(), *paths, _load_listed_cities(options), options.district
    )


def _consolidate(options: Namespace) -> None:
    """Merge the places files of several senders, each read by its header, into one CSV export."""
    consolidate_places(_get_spark_session(), options.sources, options.target)


def _validate(options: Namespace) -> int:
    """Clean raw gazetteer files and check the result; the exit status is 1 if a check fails."""
    verdict = run_quality_gate(
        _get_spark_session(),
        options.source,
        _load_listed_cities(options),
        options.district,
    )
    verdict.results.show(truncate=False)
    return CHECKS_FAILED if verdict.passed is False else 0


def _grow(options: Namespace) -> None:
    """Grow catchments from a places CSV, and store hubs, points, status and leaders."""
    sources = [options.source, *options.fallback]
    model = _model(options)
    catchments.grow_catchments_from_csv(
        _get_spark_session(), sources, options.target, model
    )


def _build(options: Namespace) -> None:
    """Clean a typed gazetteer, store the places, and grow catchments from them."""
    model = _model(options)
    gazetteer = _table(options.source, schemas.GAZETTEER_SCHEMA)
    catchments.grow_catchments_from_gazetteer(
        gazetteer, _load_listed_cities(options), options.target, model, options.district
    )


def _regrow(options: Namespace) -> None:
    """Grow again from the places that grow or build stored, without loading or cleaning."""
    model = _model(options)
    catchments.regrow_from_stored_places(_get_spark_session(), options.target, model)


def _sync(options: Namespace) -> None:
    """Merge a delivery of changes and deletes into a stored gazetteer."""
    store = GazetteerStore(_get_spark_session(), options.target)
    if options.snapshot and not store.exists():
        store.load_snapshot(_table(options.snapshot, schemas.GAZETTEER_SCHEMA))
    store.merge(
        _table(options.changes, schemas.GAZETTEER_CHANGES_SCHEMA),
        _table(options.deletes, schemas.GAZETTEER_DELETES_SCHEMA),
    )


def _watch(options: Namespace) -> None:
    """Append the inhabited places of raw files that arrive in a folder, each exactly once."""
    job = ingest_inhabited(
        stream_gazetteer_lines(_get_spark_session(), options.source), options.target
    )
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()


def _query(options: Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    if options.name not in all_queries():
        raise ValueError(
            f"no query is named {options.name}; the list command shows them all"
        )
    result = all_queries()[options.name](_get_spark_session(), options.folder)
    if options.target:
        StoredTable(_get_spark_session(), options.target).replace(result)
    else:
        result.show(truncate=40)


def _list(_options: Namespace) -> None:
    """Show the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:32}{query.__doc__}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="hinterland", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Namespace], int | None], *positionals: str
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in positionals:
            added.add_argument(name)
        return added

    command(_ingest, "source", "target")
    command(_screen, "source", "target")
    clean = command(_clean, "source", "target")
    command(_consolidate, "target").add_argument("--sources", nargs="+", required=True)
    validate = command(_validate, "source")
    grow = command(_grow, "source", "target")
    build = command(_build, "source", "target")
    regrow = command(_regrow, "target")
    sync = command(_sync, "target")
    watch = command(_watch, "source", "target")
    query = command(_query, "name", "folder")
    command(_list)

    for cleans in (clean, validate, build):
        cleans.add_argument(
            "--cities",
            required=True,
            help="a .csv or Parquet table of city_name and alias",
        )
        cleans.add_argument(
            "--by-country",
            dest="district",
            action="store_const",
            const=GLOBAL_DISTRICT_KEY,
            default=DISTRICT_KEY,
            help="keep equal district codes of different provinces and countries apart",
        )
    for grows in (grow, build, regrow):
        for flag, default, meaning in (
            ("--threshold", DEFAULT_MODEL.threshold, "least population of a hub"),
            ("--min-km", DEFAULT_MODEL.min_km, "least reach"),
            ("--max-km", DEFAULT_MODEL.max_km, "greatest reach"),
            ("--max-rounds", DEFAULT_MODEL.max_rounds, "most rounds of growth"),
        ):
            grows.add_argument(flag, type=type(default), default=default, help=meaning)
    grow.add_argument(
        "--fallback", nargs="+", default=[], help="tried in turn if source is absent"
    )
    sync.add_argument(
        "--snapshot", help="typed gazetteer to start from, if nothing is stored yet"
    )
    sync.add_argument("--changes", help="Parquet table of modifications")
    sync.add_argument("--deletes", help="Parquet table of deletions")
    watch.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    query.add_argument(
        "--target", help="store the result here instead of showing its first rows"
    )
    return parser


def _get_spark_session() -> SparkSession:
    """The running session, or a new one that serves no web page."""
    builder = SparkSession.builder.appName("hinterland").config(
        "spark.ui.enabled", "false"
    )
    return builder.getOrCreate()


def _model(options: Namespace) -> CatchmentModel:
    return CatchmentModel(
        options.threshold, options.min_km, options.max_km, options.max_rounds
    )


def _load_listed_cities(options: Namespace) -> ListedCities:
    if options.cities.endswith(".csv"):
        return ListedCities(
            _get_spark_session().read.csv(
                options.cities, schemas.LISTED_CITIES_SCHEMA, header=True
            )
        )
    return ListedCities(_table(options.cities, schemas.LISTED_CITIES_SCHEMA))


def _table(path: str | None, schema: StructType) -> DataFrame:
    """Read what another command stored, or else plain Parquet; no path gives no rows."""
    spark = _get_spark_session()
    if path is None:
        return create_small_dataframe(spark, [], schema)
    for stored in (
        GazetteerStore(spark, path),
        StoredTable(spark, path, schema=schema),
    ):
        if stored.exists():
            return stored.read()
    return spark.read.schema(schema).parquet(path)
