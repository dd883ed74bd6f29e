"""Consolidate places CSV files from multiple providers into a single export."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hinterland.runtime import union_all
from hinterland.sources.places_csv import (
    FILE_ORDER_COLUMN,
    MissingColumnsError,
    read_place_rows,
    select_valid_places,
    write_places,
)

log = logging.getLogger(__name__)


def consolidate_places(
    spark: SparkSession, input_paths: Sequence[str], output_path: str
) -> Mapping[str, Sequence[str]]:
    """Deduplicate places by id and export them with their source ``file_name``.

    The first row per id is kept, ordered by file name and then line. Each file is parsed using its
    own header, and is rejected entirely if it lacks a required column. Return a mapping of rejected
    paths to their missing columns. If all files are rejected, raise ``ValueError`` and leave any
    existing export unchanged.
    """
    accepted, rejected = [], {}
    for path in input_paths:
        try:
            df = read_place_rows(spark, path)
        except MissingColumnsError as exc:
            log.warning("Refused: %s", exc)
            rejected[path] = exc.columns
        else:
            accepted.append(
                df.withColumn("file_name", F.lit(path.rstrip("/").split("/")[-1]))
            )
    if not accepted:
        raise ValueError("none of the sources is a usable places file")
    df = union_all(accepted).withColumn(
        FILE_ORDER_COLUMN, F.struct("file_name", FILE_ORDER_COLUMN)
    )
    write_places(select_valid_places(df), output_path)
    return rejected
