"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hinterland.runtime import (
    BROADCAST_BYTES,
    CELL_CAPACITY,
    INLINE_CITIES,
    ROWS_PER_TASK,
)
from hinterland.schemas import GAZETTEER_SCHEMA, PLACES_SCHEMA
from hinterland.sources.tables import TABLE_SCHEMAS

LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    BROADCAST_BYTES.key: 0,
    ROWS_PER_TASK.key: 40,
    CELL_CAPACITY.key: 1,
    INLINE_CITIES.key: 1,
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_record(
    geonameid: int, population=1000, latitude=0.0, longitude=0.0, **overrides
) -> dict:
    """Build a gazetteer record that defaults to a populated place (feature code PPL)."""
    name = overrides.get("name", f"Place {geonameid}")
    return {
        "geonameid": geonameid,
        "name": name,
        "asciiname": name,
        "population": population,
        "latitude": latitude,
        "longitude": longitude,
        "feature_class": "P",
        "feature_code": "PPL",
        **overrides,
    }


def make_places_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a places DataFrame from (geonameid, population, latitude, longitude) tuples."""
    return frame(spark, (make_record(*row) for row in rows), PLACES_SCHEMA)


def make_gazetteer_df(spark: SparkSession, *records: Mapping) -> DataFrame:
    return frame(spark, records, GAZETTEER_SCHEMA)


def index_by_id(df: DataFrame, key: str = "geonameid") -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def great_circle_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Compute the distance from the chord length, independently of the haversine formula."""
    chord = math.dist(on_sphere(lat1, lon1), on_sphere(lat2, lon2))
    return 2 * 6371 * math.asin(min(1.0, chord / 2))


def on_sphere(latitude: float, longitude: float) -> tuple[float, float, float]:
    phi = math.radians(latitude)
    lam = math.radians(longitude)
    return math.cos(phi) * math.cos(lam), math.cos(phi) * math.sin(lam), math.sin(phi)


def find_connected_components(edges: Iterable[tuple[int, int]]) -> set[frozenset[int]]:
    """Return the connected components of an undirected edge list as sets of nodes."""
    components: dict[int, frozenset[int]] = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def winding_number(rings: Iterable[list[tuple]], x: float, y: float) -> int:
    """Return 1 for a point inside a rectilinear polygon, or 0 outside it or in a clockwise hole."""
    edges = (edge for ring in rings for edge in pairwise(ring))
    return sum((y2 > y) - (y1 > y) for (x1, y1), (_, y2) in edges if x1 > x)


def dump_line(values: Mapping) -> str:
    return "\t".join(
        "" if values.get(n) is None else str(values[n]) for n in GAZETTEER_SCHEMA.names
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.6f}" for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
