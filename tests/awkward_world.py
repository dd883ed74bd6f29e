"""Generate a small edge-case dataset. All test data here is synthetic, including malformed lines.

It covers towns near the poles and across the antimeridian, a skewed district with a third of all
rows, many places with identical coordinates, exact ties, negative populations, and every kind of
missing value.
"""

import csv
import io
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from hinterland.schemas import (
    GAZETTEER_SCHEMA,
    LINES_SCHEMA,
    PLACE_COLUMNS,
    SCENARIOS_SCHEMA,
)
from hinterland.sources.tables import TABLE_SCHEMAS
from tests.support import make_arrow_table

CLUSTER_CENTRES = [
    (89.9, 0.0),
    (-12.0, 179.95),
    (0.0, 0.0),
    (48.0, 11.0),
    (-89.95, 40.0),
]
CAPITAL = (48.0, 12.5)
NAMES = [
    "Aby",
    "Abby",
    "Abyy",
    "aby ",
    "Oby",
    "Öby",
    "Nord Aby",
    "",
    '"Ek',
    "Ek, Lo",
    "a\\",
    "𐌲𐌰",
]
CITY_ALIASES = {
    "Köping": None,
    "Stad": "Stad",
    "Borg": "Burgh of Borg",
    "Nowhere": None,
}
MALFORMED_NUMBERS = [
    "",
    "NaN",
    "abc",
    "1,5",
    "1e3",
    "12.0",
    " 7",
    "+8",
    "9" * 20,
    "0x1F",
    "1d",
    "٣",
]
SCENARIO_ROWS = [
    (3, "usual", 200_000, 10.0, 90.0, 19),
    (1, "reversed", 200_000, 60.0, 30.0, 19),
    (4, "one look", 200_000, 10.0, 90.0, 1),
    (5, "two looks", 50_000, 1.0, 150.0, 2),
    (6, "no hubs", 10**12, 10.0, 90.0, 19),
    (7, "no reach", 200_000, 0.0, 90.0, 19),
    (8, None, 200_000, 10.0, 90.0, 0),
]
START_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def write_edge_case_dataset(data_dir: Path, seed: int = 1, size: int = 600) -> None:
    rng = random.Random(seed)
    ids = rng.sample(range(1, 10 * size), size)
    records = _add_duplicates(
        rng, [_random_record(rng, geonameid) for geonameid in ids]
    )
    changed_ids = [
        *ids[: size // 4],
        *[ids[0]] * (size // 8),
        *range(10 * size, 10 * size + 10),
    ]
    deletes = [_random_change(rng, 0, changed_ids) for _ in range(size // 8)]
    tables = {
        "gazetteer": records,
        "places": [_random_record(rng, geonameid) for geonameid in ids],
        "gazetteer_changes": _add_duplicates(
            rng, [_random_change(rng, i, changed_ids) for i in range(size)]
        ),
        "gazetteer_deletes": _add_duplicates(rng, deletes),
        "place_updates": _add_duplicates(
            rng, [_random_update(rng, i, changed_ids) for i in range(size // 2)]
        ),
        "gazetteer_lines": _add_line_numbers(
            rng, [_make_dump_line(rng, record) for record in records]
        ),
        "place_lines": _add_line_numbers(
            rng,
            [_make_csv_line(rng, _random_record(rng, rng.choice(ids))) for _ in ids],
        ),
        "listed_cities": [
            {"city_name": name, "alias": alias} for name, alias in CITY_ALIASES.items()
        ],
        "scenarios": [dict(zip(SCENARIOS_SCHEMA.names, row)) for row in SCENARIO_ROWS],
    }
    write_tables(data_dir, tables)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> None:
    """Write all input tables as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )


def _random_record(rng: random.Random, geonameid: int) -> dict:
    in_capital = rng.random() < 1 / 3
    latitude, longitude = _random_position(rng, in_capital)
    name = rng.choice(list(CITY_ALIASES)[:3] if rng.random() < 0.03 else NAMES)
    point_populations = [
        rng.randint(1, 30_000),
        rng.choice([0, -1, -5000, 100, 100, 20_000, 199_999]),
    ]
    hub_populations = [200_000, 200_000, rng.randint(200_000, 900_000), 2_000_000]
    alternate_names = [None] * 30 + [
        "",
        " Aby ,,ABY",
        "Аби,Oby",
        "Old Stadt",
        "The Burgh of Borg",
    ]
    is_hub = not in_capital and rng.random() < 0.06
    values = {
        "name": name,
        "asciiname": rng.choice([name, name, rng.choice(NAMES)]),
        "alternatenames": rng.choice(alternate_names),
        "latitude": latitude,
        "longitude": longitude,
        "feature_class": rng.choice("PPPPPPPPSHAp"),
        "feature_code": rng.choice(["PPL"] * 6 + ["PPLA", "PPLC", "PPLX", "ppl"]),
        "country_code": "AA" if in_capital else rng.choice(["AA", "BB", "07"]),
        "admin1_code": "01" if in_capital else rng.choice(["01", "1"]),
        "admin2_code": (
            "0017" if in_capital else rng.choice(["17", *map(str, range(100, 140))])
        ),
        "population": (
            rng.choice(hub_populations)
            if is_hub
            else point_populations[rng.random() < 0.25]
        ),
        "elevation": rng.randint(-5, 900),
    }
    return {"geonameid": geonameid} | {
        k: v for k, v in values.items() if rng.random() > 0.03
    }


def _random_position(rng: random.Random, in_capital: bool) -> tuple[float, float]:
    latitude, longitude = CAPITAL if in_capital else rng.choice(CLUSTER_CENTRES)
    jitter = rng.choice(
        [0.0, 0.005, 0.06, 0.06] if in_capital else [0.0, 0.2, 0.9, 0.9, 0.9, 1.4]
    )
    latitude = round(latitude + rng.uniform(-jitter, jitter), 5)
    longitude_scale = 90 if abs(latitude) > 88 else 0.3
    longitude = round(longitude + rng.uniform(-jitter, jitter) * longitude_scale, 5)
    corrupt_positions = [
        (math.nan, longitude),
        (latitude, math.inf),
        (longitude + 0.123, latitude),
    ]
    return (
        rng.choice(corrupt_positions) if rng.random() < 0.03 else (latitude, longitude)
    )


def _random_change(rng: random.Random, change_id: int, ids: list[int]) -> dict:
    day = rng.randrange(5)
    return _random_record(rng, rng.choice(ids)) | {
        "change_id": change_id * 1000,
        "file_date": date(2025, 3, 1 + day),
        "received_at": START_TIME
        + timedelta(days=day, hours=rng.choice([20, 30, 47.999, 48, 200])),
    }


def _random_update(rng: random.Random, update_id: int, ids: list[int]) -> dict:
    values = {k: v for k, v in _random_record(rng, 0).items() if rng.random() < 0.4}
    updated_at = START_TIME + timedelta(days=rng.randrange(3))
    return values | {
        "geonameid": rng.choice(ids),
        "update_id": update_id,
        "updated_at": updated_at,
    }


def _fields(rng: random.Random, record: dict, columns: list[str]) -> list[str]:
    fields = [str(record.get(column, "")) for column in columns]
    if rng.random() < 0.1:
        column = rng.choice(["geonameid", "population", "latitude"])
        fields[columns.index(column)] = rng.choice(MALFORMED_NUMBERS)
    malformed_rows = [
        [],
        fields[: rng.randrange(len(fields))],
        [*fields, "surplus"],
        columns,
    ]
    return rng.choice(malformed_rows) if rng.random() < 0.06 else fields


def _make_dump_line(rng: random.Random, record: dict) -> tuple[str, str]:
    line = "\t".join(_fields(rng, record, GAZETTEER_SCHEMA.names)) or rng.choice(
        ["", " \t "]
    )
    return f"{record.get('country_code', 'no-country')}.txt", line


def _make_csv_line(rng: random.Random, record: dict) -> tuple[str, str]:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        _fields(rng, record, list(PLACE_COLUMNS))
    )
    return rng.choice(["places.csv"] * 3 + ["fallback.csv"]), buffer.getvalue()


def _add_line_numbers(rng: random.Random, lines: list[tuple[str, str]]) -> list[dict]:
    rows = [
        dict(zip(LINES_SCHEMA.names, (line_no, *line)))
        for line_no, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(with_duplicates, len(with_duplicates))
