"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import zlib
from collections.abc import Iterable, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import find_connected_components

Row = tuple[int | None, str | None]

WORDS = [
    "".join(parts)
    for parts in product("bdklmnst", "aeiou", ("n", "rä", "lo", "sté", ""), "aeo")
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "node",
    "score",
    "label",
    "count",
    "digest",
    "start",
    "row",
    "spans",
    "words",
    "item",
)


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(words)
    )


EDGE_CASE_ROWS: list[Row] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "ÉCOLE Straße İstanbul 東京 😀 x y \x00 nul <|endoftext|> it's  two"),
    (9005, generate_text(9005, 40_000)),
    (9006, "the same row twice"),
    (9006, "the same row twice"),
    (-9007, "123 456 !!!"),
    (None, "a row without an id"),
]


def make_corpus_df(
    spark: SparkSession, rows: Sequence[Row], **extra_columns: Sequence[str | None]
) -> DataFrame:
    """Build a corpus over a few partitions, with extra columns to expose name collisions."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def make_labels_df(
    spark: SparkSession, column: str, labels: dict[int, int | None]
) -> DataFrame:
    ids = pa.array(list(labels), pa.int64())
    values = pa.array(list(labels.values()), pa.int32())
    return spark.createDataFrame(pa.table({"doc_id": ids, column: values}))


def normalize_rows(rows: Iterable[Row]) -> list[tuple[int, str]]:
    """Drop rows with a null id and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def assert_one_row_per_doc(result: Sequence, rows: Iterable[Row]) -> None:
    assert sorted(row.doc_id for row in result) == sorted(
        doc_id for doc_id, _ in normalize_rows(rows)
    )


def split_ascii_words(text: str) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def compute_component_ids(edges: Iterable[tuple]) -> dict:
    return {
        node: min(component)
        for component in find_connected_components(edges)
        for node in component
    }
