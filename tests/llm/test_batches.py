"""Tests for the size limit on Arrow batches of text sent to Python workers."""

import pyarrow as pa
import pytest

from hinterland.llm.corpus import (
    BATCH_BYTES_CONFIG_KEY,
    LARGE_CHUNK_BYTES,
    limit_arrow_batch_size,
    map_texts,
)


@pytest.fixture(autouse=True)
def no_limit_set(spark):
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    yield
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)


def collect_batch_sizes(spark, num_rows: int, text_bytes: int) -> list[int]:
    def count_full_length_texts(chunk: pa.RecordBatch) -> dict:
        return {
            "rows": [sum(len(text) == text_bytes for text in chunk["text"].to_pylist())]
        }

    docs = spark.range(num_rows, numPartitions=1).selectExpr(
        f"rpad(id, {text_bytes}, 'a') AS text"
    )
    return [
        row.rows
        for row in map_texts(
            docs, count_full_length_texts, "rows long", 1 << 30
        ).collect()
    ]


def test_large_partition_is_split_into_small_batches(spark):
    batch_sizes = collect_batch_sizes(spark, 40, LARGE_CHUNK_BYTES // 8)
    assert sum(batch_sizes) == 40 and max(batch_sizes) <= 8


def test_oversized_text_is_not_split(spark):
    assert collect_batch_sizes(spark, 2, 2 * LARGE_CHUNK_BYTES) == [1, 1]


def test_existing_session_limit_is_preserved(spark):
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, "12345")
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "12345"
