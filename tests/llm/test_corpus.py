"""Tests for the helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
import pytest

from hinterland.llm import tally as tallies
from hinterland.llm.corpus import (
    split_batches,
    select_documents,
    collect_most_frequent,
    rebatch_by_key,
)
from hinterland.llm.ragged import Ragged, pack_rows, unpack_rows, utf8_bytes
from hinterland.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    normalize_rows,
    generate_text,
)


@pytest.mark.parametrize("cells_per_part", [tallies.CELLS_PER_PART, 1])
def test_count_matrix_is_exact_regardless_of_flush_frequency(
    spark, monkeypatch, cells_per_part
):
    monkeypatch.setattr(tallies, "CELLS_PER_PART", cells_per_part)
    rows = [(n, generate_text(n, 50_000)) for n in range(5)] + EDGE_CASE_ROWS
    all_bytes = np.frombuffer(
        "".join(text for _, text in normalize_rows(rows)).encode(), np.uint8
    )
    expected = np.bincount(3 * all_bytes.astype(int), minlength=3 * 1001).reshape(
        1001, 3
    )

    def get_cell_indices(batch: pa.RecordBatch) -> np.ndarray:
        return 3 * utf8_bytes(batch["text"]).values.astype(int)

    docs = select_documents(make_corpus_df(spark, rows))
    assert (
        tallies.aggregate_count_matrix(docs, "text", get_cell_indices, (1001, 3))
        == expected
    ).all()
    totals = tallies.aggregate_count_matrix(
        docs, "text", get_cell_indices, (1001, 3), lambda counts: 1 + counts[:, :1]
    )
    assert (totals == 1 + expected[:, :1]).all()


@pytest.mark.parametrize("most", [0, 1, 4, 100])
def test_collect_most_frequent_sorts_by_count_and_breaks_ties_by_key(spark, most):
    rows = [("a", 900), ("b", 7), ("c", 5), ("d", 5), ("e", 5), ("f", 1)]
    top_rows = collect_most_frequent(
        create_small_dataframe(spark, rows[::-1], "word string, count long"),
        most,
        "word",
    )
    assert [tuple(row.values()) for row in top_rows.to_pylist()] == rows[:most]


def test_split_batches_limits_chunk_size_without_splitting_texts():
    batch = pa.record_batch({"text": ["a" * 100] * 50 + ["b" * 5_000] + [""] * 50})
    chunks = list(split_batches([batch, batch.slice(0, 0)], "text", 1_000))
    assert pa.concat_batches(chunks) == batch and max(map(len, chunks)) <= 16


def test_rebatch_by_key_keeps_each_group_in_one_batch():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2, 2], [2, 2], [2, 3], [4])
    ]
    assert [batch["key"].tolist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2] * 5,
        [3, 4],
    ]


def test_packed_rows_round_trip_from_sliced_array():
    packed = pack_rows(Ragged(np.array([0, 2, 2, 3]), np.array([1, 2, 2**32 - 1])))
    rows = unpack_rows(packed[1:])
    assert packed[0].as_py() == bytes([1, 0, 0, 0, 2, 0, 0, 0])
    assert [rows.row(i).tolist() for i in range(len(rows))] == [[], [2**32 - 1]]
