"""Aggregate corpus-wide counts into a fixed-size matrix.

Each task pre-aggregates its own rows, so it shuffles a cell once regardless of its frequency. The
matrix is shuffled in blocks of a few rows, and one task sums each block's partial counts as they
stream in.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hinterland.llm.corpus import Batches, split_batches

BLOCK_CELLS = 4096
MIN_BLOCKS = 256
MAX_WIDTH = np.iinfo(np.int16).max
CELLS_PER_PART = np.iinfo(np.int32).max

_PARTIAL_COUNTS_SCHEMA = "block long, cells array<short>, counts array<int>"


def aggregate_count_matrix(
    rows: DataFrame,
    size_col: str,
    get_cell_indices: Callable[
        [pa.RecordBatch], np.ndarray | tuple[np.ndarray, np.ndarray]
    ],
    shape: tuple[int, int],
    summarize: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Build a count matrix of the given ``shape`` from ``rows``, in batches sized by ``size_col``.

    ``get_cell_indices`` returns row-major cell indices, optionally with weights, which may be
    negative. ``summarize`` maps fully aggregated matrix rows to the same number of integer rows.
    It runs on the executors, so the raw counts never need to be collected to the driver.
    """
    height, width = shape
    if width > MAX_WIDTH:
        raise ValueError(f"a table can be {MAX_WIDTH} cells wide at most")
    rows_per_block = max(1, min(height // MIN_BLOCKS, BLOCK_CELLS // width))
    cells_per_block = rows_per_block * width

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(height * width, np.int32)
        buffered_weight = 0
        for cells in map(get_cell_indices, split_batches(batches, size_col)):
            cells, weights = cells if isinstance(cells, tuple) else (cells, np.int32(1))
            batch_weight = int(np.abs(weights).sum()) if weights.ndim else len(cells)
            if buffered_weight + batch_weight > CELLS_PER_PART:
                yield _to_sparse_blocks(counts, cells_per_block)
                counts[:] = buffered_weight = 0
            np.add.at(counts, cells, weights)
            buffered_weight += batch_weight
        yield _to_sparse_blocks(counts, cells_per_block)

    def merge_partial_counts(
        partials: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(cells_per_block, np.int64)
        for partial in partials:
            cells, counts = (
                partial[name].flatten().to_numpy() for name in ("cells", "counts")
            )
            np.add.at(totals, cells, counts.astype(np.int64))
        block_values = summarize(totals.reshape(rows_per_block, width))
        yield pa.record_batch(
            {"block": partial["block"][:1], "lines": [block_values.ravel()]}
        )

    grouped = rows.mapInArrow(count_partition, _PARTIAL_COUNTS_SCHEMA).groupBy("block")
    aggregated = grouped.applyInArrow(
        merge_partial_counts, "block long, lines array<long>"
    ).toArrow()
    empty_block = summarize(np.zeros((rows_per_block, width), np.int64))
    matrix = np.tile(empty_block, (-(-height // rows_per_block), 1, 1))
    for batch in aggregated.to_batches():
        block_values = batch["lines"].flatten().to_numpy()
        matrix[batch["block"].to_numpy()] = block_values.reshape(-1, *empty_block.shape)
    return matrix.reshape(-1, empty_block.shape[1])[:height]


def _to_sparse_blocks(counts: np.ndarray, cells_per_block: int) -> pa.RecordBatch:
    nonzero = np.flatnonzero(counts != 0)
    blocks, cells = np.divmod(nonzero, cells_per_block)
    offsets = np.append(np.flatnonzero(np.diff(blocks, prepend=-1)), len(nonzero))
    list_arrays = (
        pa.ListArray.from_arrays(offsets, x)
        for x in (cells.astype(np.int16), counts[nonzero])
    )
    return pa.record_batch(
        [blocks[offsets[:-1]], *list_arrays], ["block", "cells", "counts"]
    )
