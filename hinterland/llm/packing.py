"""Pack documents into training sequences by best-two-fit (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest pieces that fit. Its smallest piece is then
replaced by two unpacked pieces if that leaves less unused capacity.

Pieces of equal length are interchangeable, so the packing plan for the whole corpus is computed
from the length histogram, whose size depends only on the capacity. Spark then ranks the pieces of
each length and joins them to their slots. The result is independent of the input partitioning.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hinterland.llm.corpus import LARGE_CHUNK_BYTES, select_documents, map_texts
from hinterland.llm.ragged import Ragged, lengths_to_offsets, pack_rows, concat_ranges
from hinterland.llm.tokens import Encoder
from hinterland.runtime import ROWS_PER_TASK, materialize, create_small_dataframe

# Encoding allocates temporary arrays over twenty times the size of the chunk.
_ENCODING_CHUNK_BYTES = LARGE_CHUNK_BYTES // 2
_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_SLOT_SCHEMA = "size long, first_rank long, end_rank long, in_each long, first_sequence long, at long"


def pack_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = 1024,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return the rows of ``cut_documents`` with their assigned ``sequence_id`` and ``offset``."""
    return pack_pieces(cut_documents(docs, end_id, capacity, tokenizer_path), capacity)


def cut_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = 1024,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Only documents that exceed the capacity are split, and only the first piece may be short. Each
    row has ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, encoded as little-endian
    unsigned 32-bit integers. Null or empty text yields only the end token. Duplicate rows produce
    duplicate pieces; rows with a null ID and extra columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder = Encoder(tokenizer_path)

    def tokenize_and_split(chunk: pa.RecordBatch) -> dict:
        tokens = encoder.encode(chunk["text"])
        token_ids = np.insert(tokens.values, tokens.offsets[1:], end_id)
        token_counts = tokens.lengths + 1
        piece_counts = -(-token_counts // capacity)
        piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        end = (
            np.repeat(token_counts - (piece_counts - 1) * capacity, piece_counts)
            + piece_index * capacity
        )
        length = end.clip(max=capacity)
        return {
            "doc_id": np.repeat(chunk["doc_id"].to_numpy(), piece_counts),
            "piece": piece_index,
            "start": end - length,
            "length": length,
            "ids": pack_rows(Ragged(lengths_to_offsets(length), token_ids)),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(
        select_documents(docs), tokenize_and_split, schema, _ENCODING_CHUNK_BYTES
    )


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and have no gaps. Existing placement columns are overwritten and
    all other columns are preserved. Pieces of equal length are assigned in a deterministic order.
    """
    spark = pieces.sparkSession
    materialized = materialize(pieces.drop(*_PLACEMENT_COLUMNS), columnar=True).frame
    size = F.when(F.col("length").between(1, capacity), F.col("length").cast("long"))
    histogram = dict(materialized.groupBy(size).count().collect())
    if None in histogram:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    rows = materialized.select(F.struct("*").alias("row"), size.alias("size"))
    ranked = _rank_within_size(rows, histogram)
    slots = create_small_dataframe(
        spark, list(_plan_slots(histogram, capacity)), _SLOT_SCHEMA
    )
    assigned = ranked.join(F.broadcast(slots), "size").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV in_each AS sequence_id",
        "at + (rank - first_rank) % in_each * size AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, next) -> concat(joined, next)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and how many sequences in a row use it.

    A pattern repeats until too few pieces of one of its lengths remain, so the number of patterns
    scales with the capacity rather than the number of pieces.
    """
    available = np.zeros(capacity + 1, np.int64)
    available[list(histogram)] = list(histogram.values())
    while available.any():
        remaining = available.copy()
        greedy_pattern = Counter()
        free_space = capacity
        while len(fitting_sizes := np.flatnonzero(remaining[: free_space + 1])):
            size = int(fitting_sizes[-1])
            greedy_pattern[size] = min(int(remaining[size]), free_space // size)
            remaining[size] -= greedy_pattern[size]
            free_space -= size * greedy_pattern[size]

        pattern, smallest = greedy_pattern, min(greedy_pattern)
        if pair := _find_best_pair(remaining, smallest + 1, smallest + free_space):
            pattern = greedy_pattern - Counter([smallest]) + Counter(pair)
        required = greedy_pattern | pattern
        repeats = 1 + min(
            int(available[size] - required[size]) // n for size, n in pattern.items()
        )
        available[list(pattern)] -= repeats * np.array(list(pattern.values()))
        yield pattern, repeats


def _find_best_pair(
    available: np.ndarray, min_sum: int, max_sum: int
) -> tuple[int, ...]:
    """Return the two available lengths with the largest sum in range, or an empty tuple.

    Ties go to the pair with the smallest difference.
    """
    sizes = np.flatnonzero(available[:max_sum])
    smaller = sizes[sizes <= max_sum // 2]
    larger = sizes[np.searchsorted(sizes, max_sum - smaller, side="right") - 1]
    is_valid = (smaller + larger >= min_sum) & (
        (smaller < larger) | (available[smaller] > 1)
    )
    pairs = zip(smaller[is_valid].tolist(), larger[is_valid].tolist())
    return max(pairs, key=lambda pair: (sum(pair), pair), default=())


def _plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Yield one slot row per length in each pattern, with the range of piece ranks it receives."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for size, count in sorted(pattern.items(), reverse=True):
            yield size, next_rank[size], next_rank[
                size
            ] + count * repeats, count, sequence_id, offset
            next_rank[size] += count * repeats
            offset += count * size
        sequence_id += repeats


def _rank_within_size(rows: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the rows of each size from 0, salting frequent sizes into slices to avoid skew."""
    spark = rows.sparkSession
    rows_per_partition = sum(histogram.values()) // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_slice = max(1, min(ROWS_PER_TASK.get(spark), rows_per_partition))
    slice_counts = [
        (size, -(-count // rows_per_slice)) for size, count in histogram.items()
    ]
    salted = rows.join(
        F.broadcast(
            create_small_dataframe(spark, slice_counts, "size long, slices long")
        ),
        "size",
    )
    salted = salted.withColumn(
        "slice", F.expr("pmod(xxhash64(row.doc_id, row.piece), slices)")
    )

    offset_sql = "sum(count) OVER (PARTITION BY size ORDER BY slice) - count AS before"
    slice_offsets = (
        salted.groupBy("size", "slice").count().selectExpr("size", "slice", offset_sql)
    )
    slice_window = Window.partitionBy("size", "slice").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = F.col("before") + F.row_number().over(slice_window) - 1
    joined = salted.join(materialize(slice_offsets).join_side, ["size", "slice"])
    return joined.select("row", "size", rank.alias("rank"))
