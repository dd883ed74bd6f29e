"""Tests that tokenization and sequence packing preserve each document's tokens exactly."""

import os
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hinterland.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_documents,
    pack_pieces,
)
from hinterland.llm.tokens import DEFAULT_TOKENIZER_FILE, Encoder
from hinterland.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    normalize_rows,
    generate_text,
)

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1f",
    "'s",
    "'ll",
    "à",
    "the",
    "7",
]
PIECES = (
    st.sampled_from(FRAGMENTS)
    | st.text(st.characters(max_codepoint=0x4FF), max_size=3)
    | st.text(max_size=2)
)


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder()


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids = encoder.encode(pa.array(texts))
    return [ids.row(i).tolist() for i in range(len(texts))]


@settings(deadline=None, max_examples=200)
@given(texts=st.lists(st.lists(PIECES).map("".join), min_size=1, max_size=4))
def test_encoder_matches_reference_tokenizer(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == [ids_of(text) for text in texts]


def test_encoder_matches_tokenizer_on_full_vocabulary_and_common_characters(
    encoder, ids_of
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = tokenizer.decode_batch(
        [[token_id] for token_id in range(tokenizer.get_vocab_size())]
    )
    texts += [f"a{c}b 1{c}2 .{c}. {c} {c}{c} " for c in map(chr, range(0x500))]
    assert encode_texts(encoder, texts) == [ids_of(text) for text in texts]


def test_encoder_handles_very_long_words_and_whitespace_runs(encoder, ids_of):
    texts = ["ab" * 100_000, f"before{' ' * 1_100_000}after"]
    assert encode_texts(encoder, texts) == [ids_of(text) for text in texts]


def test_encoder_falls_back_to_full_text_encoding_for_other_tokenizer_types():
    path = get_tokenizer_path("word_bpe_49k.json")
    text = "Lower case,  and no   spaces"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode_texts(Encoder(path), [text, ""]) == [expected, []]


def reference_bin_packing(sizes: list[int], capacity: int) -> list[Counter]:
    remaining, bins = sorted(sizes, reverse=True), []
    while remaining:
        current_bin, skipped = [], []
        for size in remaining:
            (current_bin if sum(current_bin) + size <= capacity else skipped).append(
                size
            )
        pairs = [
            p
            for p in combinations(skipped[::-1], 2)
            if current_bin[-1] < sum(p) <= capacity - sum(current_bin[:-1])
        ]
        if pairs:
            current_bin[-1:] = max(pairs, key=lambda pair: (sum(pair), pair))
        remaining = sorted(
            (Counter(remaining) - Counter(current_bin)).elements(), reverse=True
        )
        bins.append(Counter(current_bin))
    return bins


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_packing_matches_reference_bin_packing(sizes):
    planned_bins = [
        pattern
        for pattern, count in best_two_fit(Counter(sizes), 20)
        for _ in range(count)
    ]
    assert planned_bins == reference_bin_packing(sizes, 20)


def test_best_two_fit_replaces_smallest_piece_with_better_fitting_pair():
    assert next(best_two_fit({5: 1, 4: 1, 3: 1, 2: 1}, 10)) == (Counter([5, 3, 2]), 1)


def test_packed_sequences_contain_all_tokens_without_gaps(spark, ids_of, large_scale):
    rows = [(n, generate_text(n, n % 70)) for n in range(150)] + [
        (200, " a" * 63),
        (201, " a" * 64),
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack_documents(make_corpus_df(spark, rows), end_id=2, capacity=64)
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    expected = []
    for doc_id, text in normalize_rows(rows):
        ids = np.array([*ids_of(text), 2], "<u4")
        for piece_index, end in enumerate(range(len(ids) % 64 or 64, len(ids) + 1, 64)):
            start = max(0, end - 64)
            expected.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    assert sorted(row[:5] for row in pieces) == sorted(expected)

    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        max(sequence_lengths.values()) <= 64
        and len(sequence_lengths) <= sequence_lengths.total() / 64 + 6
    )


def test_pack_pieces_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    schema = (
        "doc_id long, piece int, length long, size string, rank string, offset string"
    )
    pieces_df = create_small_dataframe(
        spark, [(1, 0, 3, "a", "b", "old"), (2, 0, 5, "c", "d", "old")], schema
    )
    assert sorted(pack_pieces(pieces_df, 8).collect()) == [
        (1, 0, 3, "a", "b", 0, 5),
        (2, 0, 5, "c", "d", 0, 0),
    ]
    with pytest.raises(ValueError, match="length"):
        pack_pieces(pieces_df, 4)
