"""Batch tokenization of texts using a Hugging Face ``tokenizers`` file."""

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from hinterland.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    to_arrow_strings,
    utf8_bytes,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# The split regex used by the byte-level pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Outside Latin, Greek and Cyrillic, splits may vary with each library's Unicode version.
_FALLBACK_CHAR_PATTERN = r"[^\x00-\x{04FF}]"
# tiktoken is slow or overflows its stack on much longer words or runs of spaces.
_MAX_FAST_PATH_WORD_LENGTH = 1_000
_SEPARATOR = "\uffff"
_ENCODE_BATCH_SIZE = 256


class Encoder:
    """Encodes texts to token ids. Special tokens are never added, and are parsed as plain text.

    The tokenizer file is read at construction, so executors don't need a copy. Plain byte-level BPE
    uses a fast path that produces identical ids: no token crosses the space before a word, so each
    distinct word in a batch is encoded once, with ``tiktoken`` applying the file's merges.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        self._definition = Path(path).read_text(encoding="utf-8")
        self._ranks = _byte_level_ranks(json.loads(self._definition))

    def encode(self, texts: pa.Array) -> Ragged:
        if self._ranks is None:
            return self._encode_any(texts)
        data = utf8_bytes(texts)
        boundaries = _find_word_boundaries(data)
        words = to_arrow_strings(Ragged(boundaries, data.values)).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices.to_numpy())
        return Ragged(
            ids.offsets[np.searchsorted(boundaries, data.offsets)], ids.values
        )

    def _encode_words(self, words: pa.Array) -> Ragged:
        needs_fallback = np.asarray(
            pc.match_substring_regex(words, _FALLBACK_CHAR_PATTERN)
        )
        needs_fallback |= (
            pc.binary_length(words).to_numpy() > _MAX_FAST_PATH_WORD_LENGTH
        )
        fast_ids = self._encode_settled(words.filter(~needs_fallback))
        if not needs_fallback.any():
            return fast_ids
        fallback_ids = self._encode_any(words.filter(needs_fallback))
        lengths = np.concatenate([fast_ids.lengths, fallback_ids.lengths])
        combined = Ragged(
            lengths_to_offsets(lengths),
            np.concatenate([fast_ids.values, fallback_ids.values]),
        )
        return combined.take(np.argsort(np.argsort(needs_fallback, kind="stable")))

    def _encode_settled(self, words: pa.Array) -> Ragged:
        joined = _SEPARATOR.join([*words.to_numpy(zero_copy_only=False), ""])
        ids = self._merger.encode_to_numpy(joined, allowed_special="all")
        is_separator = ids == self._merger.max_token_value
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        return Ragged(np.concatenate([[0], ends]), ids[~is_separator])

    def _encode_any(self, texts: pa.Array) -> Ragged:
        batches = (
            texts.slice(start, _ENCODE_BATCH_SIZE)
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
        )
        encode = self._tokenizer.encode_batch_fast
        encoded = (
            encode(batch.to_pylist(), add_special_tokens=False) for batch in batches
        )
        rows = [
            np.array(encoding.ids, np.uint32)
            for encoding in chain.from_iterable(encoded)
        ]
        return Ragged(
            lengths_to_offsets([len(row) for row in rows]), np.concatenate(rows)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        special_tokens = {_SEPARATOR: max(self._ranks.values()) + 1}
        return tiktoken.Encoding(
            "words",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=special_tokens,
        )


def _find_word_boundaries(data: Ragged) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces known to follow non-whitespace."""
    may_end_whitespace = np.zeros(256, bool)
    may_end_whitespace[
        [c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace()]
    ] = True
    spaces = np.flatnonzero(data.values == ord(" "))
    is_boundary = np.zeros(len(data.values) + 1, bool)
    is_boundary[spaces] = ~may_end_whitespace[data.values[spaces - 1]]
    is_boundary[data.offsets] = True
    return np.flatnonzero(is_boundary)


def _byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order; else return None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(model.get(option) for option in unsupported_options)
        and all(token["special"] for token in config.get("added_tokens", ()))
    )
    if not is_plain_bpe:
        return None

    # The file stores printable bytes as themselves and the rest as code points starting at U+0100.
    non_printable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = {byte: byte for byte in range(256) if byte not in non_printable}
    byte_decoder |= dict(enumerate(non_printable, 0x100))
    vocabulary = model["vocab"]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    if not vocabulary.keys() >= set(tokens) or merged_tokens != sorted(
        merged_tokens, key=vocabulary.get
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocabulary[token]
        for token in tokens
    }
