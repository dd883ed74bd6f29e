"""Ragged NumPy arrays for vectorised work on the characters, words and hashes of an Arrow batch."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_PACKED_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class RowOffsets:
    """Row boundaries in a flat array: row ``i`` is the slice ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each element."""
        return self.spread(np.arange(len(self)))

    def spread(self, row_values: np.ndarray | pa.Array) -> np.ndarray:
        """Repeat each row's value once per element in that row."""
        return np.repeat(np.asarray(row_values), self.lengths)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per row; booleans count as 0 or 1."""
        totals = np.zeros(len(self), np.result_type(values, np.int64))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def runs(self, mask: np.ndarray) -> "Spans":
        """Return the maximal runs of true values in ``mask`` within each row."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(np.searchsorted(starts, self.offsets), starts, ends)

    def windows(self, size: int, whole_if_short: bool = False) -> "Spans":
        """Return all sliding windows of ``size`` elements within each row."""
        lengths = self.lengths
        counts = np.maximum(lengths - size + 1, (lengths > 0) & whole_if_short)
        starts = concat_ranges(self.offsets[:-1], counts)
        return Spans(
            lengths_to_offsets(counts),
            starts,
            starts + np.repeat(lengths.clip(max=size), counts),
        )


@dataclass(frozen=True)
class Spans(RowOffsets):
    """Per-row index ranges into another flat array. Ends are exclusive."""

    starts: np.ndarray
    ends: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return self.ends - self.starts


@dataclass(frozen=True)
class Ragged(RowOffsets):
    """Variable-length numeric rows, stored as flat values plus row offsets."""

    values: np.ndarray

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[indices]
        return Ragged(
            lengths_to_offsets(lengths),
            self.values[concat_ranges(self.offsets[indices], lengths)],
        )

    def previous(self, fill_value: int) -> "Ragged":
        """Lag the values by one within each row, with ``fill_value`` in the first position."""
        shifted = np.roll(self.values, 1)
        shifted[self.offsets[:-1][self.lengths > 0]] = fill_value
        return Ragged(self.offsets, shifted)

    def translate(
        self, func: Callable[[str], int], dtype: type = np.uint32
    ) -> "Ragged":
        """Map code points through ``func``, calling it once per distinct character."""
        counts = np.bincount(self.values)
        unique_codes = np.flatnonzero(counts)
        lookup = np.zeros(len(counts), dtype)
        lookup[unique_codes] = [func(chr(code)) for code in unique_codes]
        return Ragged(self.offsets, lookup.take(self.values))

    def hashes(self, spans: Spans) -> "Ragged":
        """Return a 64-bit hash of the values in each span."""
        return Ragged(
            spans.offsets, KarpRabin(self.values).hashes(spans.starts, spans.ends)
        )

    def shingles(self, size: int) -> "Ragged":
        """Hash every window of ``size`` consecutive values within each row."""
        return self.hashes(self.windows(size))


class KarpRabin:
    """Polynomial prefix sums for hashing any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(powers[:-1] * values, out=self._sums[1:])
        self._falling_powers = powers[::-1]
        self._scale = np.uint64(pow(_HASH_BASE, -len(values), 1 << 64))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        aligned = (self._sums[ends] - self._sums[starts]) * self._falling_powers[starts]
        return mix64(aligned * self._scale + (ends - starts).astype(np.uint64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ (values >> np.uint64(30))) * multiplier
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. At these sizes, sorting is faster than NumPy's hashing."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the UTF-8 bytes of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def code_points(texts: pa.Array) -> Ragged:
    utf32 = str(utf8_bytes(texts).values, "utf-8").encode("utf-32-le")
    return Ragged(
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
        np.frombuffer(utf32, "<u4"),
    )


def to_arrow_strings(data: Ragged) -> pa.Array:
    """Convert rows of UTF-8 bytes to an Arrow string array."""
    buffers = pa.py_buffer(data.offsets), pa.py_buffer(data.values)
    return pa.LargeStringArray.from_buffers(len(data), *buffers)


def pack_rows(rows: Ragged) -> pa.Array:
    """Serialise each row as one binary value of little-endian unsigned 32-bit integers."""
    data = rows.values.astype(_PACKED_DTYPE, copy=False).view(np.uint8)
    return to_arrow_strings(Ragged(rows.offsets * _PACKED_DTYPE.itemsize, data)).cast(
        pa.binary()
    )


def unpack_rows(packed: pa.Array) -> Ragged:
    data = utf8_bytes(packed)
    return Ragged(
        data.offsets // _PACKED_DTYPE.itemsize, data.values.view(_PACKED_DTYPE)
    )


def is_ascii_whitespace(codes: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, and tab through carriage return."""
    return (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))


def lower_case_words(texts: pa.Array) -> tuple[RowOffsets, Ragged]:
    """Lowercase A-Z and split on ASCII whitespace; return words per text and bytes per word."""
    data = utf8_bytes(pc.ascii_lower(texts))
    in_word = ~is_ascii_whitespace(data.values)
    words = data.runs(in_word)
    return words, Ragged(lengths_to_offsets(words.sizes), data.values[in_word])
