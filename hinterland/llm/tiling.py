"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from hinterland.llm.ragged import KarpRabin, lengths_to_offsets


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A token sequence that tracks which tokens are marked, i.e. already covered by a tile."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.marked = np.zeros(len(values), bool)
        self._hashing = KarpRabin(values)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every window of ``length`` unmarked tokens."""
        cumulative_marks = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return starts, self._hashing.hashes(starts, starts + length)

    def is_free(self, start: int, length: int) -> bool:
        return not self.marked[start : start + length].any()


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked tokens, down to ``min_match`` tokens.

    Tiles do not overlap in either sequence and may appear in any order in the text. Ties are broken
    by earliest position in the pattern, then in the text.
    """
    pattern_seq = _TokenSequence(pattern)
    text_seq = _TokenSequence(text)
    tiles = []
    longest = min(len(pattern), len(text))
    while longest >= min_match and (
        longest := _longest_match_length(pattern_seq, text_seq, min_match, longest)
    ):
        tiles += _mark_matches(pattern_seq, text_seq, longest)
        longest = min(longest - 1, int((~pattern_seq.marked).sum()))
    return tiles


def _longest_match_length(
    pattern: _TokenSequence, text: _TokenSequence, low: int, high: int
) -> int:
    """Binary search for the maximum length at which unmarked windows share a hash; 0 if none do."""
    best_length, length = 0, high
    while low <= high:
        if np.isin(pattern.free_windows(length)[1], text.free_windows(length)[1]).any():
            best_length, low = length, length + 1
        else:
            high = length - 1
        length = (low + high) // 2
    return best_length


def _mark_matches(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> list[Tile]:
    pattern_starts, pattern_hashes = pattern.free_windows(length)
    text_starts, text_hashes = text.free_windows(length)
    in_pattern = np.isin(text_hashes, pattern_hashes)
    text_starts_by_hash = defaultdict(deque)
    tiles = []
    for text_start, window_hash in zip(
        text_starts[in_pattern].tolist(), text_hashes[in_pattern].tolist()
    ):
        text_starts_by_hash[window_hash].append(text_start)
    for pattern_start, window_hash in zip(
        pattern_starts.tolist(), pattern_hashes.tolist()
    ):
        while text_starts_by_hash.get(window_hash) and pattern.is_free(
            pattern_start, length
        ):
            text_start = text_starts_by_hash[window_hash].popleft()
            pattern_slice = slice(pattern_start, pattern_start + length)
            text_slice = slice(text_start, text_start + length)
            if (
                text.is_free(text_start, length)
                and (pattern.values[pattern_slice] == text.values[text_slice]).all()
            ):
                pattern.marked[pattern_slice] = text.marked[text_slice] = True
                tiles.append(Tile(pattern_start, text_start, length))
    return tiles
