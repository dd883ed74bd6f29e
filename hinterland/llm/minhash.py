"""MinHash LSH over word shingles, with exact Jaccard verification of candidate pairs."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hinterland.llm.ragged import Ragged, Spans, code_points, distinct, mix64

# Number of incidence matrix columns multiplied at a time.
_BLOCK_SIZE = 2048


@dataclass(frozen=True)
class LshBanding:
    """LSH bands sized so a pair at the Jaccard ``threshold`` collides with probability ``recall``."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    rows_per_band: int = 4

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie strictly between 0 and 1")

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(1 - self.recall, 1 - self.threshold**self.rows_per_band)
        )

    def shingles(self, words: Ragged) -> Ragged:
        return words.hashes(words.windows(self.shingle_words, whole_if_short=True))

    def buckets(self, words: Ragged) -> np.ndarray:
        """Return each row's bucket key in every band. Each row must contain at least one word."""
        shingles = self.shingles(words)
        hashes = shingles.values.astype(np.uint32)
        starts = shingles.offsets[:-1]
        seeds = mix64(
            np.arange(1, self.bands * self.rows_per_band + 1, dtype=np.uint64)
        )
        multipliers = (seeds.astype(np.uint32) | np.uint32(1)).reshape(
            self.rows_per_band, -1
        )
        keys = seeds[: self.bands, None]
        for row in multipliers:
            min_hashes = [
                np.minimum.reduceat(hashes * multiplier, starts) for multiplier in row
            ]
            keys = mix64(keys + np.array(min_hashes))
        return keys.T.view(np.int64)

    def similar_pairs(self, shingles: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs whose shingle sets have a Jaccard similarity of at least the threshold."""
        num_rows = len(shingles)
        shingle_ids = np.unique(shingles.values, return_inverse=True)[1]
        columns, rows = np.divmod(
            distinct(shingle_ids * num_rows + shingles.owners), num_rows
        )
        set_sizes = np.bincount(rows, minlength=num_rows)

        # Only shingles that occur in multiple rows can contribute to an intersection.
        is_shared = np.bincount(columns) > 1
        rows = rows[is_shared[columns]]
        columns = columns[is_shared[columns]]
        columns = np.cumsum(is_shared)[columns] - 1
        intersections = np.zeros((num_rows, num_rows), np.float32)
        for block_start in range(0, is_shared.sum(), _BLOCK_SIZE):
            entries = slice(
                *np.searchsorted(columns, [block_start, block_start + _BLOCK_SIZE])
            )
            block = np.zeros(
                (num_rows, columns[entries][-1] - block_start + 1), np.float32
            )
            block[rows[entries], columns[entries] - block_start] = 1
            intersections += block @ block.T

        left, right = np.nonzero(
            np.triu(intersections >= np.floor(self.threshold * set_sizes), 1)
        )
        overlap = intersections[left, right].astype(np.int64)
        is_similar = (
            overlap / (set_sizes[left] + set_sizes[right] - overlap) >= self.threshold
        )
        return left[is_similar], right[is_similar]


def tokenize_lower_case(texts: pa.Array) -> tuple[Ragged, Spans]:
    """Return the texts' lowercased code points and the spans of their whitespace-delimited words."""
    chars = code_points(texts).translate(_normalise_char)
    return chars, chars.runs((chars.values != ord(" ")) & (chars.values != ord("\n")))


def _normalise_char(character: str) -> int:
    return ord(
        " " if character.isspace() and character != "\n" else character.lower()[0]
    )
