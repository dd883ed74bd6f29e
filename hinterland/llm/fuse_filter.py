"""Binary fuse filters (Graf and Lemire, 2022): static membership tests at just over a byte per key.

Each key hashes to one slot in each of three consecutive segments, and those three bytes XOR to the
key's 8-bit fingerprint. There are no false negatives, and the false positive rate is 1 in 256.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from hinterland.llm.ragged import distinct, mix64

_SLOTS_PER_KEY = 3


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment_length: int
    table: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from unsigned 64-bit keys. Duplicate keys are allowed."""
        keys = distinct(keys)
        # Sizing parameters from the paper for the 3-wise variant.
        log_num_keys = math.log(max(len(keys), 2))
        segment_length = 1 << min(18, int(log_num_keys / math.log(3.33) + 2.25))
        capacity = len(keys) * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_num_keys)
        num_segments = max(_SLOTS_PER_KEY, math.ceil(capacity / segment_length))
        for seed in count():
            table_size = (num_segments + seed // 4) * segment_length
            slots, fingerprints = _compute_slots(keys, seed, segment_length, table_size)
            if (
                table := _solve_by_peeling(slots, fingerprints, table_size)
            ) is not None:
                return cls(seed, segment_length, table.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        slots, fingerprints = _compute_slots(
            keys, self.seed, self.segment_length, len(self.table)
        )
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.table, np.uint8)[slots], axis=1)
            == fingerprints
        )


def _compute_slots(
    keys: np.ndarray, seed: int, segment_length: int, table_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the three slot indices and the fingerprint of each key."""
    hashes = mix64(keys + np.uint64(seed))
    first_segment = (hashes >> np.uint64(8)) % np.uint64(
        table_size // segment_length - 2
    )
    segment_offsets = np.arange(_SLOTS_PER_KEY, dtype=np.uint64)
    slot_offsets = (
        mix64(hashes)[:, None] >> (segment_offsets * np.uint64(21))
    ) % np.uint64(segment_length)
    slots = (first_segment[:, None] + segment_offsets) * np.uint64(
        segment_length
    ) + slot_offsets
    return slots.astype(np.int64), hashes.astype(np.uint8)


def _solve_by_peeling(
    slots: np.ndarray, fingerprints: np.ndarray, table_size: int
) -> np.ndarray | None:
    """Repeatedly peel keys that occupy a singleton slot, then fill those slots in reverse order.

    Returns ``None`` if some keys cannot be peeled; the caller must then retry with another seed.
    """
    key_counts = np.zeros(table_size, np.int64)
    key_id_sums = np.zeros(table_size, np.int64)

    def update_slots(key_ids: np.ndarray, sign: int) -> np.ndarray:
        affected = slots[key_ids].ravel()
        np.add.at(key_counts, affected, sign)
        np.add.at(key_id_sums, affected, sign * np.repeat(key_ids, _SLOTS_PER_KEY))
        return affected[key_counts[affected] == 1]

    peel_order = []
    singletons = update_slots(np.arange(len(slots)), 1)
    while len(singletons):
        key_ids, first_indices = np.unique(key_id_sums[singletons], return_index=True)
        peel_order.append((key_ids, singletons[first_indices]))
        singletons = update_slots(key_ids, -1)
    if key_counts.any():
        return None

    table = np.zeros(table_size, np.uint8)
    for key_ids, assigned_slots in reversed(peel_order):
        table[assigned_slots] = fingerprints[key_ids] ^ np.bitwise_xor.reduce(
            table[slots[key_ids]], axis=1
        )
    return table
