"""Pairwise hub coverage overlap, computed for one bounded tile of points and hubs."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OVERLAP_TOTALS_SCHEMA = (
    "metro_id long, other_id long, common_towns long, common_pop long"
)
_MATMUL_BATCH_SIZE = 2048


def common_totals(points: pa.Table, hubs: pa.Table) -> pa.Table:
    """Compute the count and population of points covered by both hubs of each side 0/side 1 pair.

    Positions are unit vectors (``x``, ``y``, ``z``). A hub covers a point if their dot product is
    at least its ``least_cosine``. The totals are two matrix products over the point-by-hub
    indicator matrix. If side 1 has no hubs, the side 0 hubs are paired with each other.
    """
    left_mask = hubs["side"].to_numpy() == 0
    right_mask = left_mask if left_mask.all() else ~left_mask
    counts, populations = np.zeros((2, left_mask.sum(), right_mask.sum()), np.int64)
    for start in range(0, len(points), _MATMUL_BATCH_SIZE):
        batch = points.slice(start, _MATMUL_BATCH_SIZE)
        coverage = (
            _stack_vectors(batch) @ _stack_vectors(hubs).T
            >= hubs["least_cosine"].to_numpy()
        ) * 1.0
        left_coverage = coverage[:, left_mask].T
        right_coverage = coverage[:, right_mask]
        counts += (left_coverage @ right_coverage).astype(np.int64)
        populations += (
            left_coverage * batch["population"].to_numpy() @ right_coverage
        ).astype(np.int64)

    pairs = np.nonzero(np.triu(counts, 1) if left_mask.all() else counts)
    hub_ids = hubs["site_id"].to_numpy()
    min_ids, max_ids = np.sort(
        [hub_ids[left_mask][pairs[0]], hub_ids[right_mask][pairs[1]]], axis=0
    )
    column_names = ["metro_id", "other_id", "common_towns", "common_pop"]
    return pa.table([min_ids, max_ids, counts[pairs], populations[pairs]], column_names)


def _stack_vectors(table: pa.Table) -> np.ndarray:
    return np.column_stack([table[axis].to_numpy() for axis in "xyz"])
