"""Final step of connected components, run once the contracted graph fits in a single task."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lowest_connected_nodes(edges: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each ``node`` of the edges ``(a, b)`` with its component's minimum node, ``leader``."""
    table = pa.Table.from_batches(edges)
    nodes, endpoints = np.unique(
        np.concatenate([table["a"], table["b"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "leader": nodes[parent]})
