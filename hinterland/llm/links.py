"""Group texts into the connected components of their verified matches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.functions.components import lowest_connected_nodes
from hinterland.operators.graph import connected_components
from hinterland.operators.joins import join_lookup
from hinterland.runtime import materialize

EDGE_SCHEMA = "a long, b long"
MAX_BUFFERED_EDGES = 500_000


def reduce_to_spanning_edges(
    edges: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Reduce a task's edges to about one per node while preserving connectivity."""
    buffer, num_buffered = [], 0
    for src, dst in edges:
        buffer.append(pa.record_batch({"a": src, "b": dst}))
        num_buffered += len(src)
        if num_buffered >= MAX_BUFFERED_EDGES:
            yield from _to_star_edges(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield from _to_star_edges(buffer)


def _to_star_edges(edges: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in lowest_connected_nodes(edges):
        is_non_root = batch["node"].to_numpy() != batch["leader"].to_numpy()
        yield batch.filter(is_non_root).rename_columns(["a", "b"])


def label_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum ``first`` in its connected component.

    Each node represents ``copies`` equal texts. Nodes with a single copy and no edges are omitted.
    """
    components = materialize(connected_components(edges))
    grouped = materialize(
        nodes.join(components.join_side, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .select("node", "first", F.coalesce("component", "node").alias("component"))
    )
    labels = grouped.frame.groupBy("component").agg(F.min("first").alias("first"))
    members = grouped.derive(grouped.frame.drop("first"))
    return join_lookup(members, grouped.derive(labels), ["component"]).select(
        "node", "first"
    )
