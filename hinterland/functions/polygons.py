"""Convert the corners of a shape made of map tiles into well-known text (WKT).

Each tile has weight +1 at its south-west and north-east corners and -1 at the other two. Summed
over a shape's tiles, interior corners cancel and the rest determine its boundary (O'Rourke, 1988).
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

Vertex = tuple[int, int]
Ring = list[Vertex]

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def corners_to_wkt(corners: Column) -> Column:
    """Convert a possibly empty array of ``[longitude, latitude, weight]`` corners to WKT."""

    @F.pandas_udf("string")
    def to_wkt_udf(shapes: pd.Series) -> pd.Series:
        return shapes.map(_trace_wkt)

    return to_wkt_udf(corners)


def trace_polygons(corners: Iterable[Sequence[int]]) -> list[list[Ring]]:
    """Return each polygon as an anticlockwise shell followed by its clockwise holes."""
    rings = list(
        _trace_rings(_build_edges([tuple(map(int, corner)) for corner in corners]))
    )
    polygons = [
        [ring] for ring in sorted(rings, key=_signed_area) if _signed_area(ring) > 0
    ]
    for hole in (ring for ring in rings if _signed_area(ring) < 0):
        x, y = min(hole)
        next(p for p in polygons if _contains_point(p[0], x - 0.5, y + 0.5)).append(
            hole
        )
    return polygons[::-1]


def _build_edges(corners: list[tuple[int, int, int]]) -> dict[Vertex, list[Vertex]]:
    """Build an adjacency list of axis-aligned edges, directed so the interior is on the left."""
    adjacency = defaultdict(list)
    for sort_key, forward_sign in ((lambda c: (c[1], c[0]), 1), (lambda c: c[:2], -1)):
        cumulative_weight = 0
        for corner, next_corner in pairwise(sorted(corners, key=sort_key)):
            cumulative_weight += corner[2]
            if cumulative_weight:
                start, end = (
                    (corner, next_corner)
                    if cumulative_weight == forward_sign
                    else (next_corner, corner)
                )
                adjacency[start[:2]].append(end[:2])
    return adjacency


def _trace_rings(adjacency: dict[Vertex, list[Vertex]]) -> Iterator[Ring]:
    """Traverse the edges, turning left where parts touch and closing a ring at each revisit."""
    for start in sorted(adjacency):
        path, path_index, previous = [start], {start: 0}, start
        while candidates := adjacency[current := path[-1]]:
            next_vertex = max(
                candidates,
                key=lambda vertex: _signed_area([previous, current, vertex, previous]),
            )
            candidates.remove(next_vertex)
            previous = current
            if next_vertex in path_index:
                yield [*path[path_index[next_vertex] :], next_vertex]
                while path[-1] != next_vertex:
                    del path_index[path.pop()]
            else:
                path_index[next_vertex] = len(path)
                path.append(next_vertex)


def _signed_area(ring: Ring) -> float:
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in pairwise(ring)) / 2


def _contains_point(ring: Ring, x: float, y: float) -> bool:
    crossings = sum(
        x1 > x and (y1 > y) != (y2 > y) for (x1, y1), (_, y2) in pairwise(ring)
    )
    return crossings % 2 == 1


def _trace_wkt(corners: Sequence[Sequence[float]]) -> str:
    """Trace polygons on coordinate ranks for exact arithmetic, then emit full-precision WKT."""
    if not len(corners):
        return "MULTIPOLYGON EMPTY"
    *axes, weights = np.vstack(corners).T
    (xs, x_ranks), (ys, y_ranks) = (
        np.unique(axis, return_inverse=True) for axis in axes
    )
    xs, ys = (
        [np.format_float_positional(v, trim="-") for v in values] for values in (xs, ys)
    )

    def format_list(items: Iterable[str]) -> str:
        return f"({', '.join(items)})"

    def format_ring(ring: Ring) -> str:
        return format_list(f"{xs[x_rank]} {ys[y_rank]}" for x_rank, y_rank in ring)

    polygons = trace_polygons(zip(x_ranks, y_ranks, weights))
    return "MULTIPOLYGON " + format_list(
        format_list(map(format_ring, rings)) for rings in polygons
    )
