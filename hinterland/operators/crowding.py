"""Handle spatial skew by recursively subdividing grid cells that hold too many rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hinterland.operators import grid
from hinterland.operators.grid import CELL, TOLERANCE_KM
from hinterland.operators.joins import join_lookup
from hinterland.runtime import CELL_CAPACITY, Measured, materialize

SUBCELL = "_part"
SPLITS_PER_AXIS = 4

# Each level costs several passes, so only add one when a cell exceeds this multiple of its capacity.
MAX_OVERFLOW_FACTOR = 8
# Rows count as concentrated when the ratio of distinct positions to rows is below this threshold.
CONCENTRATION_THRESHOLD = 0.8


def crowded_cells(
    rows: Measured, cell_columns: Sequence[str], overflow: int = MAX_OVERFLOW_FACTOR
) -> Measured | None:
    """Return the cells that hold too many rows for a pairwise comparison with every probe row.

    Returns None unless at least one cell exceeds ``overflow`` times the cell capacity.
    """
    capacity = CELL_CAPACITY.get(rows.frame.sparkSession)
    if rows.rows <= capacity * overflow:
        return None
    counts = rows.frame.groupBy(*cell_columns).agg(F.count("*").alias("_rows"))
    return _find_overfull_cells(
        _materialize_cell_counts(counts.filter(F.col("_rows") > capacity)),
        cell_columns,
        overflow,
    )


@dataclass(frozen=True)
class Level:
    """One grid level: ``rows`` keyed by a ``CELL`` of edge ``edge_km``, and the cells to split."""

    rows: Measured
    axes: Sequence[str]
    edge_km: float
    by: Sequence[str]
    crowded_cells: Measured | None

    @classmethod
    def of(
        cls,
        rows: Measured,
        axes: Sequence[str],
        edge_km: float,
        by: Sequence[str] = (),
        overflow: int = MAX_OVERFLOW_FACTOR,
    ) -> "Level":
        """Build the top level. Rows that differ in the ``by`` columns never share a cell."""
        keyed_rows = _with_cell_key(rows, axes, edge_km)
        return cls(
            keyed_rows,
            axes,
            edge_km,
            by,
            crowded_cells(keyed_rows, [*by, CELL], overflow),
        )

    def lenient(self) -> "Level":
        """Return this level, splitting only cells above ``MAX_OVERFLOW_FACTOR`` times the capacity."""
        if self.crowded_cells is None:
            return self
        max_rows = CELL_CAPACITY.get(self.rows.frame.sparkSession) * MAX_OVERFLOW_FACTOR
        grouped = self._against_crowded("left_semi").groupBy(*self.by, CELL)
        counts = grouped.agg(F.count("*").alias("_rows"))
        cells = materialize(counts.filter(F.col("_rows") > max_rows).drop("_rows"))
        return replace(self, crowded_cells=cells if cells.rows else None)

    def sparse_rows(self) -> Measured:
        """Return the rows in cells that are not split."""
        if self.crowded_cells is None:
            return self.rows
        return self.rows.derive(self._against_crowded("left_anti"))

    def split(
        self, *aggregates: Column, thin: Callable[[DataFrame], DataFrame] | None = None
    ) -> tuple[Measured, "Level"]:
        """Subdivide the crowded cells, returning the subcells and the next level built on them.

        Each subcell has its parent ``CELL``, its ``SUBCELL`` key, its bounding box and the ``aggregates``.
        Splitting cannot separate rows at the same position; if there are many, ``thin`` reduces them.
        """
        by = self.by
        axes = self.axes
        subcell_km = self.edge_km / SPLITS_PER_AXIS
        distinct_positions = F.approx_count_distinct(F.xxhash64(*by, *axes))
        rows = materialize(
            self._against_crowded("left_semi"), positions=distinct_positions
        )
        if thin and rows.metrics["positions"] < CONCENTRATION_THRESHOLD * rows.rows:
            rows = materialize(thin(rows.frame))

        grouped = rows.frame.groupBy(
            *by, CELL, grid.cell_key(axes, subcell_km).alias(SUBCELL)
        )
        subcells = _materialize_cell_counts(
            grouped.agg(
                F.count("*").alias("_rows"), *grid.bounding_box(axes), *aggregates
            )
        )
        cell_columns = [*by, F.col(SUBCELL).alias(CELL)]
        can_split = subcell_km > TOLERANCE_KM
        crowded = (
            _find_overfull_cells(subcells, cell_columns, MAX_OVERFLOW_FACTOR)
            if can_split
            else None
        )
        return subcells, Level(
            _with_cell_key(rows, axes, subcell_km), axes, subcell_km, by, crowded
        )

    def _against_crowded(self, how: str) -> DataFrame:
        return join_lookup(self.rows.frame, self.crowded_cells, [*self.by, CELL], how)


def _with_cell_key(rows: Measured, axes: Sequence[str], edge_km: float) -> Measured:
    return rows.derive(rows.frame.withColumn(CELL, grid.cell_key(axes, edge_km)))


def _materialize_cell_counts(counts: DataFrame) -> Measured:
    capacity = CELL_CAPACITY.get(counts.sparkSession)
    return materialize(
        counts, fullest=F.max("_rows"), over=F.count_if(F.col("_rows") > capacity)
    )


def _find_overfull_cells(
    counts: Measured, cell_columns: Sequence[Column | str], overflow: int
) -> Measured | None:
    capacity = CELL_CAPACITY.get(counts.frame.sparkSession)
    if (counts.metrics["fullest"] or 0) <= capacity * overflow:
        return None
    cells = counts.frame.filter(F.col("_rows") > capacity).select(*cell_columns)
    return Measured(cells, counts.metrics["over"], counts.content_bytes)
