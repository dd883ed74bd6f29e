"""Column helpers shared by the other expressions and operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName | float) -> Column:
    """Convert to a Column, treating a string as a column name and a number as a literal."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword, for use in ``select`` and ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def with_pushdown_barrier(column: Column) -> Column:
    """Return the same value, but block predicate pushdown so later filters do not recompute it.

    Spark pushes a filter through a projection, but not through ``explode``.
    """
    return F.explode(F.array(column))


def total(column: ColumnOrName) -> Column:
    """Sum the column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def size_sort_key(
    size: ColumnOrName = "population", id_col: ColumnOrName = "geonameid"
) -> Column:
    """Build a sort key that is highest for the largest size, then the lowest id. Nulls rank lowest."""
    return F.struct(*alias_columns(size=size, seniority=F.bitwise_not(id_col)))


def max_by_size(
    value: ColumnOrName,
    size: ColumnOrName = "population",
    id_col: ColumnOrName = "geonameid",
) -> Column:
    """Return ``value`` from the group's row with the largest ``size``, breaking ties by lowest id."""
    return F.max_by(value, size_sort_key(size, id_col))
