"""Column expressions that run in the JVM, and two small helpers that run inside Python tasks."""

from hinterland.functions.formatting import (
    format_count,
    format_fixed,
    format_gain,
    format_growth,
)
from hinterland.functions.geo import haversine_km, is_located
from hinterland.functions.numbers import parse_decimal, parse_integer
from hinterland.functions.reach import decay_score, growth_pct, reach_km

__all__ = [
    "decay_score",
    "format_count",
    "format_fixed",
    "format_gain",
    "format_growth",
    "growth_pct",
    "haversine_km",
    "is_located",
    "parse_decimal",
    "parse_integer",
    "reach_km",
]
