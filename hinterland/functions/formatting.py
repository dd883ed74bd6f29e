"""Number formatting for reports and map labels, using half-even rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hinterland.functions.columns import ColumnOrName, as_column


def format_count(number: ColumnOrName) -> Column:
    """Format as an integer with thousands separators: ``1,234``."""
    return F.format_number(number, 0)


def format_gain(number: ColumnOrName) -> Column:
    """Format as a count with a leading plus sign: ``+1,234``."""
    return F.concat(F.lit("+"), format_count(number))


def format_fixed(number: ColumnOrName, decimals: int) -> Column:
    """Format with exactly ``decimals`` decimal places and no thousands separators: ``0.7030``."""
    return F.translate(F.format_number(F.bround(number, decimals), decimals), ",", "")


def format_growth(percent: ColumnOrName) -> Column:
    """Format as a percentage with a leading plus sign: ``+1234.5%``."""
    return F.concat(F.lit("+"), format_fixed(percent, 1), F.lit("%"))


def km_to_meters(km: ColumnOrName) -> Column:
    """Convert kilometres to metres, the unit that map layers expect for radii."""
    return as_column(km) * 1000
