"""Strict parsing of numbers from strings. Invalid input becomes null, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from hinterland.functions.columns import ColumnOrName, as_column

# A plain cast also accepts padding, "NaN", "Infinity", hexadecimal and suffixes such as "1d".
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_integer(text: ColumnOrName, data_type: DataType | str = "long") -> Column:
    """Parse an optionally signed integer, returning null if it overflows ``data_type``."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a number with an optional sign, decimal point and exponent as a double."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_truncated(text: ColumnOrName) -> Column:
    """Parse any decimal notation, such as ``1200.0`` or ``1.2e+03``, and truncate it to a long."""
    return F.coalesce(parse_integer(text), parse_decimal(text).try_cast("long"))


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null; Spark would otherwise sort it above every number."""
    return F.when(~F.isnan(number), as_column(number))
