"""Column expressions for parsing, rounding and formatting numbers."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    format_string,
    lit,
    rint,
    rtrim,
    split,
    transform,
    when,
)

from seatwise.functions import ColumnOrName, as_column

# Values within this tolerance are treated as equal, so floating-point summation order cannot affect tie-breaking.
TOLERANCE = 1e-9

FARE_SEPARATOR = "-"

_AMOUNT_PATTERN = r"^ *[0-9]+(\.[0-9]+)? *\z"
# Enough decimal places to represent the smallest double in fixed-point notation.
_FULL_PRECISION_FORMAT = "%.340f"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so that Spark's aggregates skip them."""
    return when(F.abs(value) < float("inf"), as_column(value))


def to_number(text: ColumnOrName) -> Column:
    """Parse a plain unsigned number such as ``4000`` or ``12.5`` as a double; null for any other text."""
    text = as_column(text)
    return when(text.rlike(_AMOUNT_PATTERN), text.try_cast("double"))


def highest_fare(
    fares: ColumnOrName, compare: Literal["numeric", "text"] = "numeric"
) -> Column:
    """Return the highest fare in a delimited list such as ``1500-2500``.

    The trial used ``text`` (lexicographic) comparison, which picks 9000 from ``9000-10000``.
    """
    parts = split(fares, FARE_SEPARATOR)
    if compare == "text":
        return to_number(array_max(parts))
    if compare == "numeric":
        return array_max(transform(parts, to_number))
    raise ValueError(f"compare must be 'numeric' or 'text', not {compare!r}")


def round_to_multiple(value: ColumnOrName, step: Column | float = 1) -> Column:
    """Round to the nearest multiple of ``step``. Ties, within ``TOLERANCE``, round half to even."""
    quotient = as_column(value) / step
    nearest_half = rint(quotient * 2) / 2
    rounded = rint(
        when(F.abs(quotient - nearest_half) <= TOLERANCE, nearest_half).otherwise(
            quotient
        )
    )
    # Small negative values round to -0.0; adding zero normalizes that to 0.0.
    return rounded * step + 0.0


def format_plain_decimal(value: ColumnOrName) -> Column:
    """Format a double without scientific notation, trailing zeros or negative zero."""
    value = as_column(value) + 0.0
    text = value.cast("string")
    fixed_point = when(
        text.contains("E"), format_string(_FULL_PRECISION_FORMAT, value)
    ).otherwise(text)
    return rtrim(rtrim(fixed_point, lit("0")), lit("."))
