"""Aggregates whose null handling differs from Spark's. All support partial aggregation before a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    every,
    isnotnull,
    lit,
    try_divide,
    when,
)

from seatwise.functions import ColumnOrName, as_column


def _all_non_null(value: ColumnOrName) -> Column:
    return every(isnotnull(value))


def strict_mean(value: ColumnOrName, weight: ColumnOrName | None = None) -> Column:
    """Return the mean, optionally weighted, or null if any value is null."""
    if weight is None:
        return when(_all_non_null(value), avg(value))
    return when(
        _all_non_null(value),
        try_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight)),
    )


def strict_max(value: ColumnOrName) -> Column:
    """Return the maximum, or null if any value is null."""
    return when(_all_non_null(value), F.max(value))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check whether a group has multiple distinct values, counting null as a value. Cheaper than a distinct count."""
    return coalesce(F.min(value) != F.max(value), lit(False)) | (
        (count(value) > 0) & ~_all_non_null(value)
    )
