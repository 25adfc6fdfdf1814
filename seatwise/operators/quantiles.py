"""Exact quantiles for groups of any size, computed from value counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from seatwise.operators.ordering import running_total

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def summarize_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    size_bound: int | None = None,
    others: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``n``, ``mean``, the named quantiles and any extra aggregates in ``others`` for each group.

    ``counts`` has one row per group and distinct ``value``, with its ``count``. Quantile q is the value
    at 0-based position (n - 1) * q, with linear interpolation. Spark's ``percentile`` gives the
    same result but holds all distinct values of a group in one task's memory.
    """
    cumulative_counts = running_total(
        counts, keys, [value], col("count"), "_upto", "_n", size_bound=size_bound
    )

    def interpolate_quantile(q: float) -> Column:
        lower = f"min(IF(_upto > floor((_n - 1) * {q}D), {value}, NULL))"
        upper = f"min(IF(_upto > ceil((_n - 1) * {q}D), {value}, NULL))"
        return expr(f"{lower} + ({upper} - {lower}) * ((max(_n) - 1) * {q}D % 1)")

    return cumulative_counts.groupBy(*keys).agg(
        F.max("_n").alias("n"),
        expr(f"try_divide(sum({value} * count), max(_n))").alias("mean"),
        *[interpolate_quantile(q).alias(name) for name, q in quantiles.items()],
        *others,
    )
