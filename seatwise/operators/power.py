"""Power analysis for a wave: the minimum detectable effect for a given number of stages and survey days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from seatwise.functions.aggregates import sum_or_zero
from seatwise.functions.numbers import TOLERANCE
from seatwise.operators.effects import in_scopes, add_scope_placeholders

PLANNED_DAYS = (1, 2, 4, 7, 14, 28)
# Minimum detectable effect in standard errors, for a two-sided test with power 0.8 and significance level 0.05.
MDE_MULTIPLIER = 2.8
TARGET_RELATIVE_EFFECT = 0.1


def variance_components(daily: DataFrame, phases: Sequence[str]) -> DataFrame:
    """Estimate the within-stage and between-stage variance of the daily ``outcome``, per phase and pooled.

    Stage means are compared within stratum and group, so neither contributes to ``stage_variance``. The sampling
    variance caused by averaging over a limited number of days is subtracted.
    """

    def build_moment_aggs(column: str) -> list[Column]:
        sum_of_squares = var_pop(column) * count("*")
        return [
            count("*").alias("n"),
            avg(column).alias("level"),
            sum_of_squares.alias("squares"),
        ]

    stage_stats = daily.groupBy("phase", "strata", "group", "branch_code").agg(
        *build_moment_aggs("outcome")
    )
    cell_stats = stage_stats.groupBy("phase", "strata", "group").agg(
        *build_moment_aggs("level"),
        expr("sum(squares) AS day_squares"),
        expr("sum(n - 1) AS day_freedom"),
        expr("sum(1 / n) AS inverse_days"),
    )
    raw_stage_variance = expr("level_variance - day_variance * inverse_days")
    return (
        add_scope_placeholders(in_scopes(cell_stats), phases)
        .groupBy("scope")
        .agg(
            sum_or_zero("n").alias("n_stages"),
            expr("sum(n * level) / sum(n) AS mean_headway"),
            expr("try_divide(sum(day_squares), sum(day_freedom)) AS day_variance"),
            expr("try_divide(sum(squares), sum(n - 1)) AS level_variance"),
            expr("sum(inverse_days) / sum(n) AS inverse_days"),
        )
        .withColumn(
            "stage_variance",
            when(raw_stage_variance < 0, 0.0).otherwise(raw_stage_variance),
        )
        .drop("level_variance", "inverse_days")
    )


def power_table(
    components: DataFrame,
    planned_days: Sequence[int] = PLANNED_DAYS,
    relative_effect: float = TARGET_RELATIVE_EFFECT,
) -> DataFrame:
    """Compute the ``detectable_effect`` in minutes for each number of ``survey_days``, assuming equal group sizes.

    ``stages_needed`` is the sample size required to detect a change of ``relative_effect`` times the mean headway.
    """
    if not planned_days or min(planned_days) < 1 or relative_effect <= 0:
        raise ValueError("Plan at least one day, and want a positive share")
    variance = expr("stage_variance + day_variance / survey_days")
    n_required = col("n_stages") * F.pow(
        try_divide("detectable_effect", col("mean_headway") * relative_effect), 2
    )
    return (
        components.select(
            "scope",
            explode(lit(list(planned_days))).alias("survey_days"),
            *components.columns[1:],
        )
        .withColumn(
            "detectable_effect",
            2 * MDE_MULTIPLIER * sqrt(try_divide(variance, "n_stages")),
        )
        .withColumn("stages_needed", ceil(n_required - TOLERANCE))
    )
