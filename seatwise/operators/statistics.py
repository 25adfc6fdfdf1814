"""Prepare and validate the hourly headway statistics, and derive stage profiles from them."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    min_by,
    when,
)

from seatwise.design import FLAT
from seatwise.functions.clock import is_hour_of_day
from seatwise.functions.numbers import TOLERANCE, finite_or_null
from seatwise.functions.text import extract_branch_code

# Maps the source headway statistic columns to their names in the published files.
STAT_COLUMN_NAMES = {
    "mean": "oaf",
    "iqr": "iqr_oaf",
    "p25": "p25_oaf",
    "p50": "p50_oaf",
    "p75": "p75_oaf",
}
IQR_TOLERANCE = 1e-6

# Inclusive range of start hours for each part of the day.
DAY_PARTS = {"morning": (7, 10), "midday": (11, 14), "evening": (15, 18)}


def apply_stage_exceptions(
    hourly_stats: DataFrame, stage_exceptions: DataFrame
) -> DataFrame:
    """Filter flat-wave rows: drop null stages and restrict stages in ``stage_exceptions`` to their listed routes."""
    # A correlated subquery resolves names against its own table first, so alias the outer keys to avoid shadowing.
    aliased = hourly_stats.withColumns(
        {"own_stage": col("stage"), "own_route": col("route_code")}
    )
    stage_matches = stage_exceptions.filter(col("stage") == col("own_stage").outer())
    route_matches = stage_matches.filter(col("route_code") == col("own_route").outer())
    is_allowed = isnotnull("stage") & (~stage_matches.exists() | route_matches.exists())
    return aliased.filter(
        (col("phase") != FLAT) | ((col("phase") == FLAT) & is_allowed)
    ).drop("own_stage", "own_route")


def prepare_stats(
    hourly_stats: DataFrame, stage_exceptions: DataFrame | None = None
) -> DataFrame:
    """Prepare statistics for pricing: add the branch code, apply the published names and null non-finite values."""
    if stage_exceptions is not None:
        hourly_stats = apply_stage_exceptions(hourly_stats, stage_exceptions)
    return hourly_stats.select(
        "phase",
        "park_name",
        extract_branch_code("stage").alias("branch_code"),
        "stage",
        "route_code",
        "route_name",
        col("hr").alias("start_hour"),
        col("n").alias("n_obs"),
        *[
            finite_or_null(stat_col).alias(name)
            for stat_col, name in STAT_COLUMN_NAMES.items()
        ],
    )


def count_rule_violations(hourly_stats: DataFrame) -> DataFrame:
    """Count the input rows that violate each validation rule, per phase, route and hour."""
    is_complete = reduce(
        and_, [isnotnull(finite_or_null(stat_col)) for stat_col in STAT_COLUMN_NAMES]
    )
    violations = {
        "bad_key": isnull("route_code") | isnull("hr") | ~is_hour_of_day("hr"),
        "bad_count": expr("n IS NULL OR n < 1"),
        "missing_figure": ~is_complete,
        "bad_order": is_complete
        & expr("mean < 0 OR p25 < 0 OR p50 < p25 OR p75 < p50"),
        "bad_iqr": is_complete & (expr("abs(iqr - (p75 - p25))") > IQR_TOLERANCE),
        "zero_p75": is_complete & expr("p75 = 0"),
    }
    keys = ["phase", "route_code", "hr"]
    counts = [count_if(condition).alias(rule) for rule, condition in violations.items()]
    return (
        hourly_stats.groupBy(*keys)
        .agg(*counts, expr("IF(count(*) > 1, count(*), 0)").alias("repeated"))
        .unpivot(keys, [*violations, "repeated"], "rule", "n_rows")
        .filter("n_rows > 0")
    )


def slowest_windows(stats: DataFrame, n_hours: int = 4) -> DataFrame:
    """Find each stage's ``n_hours`` consecutive observed hours with the highest mean headway (earliest on ties)."""
    stage_keys = ["phase", "branch_code"]
    hourly_means = (
        stats.filter(
            (col("branch_code") != "") & is_hour_of_day("start_hour") & isnotnull("oaf")
        )
        .groupBy(*stage_keys, "start_hour")
        .agg(avg("oaf").alias("headway"))
    )
    # Each window partition has at most one row per hour of the day.
    stage_window = Window.partitionBy("branch_code", "phase")
    frame = stage_window.orderBy("start_hour").rangeBetween(0, n_hours - 1)
    candidates = (
        hourly_means.withColumn(
            "headway",
            when(count("*").over(frame) == n_hours, avg("headway").over(frame)),
        )
        .filter(isnotnull("headway"))
        .withColumn("shortfall", F.max("headway").over(stage_window) - col("headway"))
        .withColumn(
            "best_start", when(col("shortfall") <= TOLERANCE, col("start_hour"))
        )
    )
    return candidates.groupBy(*stage_keys).agg(
        F.min("best_start").alias("tstart"),
        (F.min("best_start") + n_hours).alias("tend"),
        min_by("headway", "best_start").alias("window_headway"),
        count("*").alias("n_candidates"),
    )


def day_profiles(stats: DataFrame) -> DataFrame:
    """Average the positive headways per stage and part of the day, keeping only stages observed in every part."""
    means = [
        avg(when(col("start_hour").between(first_hour, last_hour), col("oaf"))).alias(
            day_part
        )
        for day_part, (first_hour, last_hour) in DAY_PARTS.items()
    ]
    observed = stats.filter("oaf > 0 AND branch_code != ''")
    return (
        observed.groupBy("phase", "branch_code")
        .agg(*means)
        .dropna(subset=list(DAY_PARTS))
    )
