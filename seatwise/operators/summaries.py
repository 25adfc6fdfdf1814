"""Exact and sketch-based aggregations of accepted departures."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    percentile_approx,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from seatwise.design import HOURS_PER_DAY
from seatwise.operators.blocks import MAX_TASK_LOAD, apply_by_block
from seatwise.operators.ordering import max_group_rows
from seatwise.operators.quantiles import QUARTILES, summarize_counts
from seatwise.workspace import materialize_table

# The route code comes first because Spark sorts fastest when the leading key has high cardinality.
ROUTE_HOUR = ("route_code", "hr", "phase")
ROUTE_LABELS = ("park_name", "stage", "route_name")

# Sketch sizes. In order, they give 0.1% rank error, about 0.3% rank error and about 0.8% distinct count error.
PERCENTILE_ACCURACY = 1000
QUANTILE_SKETCH_SIZE = 1024
DISTINCT_SKETCH_BITS = 14
# Approximate maximum number of values a quantile sketch retains, and its key and header overhead measured in values.
SKETCH_MAX_VALUES = 3 * QUANTILE_SKETCH_SIZE
SKETCH_OVERHEAD_VALUES = 12


def estimate_distinct_headways(departures: DataFrame) -> int:
    """Estimate the number of distinct headways. Reads only that column and shuffles only a sketch."""
    return departures.agg(approx_count_distinct("headway")).first()[0]


def summarize_hours(
    accepted: DataFrame,
    n_headways: int | None = None,
    sized_as: DataFrame | None = None,
) -> DataFrame:
    """Compute the count, mean and exact quartiles per route and hour, in the ``hourly_stats`` schema.

    Departures are aggregated to a count and the minimum labels per route, hour and headway, and all results derive
    from that frequency table. A large survey is partitioned by route and needs no further shuffle. Its skewed routes,
    like a small survey, are pre-aggregated, so a hot route-hour contributes only one row per distinct headway.

    ``n_headways`` (from ``estimate_distinct_headways``) and ``sized_as`` (see ``apply_by_block``) only affect the
    query plan. Whole-minute headways have low cardinality at any scale, so a pre-aggregated route fits in one task
    and nothing is materialized. Otherwise the frequency table is materialized and its large groups are split.
    """
    route_keys = ["route_code", "phase"]
    label_aggs = [F.min(label).alias(label) for label in ROUTE_LABELS]
    limit = max_group_rows(accepted.sparkSession)

    def count_by_headway(df: DataFrame) -> DataFrame:
        return df.groupBy(*route_keys, "hr", "headway").agg(
            count("*").alias("count"), *label_aggs
        )

    def summarize(counts: DataFrame, max_group_size: int | None) -> DataFrame:
        hourly = summarize_counts(
            counts,
            [*route_keys, "hr"],
            "headway",
            QUARTILES,
            max_group_size,
            label_aggs,
        )
        # Each window partition has at most one row per hour of the day.
        return hourly.withColumns(
            {
                label: F.min(label).over(Window.partitionBy(*route_keys))
                for label in ROUTE_LABELS
            }
        )

    def preaggregate_and_summarize(df: DataFrame) -> DataFrame:
        fits_in_task = n_headways is not None and n_headways * HOURS_PER_DAY <= limit
        return summarize(
            (
                count_by_headway(df).repartition(*route_keys)
                if fits_in_task
                else materialize_table(count_by_headway(df))
            ),
            n_headways,
        )

    hourly = apply_by_block(
        accepted,
        route_keys,
        lambda df: summarize(count_by_headway(df), limit),
        preaggregate_and_summarize,
        sized_as=sized_as,
    )
    return hourly.selectExpr(
        "phase",
        "park_name",
        "stage",
        "route_code",
        "route_name",
        "hr",
        "n",
        "mean",
        "p75 - p25 AS iqr",
        *QUARTILES,
    )


def approximate_hours(accepted: DataFrame) -> DataFrame:
    """Compute the count, mean and approximate quartiles per route and hour in one bounded-memory aggregation."""
    quartiles = percentile_approx(
        "headway", list(QUARTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        accepted.groupBy(*ROUTE_HOUR)
        .agg(count("*").alias("n"), avg("headway").alias("mean"), quartiles.alias("q"))
        .selectExpr(
            "phase",
            "route_code",
            "hr",
            "n",
            "mean",
            "q[2] - q[0] AS iqr",
            "q[0] AS p25",
            "q[1] AS p50",
            "q[2] AS p75",
        )
    )


def daily_park_sketches(accepted: DataFrame) -> DataFrame:
    """Compute a row count and a mergeable KLL quantile sketch of the headways per phase, park and day."""
    return accepted.groupBy("park_name", "phase", "survey_day").agg(
        count("*").alias("n"),
        kll_sketch_agg_double("headway", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )


def roll_up_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge ``daily_park_sketches`` to estimate the median and upper quartile per park-week, park and phase."""
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'week' WHEN 1 THEN 'park' ELSE 'phase' END"
    )
    keys = ["phase", "park_name", "week_start"]
    return (
        _repartition_by_park(daily_sketches)
        .withColumn("week_start", trunc("survey_day", "week"))
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.alias("level"),
            F.sum("n").alias("n"),
            kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .withColumn("q", kll_sketch_get_quantile_double("sketch", lit([0.5, 0.75])))
        .selectExpr("level", *keys, "n", "q[0] AS p50", "q[1] AS p75")
    )


def _repartition_by_park(sketches: DataFrame) -> DataFrame:
    """Repartition daily sketches, scaling the partition count with their retained values. Small inputs are unchanged.

    To merge sketches, a task sorts its entire input once per grouping level. A full input split is too large for that.
    """
    spark = sketches.sparkSession
    n_values = (
        sketches.agg(
            F.sum(least("n", lit(SKETCH_MAX_VALUES)) + SKETCH_OVERHEAD_VALUES)
        ).first()[0]
        or 0
    )
    n_partitions = math.ceil(n_values / (max_group_rows(spark) * MAX_TASK_LOAD))
    if n_partitions <= spark.sparkContext.defaultParallelism:
        return sketches
    return sketches.repartition(n_partitions, "park_name", "phase")


def cumulative_coverage(accepted: DataFrame) -> DataFrame:
    """Compute cumulative departures and approximate distinct stages, routes and route-hours per phase and day."""
    # Hash the keys first, because an HLL sketch takes a single column and ignores empty strings.
    hashed_keys = {
        "n_stages": when(isnotnull("stage"), xxhash64("stage")),
        "n_routes": xxhash64("route_code"),
        "n_route_hours": xxhash64("route_code", "hr"),
    }
    daily = accepted.groupBy("phase", "survey_day").agg(
        count("*").alias("n"),
        *[
            hll_sketch_agg(key_hash, DISTINCT_SKETCH_BITS).alias(name)
            for name, key_hash in hashed_keys.items()
        ],
    )
    # Each window partition has only one row per day.
    running_window = Window.partitionBy("phase").orderBy("survey_day")
    return daily.select(
        "phase",
        "survey_day",
        F.sum("n").over(running_window).alias("n_departures"),
        *[
            hll_sketch_estimate(hll_union_agg(name).over(running_window)).alias(name)
            for name in hashed_keys
        ],
    )


def drift_from_baseline(accepted: DataFrame, stats: DataFrame) -> DataFrame:
    """Compare each route's observed and baseline mean hourly headway, over the hours present in both inputs."""
    observed = accepted.groupBy(*ROUTE_HOUR).agg(
        count("*").alias("n"), avg("headway").alias("observed")
    )
    baseline = (
        stats.filter(isnotnull("oaf"))
        .withColumnRenamed("start_hour", "hr")
        .groupBy(*ROUTE_HOUR)
        .agg(avg("oaf").alias("baseline"))
    )
    return (
        observed.join(baseline, list(ROUTE_HOUR))
        .groupBy("phase", "route_code")
        .agg(
            count("*").alias("n_hours"),
            F.sum("n").alias("n_departures"),
            avg("baseline").alias("baseline_headway"),
            avg("observed").alias("observed_headway"),
        )
        .withColumn("ratio", try_divide("observed_headway", "baseline_headway"))
    )
