"""Compute the seats that the trial buys from eligible routes and their hourly headways.

    routes + statistics -> pool_roster -> merged_hours -> payments -> payment_sheet

A *priced route* is one route, or several merged ones, with one treatment window. It gets a target headway; in
each hour the trial buys the seats that a slow (75th percentile) departure would still have empty at that target.
Window functions partitioned by priced route are safe at any scale, since each has at most one row per hour.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from seatwise.design import FLAT, LINKED, TRIAL_RULE, PricingRule
from seatwise.functions.aggregates import strict_max, strict_mean, sum_or_zero
from seatwise.functions.clock import hour_label, window_hours
from seatwise.functions.numbers import finite_or_null, round_to_multiple
from seatwise.functions.text import strip_code_prefix
from seatwise.operators import create_phase_placeholders
from seatwise.operators.joins import join_on
from seatwise.operators.rosters import merger_columns
from seatwise.operators.statistics import STAT_COLUMN_NAMES
from seatwise.workspace import materialize

PRICED_CODE_KEYS = ("phase", "route_code")
PRICED_ROUTE_KEYS = (
    "phase",
    "park_name",
    "branch_code",
    "stage",
    "strata",
    "route_code",
    "route_name",
    "tstart",
    "tend",
)
PRICE_COLUMNS = ("max_route_fare", "paid_seats", "payment_value")

# The flat wave takes these labels from the statistics, the linked wave from its roster.
LABEL_COLUMNS = ("park_name", "branch_code", "stage")

NULL_CODE_SALT_BUCKETS = 32
# Columns hashed to salt statistics with a null route code, chosen from those that pricing already reads.
SALT_COLUMNS = ("park_name", "stage", "oaf", "p75_oaf")


def window_join(
    roster: DataFrame, stats: DataFrame, keys: Sequence[str] = ("route_code",)
) -> DataFrame:
    """Join each roster row to its route's statistics from ``tstart`` (inclusive) to ``tend`` (exclusive).

    Windows are exploded into hours, so only in-window pairs are produced and a skewed route is spread across hours.
    Null route codes all match one another, so those statistics are salted with a content hash. A sort-merge join is
    hinted because both sides grow with the trial, and statistics compress so well that Spark underestimates their size.
    """
    is_null_code = isnull("route_code")
    roster_salt = explode(
        sequence(lit(0), when(is_null_code, NULL_CODE_SALT_BUCKETS - 1).otherwise(0))
    )
    content_hash = F.hash(*[name for name in SALT_COLUMNS if name in stats.columns])
    stats_salt = when(
        is_null_code, pmod(content_hash, lit(NULL_CODE_SALT_BUCKETS))
    ).otherwise(0)
    hours = roster.withColumn(
        "start_hour", explode(window_hours("tstart", "tend"))
    ).withColumn("_salt", roster_salt)
    joined = join_on(
        hours.hint("merge"),
        stats.withColumn("_salt", stats_salt),
        [*keys, "start_hour", "_salt"],
    )
    return joined.drop("_salt")


def route_hours(roster: DataFrame, stats: DataFrame, phase: str) -> DataFrame:
    """Return the in-window statistics for one wave's prepared roster, in that wave's published schema."""
    labels = (*LABEL_COLUMNS, "route_name")
    stats = stats.filter(col("phase") == phase)
    joined = (
        window_join(roster.drop(*labels), stats)
        if phase == FLAT
        else window_join(roster, stats.drop(*labels))
    )
    merger_cols = merger_columns(roster)
    return joined.select(
        *LABEL_COLUMNS,
        "route_code",
        "route_name",
        *merger_cols,
        "strata",
        "treat_route",
        "treatment_window",
        "start_hour",
        lit(1).alias("in_treatment_window"),
        "n_obs",
        *STAT_COLUMN_NAMES.values(),
        "route_fare",
        "tstart",
        "tend",
    )


def pool_route_hours(hours: DataFrame) -> DataFrame:
    """Aggregate route-hour rows, such as reloaded published files, to one row per priced route and hour.

    Headways are unweighted means, null if any member's headway is null; the fare is the maximum non-null fare.
    """
    return _pool(hours, weight=None)


def pool_roster(routes: DataFrame, stats: DataFrame) -> DataFrame:
    """Aggregate the in-window statistics of routes from ``to_common_schema``, as ``pool_route_hours`` does.

    Duplicate roster rows are collapsed into one row with a count before the join to avoid fan-out, and the joined
    rows are partially aggregated in the task that produces them. Also returns each hour's departure count, ``n_obs``,
    and the sum of their headways, ``minutes``.
    """
    is_flat = f"phase = '{FLAT}'"
    roster_labels = dict(zip(LABEL_COLUMNS, ("taxi_park", "branch_code", "stage")))
    deduplicated = routes.groupBy(
        "route_code",
        "phase",
        "strata",
        "route_code_2",
        "route_name_2",
        "tstart",
        "tend",
        *[
            expr(f"IF({is_flat}, NULL, {source}) AS roster_{label}")
            for label, source in roster_labels.items()
        ],
    ).agg(count("*").alias("copies"), F.max("route_fare").alias("route_fare"))
    hours = window_join(deduplicated, stats, ("route_code", "phase")).withColumns(
        {
            label: expr(f"IF({is_flat}, {label}, roster_{label})")
            for label in LABEL_COLUMNS
        }
    )
    return _pool(
        hours,
        col("copies"),
        expr(
            "sum(copies * double(n_obs)) FILTER (WHERE n_obs > 0 AND oaf IS NOT NULL) AS n_obs"
        ),
        expr("sum(copies * oaf * n_obs) FILTER (WHERE n_obs > 0) AS minutes"),
    )


def _pool(hours: DataFrame, weight: Column | None, *extra_aggs: Column) -> DataFrame:
    return (
        hours.withColumns(
            {"route_code": col("route_code_2"), "route_name": col("route_name_2")}
        )
        .groupBy(*PRICED_ROUTE_KEYS, "start_hour")
        .agg(
            strict_mean("oaf", weight).alias("oaf"),
            strict_mean("p75_oaf", weight).alias("p75_oaf"),
            F.max("route_fare").alias("max_route_fare"),
            *extra_aggs,
        )
    )


def _override_ranges(target_overrides: DataFrame) -> DataFrame:
    target = finite_or_null("target_freq")
    with_route_code = target_overrides.filter(isnotnull("route_code"))
    return with_route_code.groupBy("route_code").agg(
        F.min(target).alias("lowest"), F.max(target).alias("highest")
    )


def usable_overrides(target_overrides: DataFrame, phase: str = LINKED) -> DataFrame:
    """Return the manual ``override`` for each route in ``phase`` that has exactly one distinct, finite target."""
    unambiguous = _override_ranges(target_overrides).filter("lowest = highest")
    return unambiguous.select(lit(phase), "route_code", "lowest").toDF(
        *PRICED_CODE_KEYS, "override"
    )


def unusable_overrides(target_overrides: DataFrame) -> DataFrame:
    """Return the rejected manual overrides, each with its author's ``note`` and the rejection ``reason``."""
    reason = (
        when(isnull("route_code"), "no_route_code")
        .when(isnull(finite_or_null("target_freq")), "no_target")
        .when(expr("lowest != highest"), "conflicting_targets")
    )
    return (
        join_on(
            target_overrides, _override_ranges(target_overrides), ["route_code"], "left"
        )
        .select(
            "route_code",
            "target_freq",
            col("reason").alias("note"),
            reason.alias("reason"),
        )
        .filter(isnotnull("reason"))
    )


def _with_overrides(df: DataFrame, overrides: DataFrame | None) -> DataFrame:
    if overrides is None:
        return df.withColumn("override", lit(None).cast("double"))
    return join_on(df, overrides, PRICED_CODE_KEYS, "left")


def _prepare_pricing_hours(pooled: DataFrame, overrides: DataFrame | None) -> DataFrame:
    # Put route_code first because Spark sorts fastest when the leading key has high cardinality.
    route_window = Window.partitionBy(
        "route_code", *[key for key in PRICED_ROUTE_KEYS if key != "route_code"]
    )
    return _with_overrides(pooled, overrides).withColumn(
        "mean_headway", avg("oaf").over(route_window)
    )


def _target(headway_col: str, divisor: Column | float, step: Column | float) -> Column:
    return round_to_multiple(col(headway_col) / divisor, step)


def _seats(capacity: Column | float) -> Column:
    return expr("p75_oaf - target_freq_route") * try_divide(lit(capacity), "p75_oaf")


def _with_price(df: DataFrame) -> DataFrame:
    """Add the rounded number of paid seats and their cost, from ``mean_seats`` and ``max_route_fare``."""
    seats = round_to_multiple("mean_seats").try_cast("long")
    # Adding 0.0 normalizes the -0.0 produced by negative seats at a fare of 0.
    return df.withColumns(
        {"paid_seats": seats, "payment_value": seats * col("max_route_fare") + 0.0}
    )


def target_headways(
    pooled: DataFrame,
    overrides: DataFrame | None = None,
    rule: PricingRule = TRIAL_RULE,
) -> DataFrame:
    """Return each priced route's mean headway, computed target and effective target after overrides."""
    routes = pooled.groupBy(*PRICED_ROUTE_KEYS).agg(avg("oaf").alias("mean_headway"))
    routes = routes.withColumn(
        "computed_target", _target("mean_headway", rule.divisor, rule.step)
    )
    return _with_overrides(routes, overrides).selectExpr(
        *PRICED_ROUTE_KEYS,
        "mean_headway",
        "computed_target",
        "override IS NOT NULL AS overridden",
        "coalesce(override, computed_target) AS target_freq_route",
    )


def merged_hours(
    pooled: DataFrame,
    overrides: DataFrame | None = None,
    rule: PricingRule = TRIAL_RULE,
) -> DataFrame:
    """Add each hour's target and seats to buy. Seats are negative where the p75 headway is already below the target."""
    return (
        _prepare_pricing_hours(pooled, overrides)
        .withColumn(
            "target_freq_route",
            coalesce("override", _target("mean_headway", rule.divisor, rule.step)),
        )
        .select(
            *PRICED_ROUTE_KEYS,
            "start_hour",
            "oaf",
            "p75_oaf",
            "max_route_fare",
            "target_freq_route",
            _seats(rule.capacity).alias("calculated_payments"),
        )
    )


def _route_totals(merged: DataFrame) -> DataFrame:
    return merged.groupBy(*PRICED_ROUTE_KEYS).agg(
        F.max("target_freq_route").alias("target_freq_route"),
        strict_max("max_route_fare").alias("fare"),
        F.sum("calculated_payments").alias("seats"),
        count("calculated_payments").alias("hours"),
    )


def _code_prices(route_totals: DataFrame) -> DataFrame:
    code_stats = route_totals.groupBy(*PRICED_CODE_KEYS).agg(
        strict_max("fare").alias("max_route_fare"),
        try_divide(F.sum("seats"), F.sum("hours")).alias("mean_seats"),
    )
    return _with_price(code_stats).select(*PRICED_CODE_KEYS, *PRICE_COLUMNS)


def paid_seats(merged: DataFrame) -> DataFrame:
    """Return the maximum fare, the rounded mean hourly seats and their product for each priced code."""
    return _code_prices(_route_totals(merged))


def payments(merged: DataFrame) -> DataFrame:
    """Return one row per priced route with its target and its code's ``paid_seats``. Routes may share a code."""
    routes = materialize(_route_totals(merged))
    return join_on(routes, _code_prices(routes), PRICED_CODE_KEYS).select(
        *PRICED_ROUTE_KEYS, "target_freq_route", *PRICE_COLUMNS
    )


def payment_sheet(priced: DataFrame) -> DataFrame:
    """Format ``payments`` for the letters: strip the stage's code prefix and render hours like ``9:00``."""
    return priced.withColumns(
        {
            "stage": strip_code_prefix("stage"),
            "tstart": hour_label("tstart"),
            "tend": hour_label("tend"),
        }
    )


def find_weighting_effects(
    pooled: DataFrame, rule: PricingRule = TRIAL_RULE
) -> DataFrame:
    """Return the priced routes from ``pool_roster`` whose target changes when weighted by departure count."""
    return (
        pooled.groupBy(*PRICED_ROUTE_KEYS)
        .agg(
            avg("oaf").alias("mean_headway"),
            try_divide(F.sum("minutes"), F.sum("n_obs")).alias("weighted_headway"),
        )
        .select(
            *PRICED_ROUTE_KEYS,
            "mean_headway",
            _target("mean_headway", rule.divisor, rule.step).alias("computed_target"),
            "weighted_headway",
            _target("weighted_headway", rule.divisor, rule.step).alias(
                "weighted_target"
            ),
        )
        .filter("NOT computed_target <=> weighted_target")
    )


def compare_rules(
    pooled: DataFrame,
    overrides: DataFrame | None,
    rules: Sequence[PricingRule],
    phases: Sequence[str],
) -> DataFrame:
    """Return the number of codes with a price and their total seats and cost, per phase and pricing rule.

    The join and the pooling run once; rows are exploded per rule only afterwards.
    """
    rule_cols = ["divisor", "step", "capacity"]
    rule_values = ", ".join(
        f"({rule.divisor}D, {rule.step}, {rule.capacity})"
        for rule in dict.fromkeys(rules)
    )
    inline_rules_sql = f"inline(array({rule_values})) AS ({', '.join(rule_cols)})"
    target = coalesce("override", _target("mean_headway", col("divisor"), col("step")))
    code_stats = (
        _prepare_pricing_hours(pooled, overrides)
        .selectExpr("*", inline_rules_sql)
        .withColumn("target_freq_route", target)
        .groupBy(*PRICED_CODE_KEYS, *rule_cols)
        .agg(
            strict_max("max_route_fare").alias("max_route_fare"),
            avg(_seats(col("capacity"))).alias("mean_seats"),
        )
    )
    placeholders = create_phase_placeholders(pooled.sparkSession, phases).selectExpr(
        "phase", inline_rules_sql
    )
    return (
        _with_price(code_stats)
        .filter(isnotnull("payment_value"))
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("phase", *rule_cols)
        .agg(
            count("payment_value").alias("n_priced"),
            sum_or_zero("paid_seats").alias("total_seats"),
            sum_or_zero("payment_value").alias("total_payment"),
        )
    )
