"""Estimate the intent-to-treat effect of the subsidy offer on a stage's headway."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from seatwise.design import CONTROL, TREATMENT
from seatwise.functions.aggregates import sum_or_zero
from seatwise.functions.clock import window_hours
from seatwise.functions.numbers import TOLERANCE, finite_or_null
from seatwise.operators import create_phase_placeholders
from seatwise.operators.ordering import number_rows
from seatwise.operators.skew import join_summaries
from seatwise.operators.summaries import ROUTE_HOUR
from seatwise.workspace import materialize, releasing_scratch

POOLED = "pooled"
# Critical value for a two-sided 95 percent confidence interval.
CONFIDENCE_Z_SCORE = 1.96


def in_scopes(rows: DataFrame) -> DataFrame:
    """Emit each row twice: once with its phase as ``scope`` and once with the pooled scope."""
    return rows.withColumn("scope", explode(array("phase", lit(POOLED))))


def add_scope_placeholders(rows: DataFrame, phases: Sequence[str]) -> DataFrame:
    """Add a placeholder row per scope, so that empty scopes still appear in reports grouped by scope."""
    return rows.unionByName(
        create_phase_placeholders(rows.sparkSession, [*phases, POOLED]).toDF("scope"),
        allowMissingColumns=True,
    )


def stage_outcomes(accepted: DataFrame, routes: DataFrame, *keys: str) -> DataFrame:
    """Compute ``outcome``, the mean headway on a stage's routes in subsidy hours, per stage and any extra ``keys``.

    Departures are pre-aggregated by route and hour before the roster join. Each counts once per stage, even if several
    of the stage's roster rows cover it.
    """
    totals = accepted.groupBy(*ROUTE_HOUR, *keys).agg(
        F.sum("headway").alias("minutes"), count("*").alias("n")
    )
    subsidy_hours = routes.select(
        "phase",
        "branch_code",
        "route_code",
        explode(window_hours("tstart", "tend")).alias("hr"),
    )
    return (
        subsidy_hours.distinct()
        .join(totals, list(ROUTE_HOUR))
        .groupBy("phase", "branch_code", *keys)
        .agg((F.sum("minutes") / F.sum("n")).alias("outcome"))
    )


def stratified_effect(units: DataFrame, phases: Sequence[str]) -> DataFrame:
    """Estimate the effect of ``group`` on ``outcome`` and its robust standard error, per phase and pooled.

    Uses OLS with stratum fixed effects and HC1 variance. Both are derived from the two groups' counts, means and
    variances in each stratum, so the units are aggregated once and nothing is joined back to them. Strata missing
    either group do not identify the effect and are excluded.
    """
    moments = [
        agg_func(when(col("group") == group, col("outcome"))).alias(f"{name}_{arm}")
        for arm, group in (("treated", TREATMENT), ("control", CONTROL))
        for name, agg_func in (("n", count), ("mean", avg), ("variance", var_pop))
    ]
    strata = materialize(
        units.groupBy("phase", "strata")
        .agg(*moments)
        .filter("n_treated > 0 AND n_control > 0")
        .selectExpr(
            "*",
            "n_treated / (n_treated + n_control) AS share",
            "mean_treated - mean_control AS gap",
        )
        .selectExpr("*", "n_control * share AS weight")
        .transform(in_scopes)
    )
    effects = strata.groupBy("scope").agg(
        expr("sum(weight * gap) / sum(weight)").alias("effect")
    )

    def squared_scores_sql(arm: str, demeaned: str) -> str:
        return f"n_{arm} * pow({demeaned}, 2) * (variance_{arm} + pow(({demeaned}) * (gap - effect), 2))"

    n_units = F.sum(col("n_treated") + col("n_control"))
    dof = n_units - count("weight") - 1
    scores = expr(
        f"sum({squared_scores_sql('treated', '1 - share')} + {squared_scores_sql('control', 'share')})"
    )
    return (
        add_scope_placeholders(strata.join(broadcast(effects), "scope"), phases)
        .groupBy("scope")
        .agg(
            count("weight").alias("n_strata"),
            sum_or_zero("n_treated").alias("n_treatment"),
            sum_or_zero("n_control").alias("n_control"),
            expr("sum(n_control * mean_control) / sum(n_control)").alias(
                "control_mean"
            ),
            F.max("effect").alias("effect"),
            when(dof >= 1, sqrt(n_units / dof * scores) / F.sum("weight")).alias(
                "std_error"
            ),
        )
    )


@releasing_scratch
def adjusted_effect(
    units: DataFrame, phases: Sequence[str], covariate: str = "baseline"
) -> DataFrame:
    """Estimate ``stratified_effect`` with and without covariate adjustment, on units with both covariate and outcome.

    Treatment, covariate and outcome are demeaned within strata as ``t``, ``b`` and ``y``. The effect is estimated from
    ``x``, the residual of ``t`` regressed on ``b`` (Frisch and Waugh, 1933), and is null if ``b`` or ``x`` is constant.
    Each step computes sums per scope, and only these small aggregates are broadcast.
    """
    keys = ["phase", "strata"]
    is_treated = (col("group") == TREATMENT).cast("double")
    variables = {
        "t": is_treated,
        "b": finite_or_null(covariate),
        "y": finite_or_null("outcome"),
    }
    units = materialize(
        units.withColumns(variables)
        .select(*keys, "group", *variables)
        .dropna(subset=list(variables))
    )
    means = units.groupBy(*keys).agg(
        count("*").alias("size"), *[avg(v).alias(f"mean_{v}") for v in variables]
    )
    demeaned = join_summaries(
        units, means.filter("mean_t > 0 AND mean_t < 1"), keys, "size", "y"
    )
    demeaned = in_scopes(
        materialize(
            demeaned.selectExpr("phase", *[f"{v} - mean_{v} AS {v}" for v in variables])
        )
    )
    cross_products = [
        expr(f"sum({lhs} * {rhs}) AS {lhs}{rhs}")
        for lhs, rhs in ("tt", "tb", "bb", "ty", "by")
    ]
    coefficients = (
        demeaned.groupBy("scope")
        .agg(*cross_products)
        .withColumn("lean", try_divide("tb", "bb"))
        .withColumn("fit", expr("try_divide(ty - lean * `by`, tt - lean * tb)"))
        .withColumn("slope", expr("try_divide(`by` - fit * tb, bb)"))
    )
    scores = (
        demeaned.join(broadcast(coefficients), "scope")
        .selectExpr("*", "t - lean * b AS x", "y - fit * t - slope * b AS e")
        .groupBy("scope", "fit", "slope", "bb")
        .agg(expr("sum(x * x) AS xx"), expr("sum(x * x * e * e) AS scores"))
        .filter(least("bb", "xx") > TOLERANCE)
    )
    unadjusted = stratified_effect(units.withColumnRenamed("y", "outcome"), phases)
    n_units = col("n_treatment") + col("n_control")
    dof = n_units - col("n_strata") - 2
    std_error = when(dof >= 1, sqrt(n_units / dof * col("scores")) / col("xx"))
    return unadjusted.join(broadcast(scores), "scope", "left").select(
        "scope",
        "n_strata",
        "n_treatment",
        "n_control",
        "control_mean",
        col("fit").alias("effect"),
        std_error.alias("std_error"),
        (col("fit") - CONFIDENCE_Z_SCORE * std_error).alias("ci_low"),
        (col("fit") + CONFIDENCE_Z_SCORE * std_error).alias("ci_high"),
        col("slope").alias(f"{covariate}_slope"),
        col("effect").alias("unadjusted_effect"),
        col("std_error").alias("unadjusted_std_error"),
    )


def trimming_bounds(units: DataFrame, phases: Sequence[str]) -> DataFrame:
    """Compute attrition (null ``outcome``) by ``group`` and Lee (2009) bounds on the effect, per phase and pooled.

    The group with less attrition is trimmed to the other's response rate, once from each tail. A unit at the cutoff
    gets a fractional weight. Outcomes are ranked in slices, so groups can be of any size.
    """
    keys = ["scope", "group"]
    units = in_scopes(materialize(units.select("phase", "group", "outcome")))
    sizes = units.groupBy(*keys).agg(
        count("*").alias("n"), count("outcome").alias("seen")
    )
    # Each window partition holds only the two groups. Multiply before dividing to keep integer counts exact.
    min_rate_sql = "min(struct(seen / n, seen, n)) OVER (PARTITION BY scope) AS lower"
    n_retained_sql = "nullif(double(n) * lower.seen / lower.n, 0) AS kept"
    sizes = sizes.selectExpr("*", min_rate_sql).selectExpr(
        *keys, "n", "seen", n_retained_sql
    )
    ranked = number_rows(units.filter(isnotnull("outcome")), keys, ["outcome"]).join(
        broadcast(sizes), keys
    )

    def weighted_mean(group: str, weight: str) -> Column:
        return F.sum(when(col("group") == group, expr(f"outcome * {weight}")))

    def count_units(group: str, units: str) -> Column:
        return sum_or_zero(
            when((col("group") == group) & isnull("outcome"), expr(units))
        )

    low_weight, high_weight = (
        f"least(greatest(kept - ({offset}), 0), 1) / kept"
        for offset in ("position - 1", "seen - position")
    )
    return (
        add_scope_placeholders(
            ranked.unionByName(sizes, allowMissingColumns=True), phases
        )
        .groupBy("scope")
        .agg(
            count_units(TREATMENT, "n").alias("n_treatment"),
            count_units(CONTROL, "n").alias("n_control"),
            count_units(TREATMENT, "n - seen").alias("lost_treatment"),
            count_units(CONTROL, "n - seen").alias("lost_control"),
            (
                weighted_mean(TREATMENT, "1 / seen")
                - weighted_mean(CONTROL, "1 / seen")
            ).alias("difference"),
            (
                weighted_mean(TREATMENT, low_weight)
                - weighted_mean(CONTROL, high_weight)
            ).alias("effect_low"),
            (
                weighted_mean(TREATMENT, high_weight)
                - weighted_mean(CONTROL, low_weight)
            ).alias("effect_high"),
        )
    )
