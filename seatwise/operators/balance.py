"""Baseline covariate balance between treatment and control stages."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from seatwise.design import CONTROL, SEED, TREATMENT
from seatwise.functions.numbers import TOLERANCE
from seatwise.operators import create_phase_placeholders
from seatwise.operators.assignment import assign_stages
from seatwise.operators.grouped import group_apply

# Maps each baseline measure to the column of the merged hourly data that it averages.
MEASURES = {"headway": "oaf", "fare": "max_route_fare", "seats": "calculated_payments"}

ATTEMPTS_PER_PASS = 10
# Must be even so that no pair is split across chunks.
PAIRING_CHUNK_ROWS = 10_000


def stage_baselines(units: DataFrame, merged_hours: DataFrame) -> DataFrame:
    """Return each unit's route count, priced hour count and the mean of each measure over those hours."""
    keys = ["phase", "branch_code"]
    baselines = merged_hours.groupBy(*keys).agg(
        count_distinct("route_code").alias("n_routes"),
        count("*").alias("n_hours"),
        *[avg(column).alias(measure) for measure, column in MEASURES.items()],
    )
    return (
        units.select(*keys, "taxi_park", "strata")
        .join(baselines, keys, "left")
        .fillna(0, ["n_routes", "n_hours"])
    )


def compare_groups(
    assignments: DataFrame, keys: Sequence[str] = ("phase",)
) -> DataFrame:
    """Compute each measure's group sizes, group means and mean difference in pooled standard deviations."""
    templates = {
        "n": "count({0})",
        "mean": "avg({0})",
        "variance": "var_samp({0})",
        "varies": "min({0}) < max({0})",
    }
    value_exprs = {
        "treatment": f"IF(group = '{TREATMENT}', value, NULL)",
        "control": f"IF(group = '{CONTROL}', value, NULL)",
    }
    return (
        assignments.unpivot([*keys, "group"], list(MEASURES), "measure", "value")
        .groupBy(*keys, "measure")
        .agg(
            *[
                expr(f"{template.format(value_expr)} AS {statistic}_{group}")
                for statistic, template in templates.items()
                for group, value_expr in value_exprs.items()
            ]
        )
        .selectExpr(
            *keys,
            "measure",
            "n_treatment",
            "n_control",
            "mean_treatment",
            "mean_control",
            """CASE WHEN least(n_treatment, n_control) > 1 AND (varies_treatment OR varies_control)
               THEN try_divide(mean_treatment - mean_control, sqrt((variance_treatment + variance_control) / 2))
               END AS std_diff""",
        )
    )


def balance_table(assignments: DataFrame, phases: Sequence[str]) -> DataFrame:
    """Run ``compare_groups`` with output rows for all ``phases``, including those without units."""
    placeholders = create_phase_placeholders(assignments.sparkSession, phases)
    return compare_groups(
        assignments.select("phase", "group", *MEASURES).unionByName(
            placeholders, allowMissingColumns=True
        )
    )


class RandomizationAttempt(NamedTuple):
    """The balance result of one randomization attempt for a phase."""

    attempt: int
    imbalance: float
    balanced: bool


def rerandomize(
    baselines: DataFrame,
    phases: Sequence[str],
    seed: int = SEED,
    max_attempts: int = 50,
) -> DataFrame:
    """Rerandomize each phase with successive seeds until it is balanced, falling back to its best attempt.

    An attempt is balanced if no standardized difference exceeds 2 / sqrt(units). Several seeds are tried per pass
    over the data, and only one value per phase and seed is collected to the driver.
    """
    result = lit(None).cast("struct<attempt int, imbalance double, balanced boolean>")
    for phase, best_attempt in _best_attempts(
        baselines, phases, seed, max_attempts
    ).items():
        attempt_struct = struct(
            *[lit(value).alias(name) for name, value in best_attempt._asdict().items()]
        )
        result = when(col("phase") == phase, attempt_struct).otherwise(result)
    units = baselines.where(col("phase").isin(*phases)).withColumns(
        {name: result[name] for name in RandomizationAttempt._fields}
    )
    return _assign_attempts(units, seed)


def _assign_attempts(units: DataFrame, seed: int) -> DataFrame:
    """Assign each row to a group using the seed of its ``attempt``; attempt 1 uses ``seed`` itself."""
    return assign_stages(units, col("attempt").cast("long") + (seed - 1))


def _best_attempts(
    baselines: DataFrame, phases: Sequence[str], seed: int, max_attempts: int
) -> dict[str, RandomizationAttempt]:
    """Return the best randomization attempt for each phase that has units."""
    unit_counts = dict(
        baselines.where(col("phase").isin(*phases)).groupBy("phase").count().collect()
    )
    results: dict[str, list[RandomizationAttempt]] = {
        phase: [] for phase in unit_counts
    }
    pending_phases, pending_attempts = list(unit_counts), list(
        range(1, max_attempts + 1)
    )
    while pending_phases and pending_attempts:
        batch = pending_attempts[:ATTEMPTS_PER_PASS]
        pending_attempts = pending_attempts[ATTEMPTS_PER_PASS:]
        replicated = baselines.where(col("phase").isin(pending_phases)).withColumn(
            "attempt", explode(lit(batch))
        )
        imbalances = (
            compare_groups(_assign_attempts(replicated, seed), ["phase", "attempt"])
            .groupBy("phase", "attempt")
            .agg(expr("coalesce(max(abs(std_diff)), 0D)"))
        )
        for phase, attempt, imbalance in imbalances.collect():
            results[phase].append(
                RandomizationAttempt(
                    attempt, imbalance, imbalance <= 2 / math.sqrt(unit_counts[phase])
                )
            )
        pending_phases = [
            phase
            for phase in pending_phases
            if not _select_best_attempt(results[phase]).balanced
        ]
    return {
        phase: _select_best_attempt(attempts) for phase, attempts in results.items()
    }


def _select_best_attempt(
    attempts: Sequence[RandomizationAttempt],
) -> RandomizationAttempt:
    """Return the first balanced attempt or, if there is none, the first with the lowest imbalance."""
    min_imbalance = min(attempt.imbalance for attempt in attempts)
    balanced = [attempt for attempt in attempts if attempt.balanced]
    return min(
        balanced
        or [
            attempt
            for attempt in attempts
            if attempt.imbalance <= min_imbalance + TOLERANCE
        ]
    )


def matched_pairs(baselines: DataFrame) -> DataFrame:
    """Pair stages in headway order within each park and stratum. An odd count leaves the last stage unpaired."""

    def pair_adjacent_stages(stages: pd.DataFrame) -> pd.DataFrame:
        padding = [None] * (len(stages) % 2)
        codes = stages["branch_code"].tolist() + padding
        headways = stages["headway"].tolist() + padding
        return pd.DataFrame(
            {
                "pair_no": (stages["position"].to_numpy()[::2] + 1) // 2,
                "first_code": codes[::2],
                "second_code": codes[1::2],
                "first_headway": headways[::2],
                "second_headway": headways[1::2],
            }
        )

    keys = ["phase", "taxi_park", "strata"]
    stages = baselines.where(isnotnull("headway")).select(
        *keys, "branch_code", "headway", F.round("headway", 6).alias("rounded")
    )
    return group_apply(
        stages,
        keys,
        pair_adjacent_stages,
        "pair_no long, first_code string, second_code string, first_headway double, second_headway double",
        order=["rounded", "branch_code"],
        chunk_rows=PAIRING_CHUNK_ROWS,
    )
