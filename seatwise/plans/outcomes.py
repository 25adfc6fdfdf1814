"""Jobs for covariate-adjusted treatment effects, attrition bounds and power analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seatwise.design import SEED, WAVES
from seatwise.operators import effects, power
from seatwise.operators.assignment import assign_stages
from seatwise.operators.departures import accepted_departures
from seatwise.plans.trial import Trial
from seatwise.workspace import materialize

UNIT_KEYS = ["phase", "branch_code"]


def treatment_effect_adjusted(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Estimate the treatment effect with each stage's baseline headway as a covariate to reduce variance.

    Returns one row per wave plus a pooled row. Stages missing an outcome or baseline are excluded from both the
    adjusted and unadjusted estimates, so they use the same sample. ``ci_low`` and ``ci_high`` bound the 95%
    confidence interval.
    """
    trial = Trial(spark, data_dir)
    units_df = assign_stages(materialize(trial.baselines()), seed).join(
        _outcomes(trial), UNIT_KEYS
    )
    return effects.adjusted_effect(
        units_df.withColumnRenamed("headway", "baseline"), WAVES
    )


def attrition_bounds(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Count unobserved stages per group and compute trimming bounds for differential attrition.

    ``difference`` is the unadjusted difference between the groups' observed stages. With equal attrition rates, it
    would lie between ``effect_low`` and ``effect_high``. All three are null if a group has no observed stage.
    """
    trial = Trial(spark, data_dir)
    return effects.trimming_bounds(
        trial.assignment(seed).join(_outcomes(trial), UNIT_KEYS, "left"), WAVES
    )


def trial_power(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    planned_days: Sequence[int] = power.PLANNED_DAYS,
    wanted_share: float = power.TARGET_RELATIVE_EFFECT,
) -> DataFrame:
    """Compute the next wave's minimum detectable headway effect and required sample size by survey days per stage.

    Adding days only reduces the contribution of ``day_variance``; reducing that of ``stage_variance`` requires more
    stages. By default, ``stages_needed`` is sized to detect a 10% change in mean headway.
    """
    trial = Trial(spark, data_dir)
    daily_df = trial.assignment(seed).join(_outcomes(trial, "survey_day"), UNIT_KEYS)
    return power.power_table(
        power.variance_components(daily_df, WAVES), planned_days, wanted_share
    )


def _outcomes(trial: Trial, *group_cols: str) -> DataFrame:
    return effects.stage_outcomes(
        accepted_departures(trial.table("departures")), trial.routes(), *group_cols
    )
