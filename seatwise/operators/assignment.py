"""Stratified random assignment with exact quotas.

Units are ranked within their stratum by a hash of the seed and their key, and the top-ranked units fill the quota.
The outcome does not depend on row order, partitioning or task retries. ``scope_cols`` lists columns, such as the
phase, whose values are randomized independently of one another.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    first,
    floor,
    isnotnull,
    isnull,
    lit,
    when,
)

from seatwise.design import CONTROL, PILOT_STRATA, SEED, TREATMENT
from seatwise.functions.draws import seeded_coin, seeded_draw
from seatwise.operators import ValidationResult
from seatwise.operators.joins import join_on
from seatwise.operators.ordering import number_rows, running_total


def validate_units(
    df: DataFrame, unit_col: str, scope_cols: Sequence[str] = ()
) -> ValidationResult:
    """Validate units for randomization, rejecting rows whose ``unit_col`` key is null or duplicated."""
    keys = [*scope_cols, unit_col]
    value_cols = [name for name in df.columns if name not in keys]
    counted = df.groupBy(*keys).agg(
        count("*").alias("_rows"), *[first(name).alias(name) for name in value_cols]
    )
    reason = when(isnull(unit_col), "no_key").when(col("_rows") > 1, "repeated_key")
    return ValidationResult(
        accepted=counted.filter(isnull(reason)).select(*df.columns),
        rejected=join_on(
            df,
            counted.filter(isnotnull(reason)).select(*keys, reason.alias("reason")),
            keys,
        ),
    )


def rank_by_draw(
    units: DataFrame,
    unit_col: str,
    stratum_col: str,
    seed: int | Column = SEED,
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``seed``, each unit's ``draw``, its 1-based ``draw_rank``, and the ``stratum_size``.

    ``seed`` may be a column, to make several independent draws in one pass.
    """
    draws = units.withColumn("seed", lit(seed).cast("long"))
    draws = draws.withColumn(
        "draw", seeded_draw(col("seed"), "unit", *scope_cols, unit_col)
    )
    return number_rows(
        draws,
        ["seed", *scope_cols, stratum_col],
        ["draw", unit_col],
        "draw_rank",
        "stratum_size",
    )


def assign_groups(
    units: DataFrame,
    unit_col: str,
    stratum_col: str,
    seed: int | Column = SEED,
    scope_cols: Sequence[str] = (),
    *,
    odd: Literal["coin", "floor"] = "coin",
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Assign half of each stratum's validated units to treatment, adding ``quota`` and ``group`` to ``rank_by_draw``.

    ``odd`` controls whether an odd-sized stratum's quota is rounded by a per-stratum coin flip or always rounded down.
    If ``only`` is given, all other strata get a quota of zero.
    """
    if odd not in ("coin", "floor"):
        raise ValueError(f"odd must be 'coin' or 'floor', not {odd!r}")
    adjusted_size = col("stratum_size")
    if odd == "coin":
        adjusted_size += seeded_coin(col("seed"), *scope_cols, stratum_col).cast("long")
    quota = floor(adjusted_size / 2)
    if only is not None:
        quota = when(col(stratum_col).isin(*only), quota).otherwise(0)
    return (
        rank_by_draw(units, unit_col, stratum_col, seed, scope_cols)
        .withColumn("quota", quota)
        .withColumn(
            "group", when(expr("draw_rank <= quota"), TREATMENT).otherwise(CONTROL)
        )
    )


def validate_stages(stages: DataFrame) -> ValidationResult:
    """Apply ``validate_units`` to stages, keyed by branch code within each phase."""
    return validate_units(stages, "branch_code", ["phase"])


def assign_stages(units: DataFrame, seed: int | Column = SEED) -> DataFrame:
    """Apply ``assign_groups`` with the priced waves' design, where every stage has a treatment probability of 0.5."""
    return assign_groups(units, "branch_code", "strata", seed, ["phase"])


def enrol_in_order(
    new_stages: DataFrame, stratum_sizes: DataFrame, intake_col: str, seed: int = SEED
) -> DataFrame:
    """Assign a ``group`` to stages that join their strata later, in ascending order of ``intake_col``.

    ``stratum_sizes`` holds each stratum's ``count`` before enrolment. A stratum always meets the quota for its size, so
    an intake's quota is the increase in the stratum's, and all intakes can be randomized at once. Large intakes are
    ranked in slices. ``new_stages`` is evaluated more than once.
    """
    stratum_keys = ["phase", "strata"]
    n_new = new_stages.count()
    intakes = new_stages.groupBy(*stratum_keys, intake_col).agg(
        count("*").alias("_joining")
    )
    intakes = running_total(
        intakes,
        stratum_keys,
        [intake_col],
        col("_joining"),
        "_joined",
        "_all",
        size_bound=n_new,
    )
    adjusted_size = (
        coalesce("count", lit(0))
        + col("_joined")
        + seeded_coin(seed, *stratum_keys).cast("long")
    )
    quota = floor(adjusted_size / 2) - floor((adjusted_size - col("_joining")) / 2)
    intakes = join_on(intakes, stratum_sizes, stratum_keys, "left").select(
        *stratum_keys, intake_col, quota.alias("_places")
    )
    draws = new_stages.withColumn(
        "_draw", seeded_draw(seed, "unit", "phase", "branch_code")
    )
    ranked = number_rows(
        draws,
        [*stratum_keys, intake_col],
        ["_draw", "branch_code"],
        "_rank",
        "_size",
        size_bound=n_new,
    )
    group = when(col("_rank") <= col("_places"), TREATMENT).otherwise(CONTROL)
    with_quotas = join_on(
        ranked.drop("_draw", "_size"), intakes, [*stratum_keys, intake_col]
    )
    return with_quotas.withColumn("group", group).drop("_rank", "_places")


def validate_pilot(pilot_strata: DataFrame) -> ValidationResult:
    """Apply ``validate_units`` to pilot stages, keyed by name only, after dropping exact duplicates."""
    return validate_units(pilot_strata.distinct(), "stage")


def assign_pilot(units: DataFrame, seed: int = SEED) -> DataFrame:
    """Apply ``assign_groups`` with the pilot design: treat half of its two strata, rounded down, and no others."""
    return assign_groups(
        units, "stage", "stratum", seed, odd="floor", only=PILOT_STRATA
    )


def sample_stratified(
    units: DataFrame, unit_col: str, stratum_col: str, interval: int, seed: int = SEED
) -> DataFrame:
    """Mark one in every ``interval`` units of each stratum as ``sampled``, rounding the ``quota`` up."""
    return (
        rank_by_draw(units, unit_col, stratum_col, seed)
        .withColumn("quota", ceil(col("stratum_size") / interval))
        .withColumn("sampled", expr("draw_rank <= quota"))
    )
