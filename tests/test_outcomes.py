"""Test the trial's outcome estimators against dense least squares and hand-calculated results.

All stages are synthetic test data.
"""

import math

import numpy as np
import pytest

from seatwise.design import CONTROL, TREATMENT
from seatwise.operators import effects, power
from seatwise.operators.ordering import MAX_GROUP_ROWS_SETTING
from seatwise.operators.skew import MAX_BROADCAST_ROWS_SETTING
from tests.support import assert_same_rows, configured, make_dataframe

UNITS_SCHEMA = (
    "phase string, strata string, group string, outcome double, baseline double"
)
LARGE_DATA_SETTINGS = {MAX_GROUP_ROWS_SETTING: 2, MAX_BROADCAST_ROWS_SETTING: 2}


def fit_ols_hc1(
    regressors: np.ndarray, outcomes: np.ndarray
) -> tuple[list[float], float]:
    """Return the OLS coefficients and the HC1 standard error of the first coefficient."""
    pseudoinverse = np.linalg.pinv(regressors)
    residuals = outcomes - regressors @ pseudoinverse @ outcomes
    n, k = regressors.shape
    return (pseudoinverse @ outcomes).tolist(), math.sqrt(
        n / (n - k) * np.sum((pseudoinverse[0] * residuals) ** 2)
    )


@pytest.mark.parametrize(
    ("shift", "settings"),
    [(0, {}), (1e5, LARGE_DATA_SETTINGS)],
    ids=["plain", "shifted_and_large"],
)
def test_adjusted_effect_matches_ols_with_stratum_fixed_effects(spark, shift, settings):
    rng = np.random.default_rng(4)
    strata = rng.choice(3, 60, p=[0.7, 0.2, 0.1])
    treated = np.arange(60) % 2
    baselines = rng.uniform(10, 60, 60)
    outcomes = 5 * strata - 3 * treated + 0.8 * baselines + rng.normal(0, 1 + treated)
    groups = [(CONTROL, TREATMENT)[flag] for flag in treated]
    rows = list(
        zip(
            ["p"] * 60,
            [(None, "A", "B")[index] for index in strata],
            groups,
            outcomes,
            baselines + shift,
        )
    )
    rows += [
        ("p", "A", CONTROL, 9.0, None),
        ("p", "A", CONTROL, None, 9.0),
        ("p", "alone", CONTROL, 9.0, 9.0),
    ]
    (effect, slope, *_), std_error = fit_ols_hc1(
        np.column_stack([treated, baselines, np.eye(3)[strata]]), outcomes
    )
    (unadjusted_effect, *_), unadjusted_std_error = fit_ols_hc1(
        np.column_stack([treated, np.eye(3)[strata]]), outcomes
    )
    confidence_interval = (effect - 1.96 * std_error, effect + 1.96 * std_error)
    expected = (
        3,
        30,
        30,
        outcomes[::2].mean(),
        effect,
        std_error,
        *confidence_interval,
        slope,
        unadjusted_effect,
        unadjusted_std_error,
    )
    with configured(spark, settings):
        result_df = effects.adjusted_effect(
            make_dataframe(spark, rows, UNITS_SCHEMA), ["p", "q"]
        )
        assert_same_rows(
            result_df,
            [("p", *expected), ("pooled", *expected), ("q", 0, 0, 0, *[None] * 8)],
        )
    assert std_error < unadjusted_std_error / 3


def test_adjusted_effect_is_null_for_constant_or_collinear_baseline(spark):
    baselines = {
        "flat": (7.0, 7.0, 7.0),
        "mirror": (1.0, 2.0, 2.0),
        "exact": (2.0, 1.0, 3.0),
    }
    rows = [
        (phase, "A", *unit)
        for phase, values in baselines.items()
        for unit in zip((TREATMENT, CONTROL, CONTROL), (10.0, 20.0, 40.0), values)
    ]
    result_df = effects.adjusted_effect(
        make_dataframe(spark, rows, UNITS_SCHEMA), list(baselines)
    ).filter("scope != 'pooled'")
    assert_same_rows(
        result_df.select(
            "scope", "effect", "baseline_slope", "std_error", "unadjusted_effect"
        ),
        [
            ("flat", None, None, None, -20.0),
            ("mirror", None, None, None, -20.0),
            ("exact", -20.0, 10.0, None, -20.0),
        ],
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["small", "as_if_large"]
)
def test_trimming_bounds_trim_each_tail_of_lower_attrition_arm(spark, settings):
    arms_by_phase = {
        "uneven": ([10.0, 20.0, 30.0], [5.0] * 5 + [None]),
        "even": ([1.0, 1.0, 4.0, None], [7.0] * 6 + [None] * 2),
        "unseen": ([3.0], [None]),
        "one_sided": ([3.0], []),
    }
    rows = [
        (phase, None, group, outcome, None)
        for phase, arm_outcomes in arms_by_phase.items()
        for group, outcomes in zip((TREATMENT, CONTROL), arm_outcomes)
        for outcome in outcomes
    ]
    expected = [
        ("uneven", 3, 6, 0, 1, 15.0, 13.0, 17.0),
        ("even", 4, 8, 1, 2, -5.0, -5.0, -5.0),
        ("unseen", 1, 1, 0, 1, None, None, None),
        ("one_sided", 1, 0, 0, 0, None, None, None),
        ("absent", 0, 0, 0, 0, None, None, None),
    ]
    with configured(spark, settings):
        result_df = effects.trimming_bounds(
            make_dataframe(spark, rows, UNITS_SCHEMA), [*arms_by_phase, "absent"]
        )
        assert_same_rows(result_df.filter("scope != 'pooled'"), expected)


def test_variance_decomposes_into_within_and_between_stage_components(spark):
    # In the first wave, the within-stage variance is 8 and the variance of stage means is 200.
    # With two days per stage, day-to-day noise accounts for 8 / 2 of the latter.
    daily_outcomes = {
        "wide": ([8, 12], [28, 32]),
        "alike": ([0, 20], [1, 19]),
        "brief": ([5], [9]),
    }
    rows = [
        (phase, "A", CONTROL, str(branch), float(value))
        for phase, stages in daily_outcomes.items()
        for branch, values in enumerate(stages)
        for value in values
    ]
    daily_df = make_dataframe(
        spark,
        rows,
        "phase string, strata string, group string, branch_code string, outcome double",
    )
    assert_same_rows(
        power.power_table(
            power.variance_components(daily_df, [*daily_outcomes, "absent"]), [2]
        ).filter("scope != 'pooled'"),
        [
            ("wide", 2, 2, 20.0, 8.0, 196.0, 56.0, 1568),
            ("alike", 2, 2, 10.0, 181.0, 0.0, 5.6 * math.sqrt(181 / 4), 2839),
            ("brief", 2, 2, 7.0, None, None, None, None),
            ("absent", 2, 0, None, None, None, None, None),
        ],
    )
