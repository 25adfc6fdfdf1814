"""Test pricing against hand-calculated results for a few synthetic routes."""

import pytest

from seatwise.design import FLAT, LINKED, PricingRule
from seatwise.operators.rosters import DECISION_COLUMN
from seatwise.plans import pricing, steps
from seatwise.plans.trial import Trial
from tests.support import assert_same_rows, write_inputs


def make_hourly_stats_rows(phase, route_code, hourly_stats, stage="12: Hilltop"):
    return [
        {"phase": phase, "park_name": "old", "stage": stage, "route_code": route_code}
        | {"hr": hr, "n": n, "mean": mean, "p75": p75}
        for hr, n, mean, p75 in hourly_stats
    ]


def make_flat_route(route_code, window="9-1", fare="1000", merged=None, decision="Yes"):
    return {
        "route_code": route_code,
        "route_code_2": merged,
        "treat_route": decision,
        "final_treatment_window": window,
        "route_fare": fare,
    }


def make_linked_route(route_code, branch_code, fares):
    return {
        "route_code": route_code,
        "branch_code": branch_code,
        "fares": fares,
        DECISION_COLUMN: "include",
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("worked"),
        route_roster=[
            make_flat_route("plain", fare="5000"),
            make_flat_route("busy", fare="2500", merged="pool"),
            make_flat_route("quiet", fare="2000", merged="pool"),
            make_flat_route("early", "9-10", merged="split"),
            make_flat_route("late", "4-6", merged="split"),
            make_flat_route("fast"),
            make_flat_route("gappy", fare="2,500"),
            make_flat_route("refused", decision="No"),
            make_flat_route("shadowed"),
        ],
        stage_exceptions=[{"stage": "7: Ferry", "route_code": "other"}],
        stage_roster=[
            {
                "branch_code": "1",
                "status": "Working with",
                "queue_code": "1A",
                "final_time_window": "9am-1pm",
            },
            {
                "branch_code": "1",
                "status": "Working with",
                "queue_code": "1B",
                "final_time_window": "8am-12pm",
            },
            {
                "branch_code": "2",
                "status": "Working with",
                "queue_code": "2A",
                "final_time_window": "3pm-7pm",
            },
        ],
        excluded_queues=[{"queue_code": "1B"}],
        route_list=[
            make_linked_route("BY-HAND", "1", "9000-10000"),
            make_linked_route("DISPUTED", "1", "4000.0"),
            make_linked_route("EVENING", "2", "1000"),
        ],
        target_overrides=[
            {"route_code": route_code, "target_freq": target}
            for route_code, target in [
                ("by_hand", 20),
                ("by_hand", 20),
                ("by_hand", None),
                ("disputed", 5),
                ("disputed", 6),
            ]
        ],
        hourly_stats=[
            *make_hourly_stats_rows(
                FLAT,
                "plain",
                [
                    (8, 1, 99, 99),
                    (9, 1, 36, 40),
                    (10, 1, 44, 56),
                    (12, 1, 37, 70),
                    (13, 1, 99, 99),
                ],
            ),
            *make_hourly_stats_rows(FLAT, "busy", [(9, 30, 20, 30)]),
            *make_hourly_stats_rows(FLAT, "quiet", [(9, 2, 70, 110)]),
            *make_hourly_stats_rows(FLAT, "early", [(9, 1, 20, 20)]),
            *make_hourly_stats_rows(FLAT, "late", [(16, 1, 55, 140)]),
            *make_hourly_stats_rows(
                FLAT, "fast", [(9, 1, 40, 10), (10, 1, 40, 0)], stage="-15: Quarry"
            ),
            *make_hourly_stats_rows(
                FLAT, "gappy", [(9, 1, 80, 40), (9, 1, None, 40), (10, 1, 40, 40)]
            ),
            *make_hourly_stats_rows(FLAT, "refused", [(9, 1, 40, 40)]),
            *make_hourly_stats_rows(
                FLAT, "shadowed", [(9, 1, 40, 40)], stage="7: Ferry"
            ),
            *make_hourly_stats_rows(LINKED, "by_hand", [(9, 1, 30, 40)]),
            *make_hourly_stats_rows(LINKED, "disputed", [(9, 1, 30, 30)]),
            *make_hourly_stats_rows(LINKED, "evening", [(17, 1, 20, 20)]),
        ],
    )


@pytest.fixture(scope="module")
def offers(spark, data_dir):
    """Map each priced route code to its (stage, tstart, tend, target, fare, seats, payment) rows."""
    offers_by_route = {}
    for row in (
        steps.payment_info(spark, data_dir).orderBy("target_freq_route").collect()
    ):
        offers_by_route.setdefault(row.route_code, []).append((row.stage, *row[7:]))
    return offers_by_route


def test_route_price_uses_only_hours_in_treatment_window(offers):
    # The mean headway is 39, so the target is 20. The three observed hours need 7, 9 and 10 seats.
    assert offers["plain"] == [("Hilltop", "9:00", "13:00", 20, 5000, 9, 45000)]


def test_merged_routes_use_unweighted_mean_and_highest_fare(offers):
    # Half of 45 is midway between 20 and 25, so half-to-even rounding gives 20.
    assert offers["pool"] == [("Hilltop", "9:00", "13:00", 20, 2500, 10, 25000)]


def test_windows_of_same_route_have_separate_targets_and_shared_price(offers):
    assert offers["split"] == [
        ("Hilltop", "9:00", "10:00", 10, 1000, 9, 9000),
        ("Hilltop", "16:00", "18:00", 30, 1000, 9, 9000),
    ]


def test_seats_can_be_negative_and_zero_quartile_is_skipped(offers):
    assert offers["fast"] == [("-15: Quarry", "9:00", "13:00", 20, 1000, -14, -14000)]


def test_null_statistic_excludes_hour_and_invalid_fare_gives_null_payment(offers):
    assert offers["gappy"] == [("Hilltop", "9:00", "13:00", 20, None, 7, None)]


def test_only_non_conflicting_target_overrides_apply(offers):
    assert offers["by_hand"] == [(None, "9:00", "13:00", 20, 9000, 7, 63000)]
    assert offers["disputed"] == [(None, "9:00", "13:00", 15, 4000, 7, 28000)]


def test_rejected_excluded_and_misparsed_routes_get_no_offer(offers):
    assert not {"refused", "shadowed", "evening"} & set(offers)


def test_corrected_parsing_recovers_evening_windows_and_high_fares(spark, data_dir):
    payments_df = pricing.linked_payment_corrected(spark, data_dir).select(
        "route_code", "tend", "payment_value"
    )
    expected = [
        ("by_hand", "13:00", 70000.0),
        ("disputed", "13:00", 28000.0),
        ("evening", "19:00", 7000.0),
    ]
    assert_same_rows(payments_df, expected)


def test_weighting_lowers_pooled_target(spark, data_dir):
    changed_df = pricing.weighted_target_effect(spark, data_dir).select(
        "route_code", "computed_target", "weighted_target"
    )
    assert_same_rows(changed_df, [("pool", 20.0, 10.0), ("gappy", 20.0, 30.0)])


def test_custom_pricing_rule_changes_target_and_seats(spark, data_dir):
    payments_df = Trial(
        spark, data_dir, rule=PricingRule(divisor=3, step=1, capacity=18)
    ).payments()
    assert_same_rows(
        payments_df.filter("route_code = 'plain'").select(
            "target_freq_route", "paid_seats"
        ),
        [(13.0, 14)],
    )
    with pytest.raises(ValueError):
        PricingRule(step=0)


def test_unusable_target_overrides_are_reported(spark, data_dir, tmp_path):
    pricing.target_headway(spark, data_dir, str(tmp_path))
    report_df = spark.read.parquet(
        f"{tmp_path}/reports/{LINKED}/unusable_overrides"
    ).select("route_code", "reason")
    assert_same_rows(
        report_df,
        [("by_hand", "no_target"), *[("disputed", "conflicting_targets")] * 2],
    )
