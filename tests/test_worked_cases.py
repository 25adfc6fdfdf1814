"""Tests that compare reports with hand-calculated results on small inputs. All test data is synthetic.

An hour with a mean and p75 headway of 40 minutes has a target of 20 and needs (40 - 20) * 14 / 40 = 7 seats.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest

from seatwise.catalog import discover_jobs
from seatwise.operators.rosters import DECISION_COLUMN
from seatwise.plans.runs import linked_phase_with_mergers
from seatwise.sources.tables import read_table
from tests.support import assert_same_rows, read_csv_output, write_inputs

NOON = datetime(2025, 3, 3, 12)
SECONDS_PER_DAY = 86_400
# With the published seed, a stratum's only stage is assigned to treatment in HEADS and control in TAILS, in both waves.
HEADS, TAILS = "C", "B"


def hour(code, hr=9, mean=40.0, *, stage="1: Hill", phase="phase2", **more) -> dict:
    return {
        "phase": phase,
        "stage": stage,
        "route_code": code,
        "hr": hr,
        "mean": mean,
        "p75": mean,
        **more,
    }


def route(code, branch="1", strata=HEADS, **more) -> dict:
    defaults = {
        "treat_route": "Yes",
        "final_treatment_window": "9-1",
        "route_fare": "1000",
    }
    return {
        "route_code": code,
        "branch_code": branch,
        "strata": strata,
        **defaults,
        **more,
    }


def listed(code, branch="1", decision="include", **more) -> dict:
    return {
        "route_code": code,
        "branch_code": branch,
        DECISION_COLUMN: decision,
        "fares": "1000",
        **more,
    }


def stage(branch, strata=HEADS) -> dict:
    defaults = {
        "status": "Working with",
        "queue_code": "q",
        "final_time_window": "9am-1pm",
    }
    return {"branch_code": branch, "strata": strata, **defaults}


def make_departure(obs_id, headway, left=0, sent=0, **more) -> dict:
    timestamps = {
        "departed_at": NOON + timedelta(seconds=left),
        "submitted_at": NOON + timedelta(seconds=sent),
    }
    defaults = {"form_id": 1, "phase": "phase2", "route_code": "a", "hr": 9}
    return {"obs_id": obs_id, "headway": headway, **defaults, **timestamps, **more}


def make_roster_edit(edit_id, edit_kind, row) -> dict:
    return {"edit_id": edit_id, "edit_kind": edit_kind, "edited_at": NOON, **row}


def figures(code, hr=9, **more) -> dict:
    return hour(code, hr, **{"n": 3, "p25": 10.0, "p50": 20.0, "iqr": 30.0, **more})


# Rounded seat counts for a 40-minute headway: (divisor, step) -> (14-seat vehicle, 18-seat vehicle).
SEATS = {
    (1.5, 1): (5, 6),
    (1.5, 5): (5, 7),
    (1.5, 10): (4, 4),
    (2.0, 1): (7, 9),
    (2.0, 5): (7, 9),
    (2.0, 10): (7, 9),
    (3.0, 1): (9, 12),
    (3.0, 5): (9, 11),
    (3.0, 10): (10, 14),
}

# Job name -> (input tables, expected rows).
CASES = {
    "slowest_window": (
        {
            "hourly_stats": [
                hour("a", hr, mean)
                for hr, mean in enumerate([10, 30, 20, 20, 10, 30, 10], 6)
            ]
            + [hour("b", hr, stage="2: Gap") for hr in (6, 7, 8, 10, 22, 23, 0, 1)]
        },
        [("phase2", "1", 6, 10, 20.0, 4)],
    ),
    "subsidy_budget": (
        {
            "route_roster": [
                route("a"),
                route("b", route_fare="?"),
                route("c", final_treatment_window="9-11"),
            ],
            "hourly_stats": [
                hour("a"),
                hour("b", park_name="Old"),
                hour("c", stage="9: Far", park_name="Old"),
            ],
        },
        [
            ("park", "phase2", "Treatment", None, 1, 0, 7000.0, 28000.0),
            ("park", "phase2", "Treatment", "Old", 1, 1, 0.0, 0.0),
            ("park", "phase2", "Unassigned", "Old", 1, 0, 7000.0, 14000.0),
            ("group", "phase2", "Treatment", None, 2, 1, 7000.0, 28000.0),
            ("group", "phase2", "Unassigned", None, 1, 0, 7000.0, 14000.0),
            ("phase", "phase2", None, None, 3, 1, 14000.0, 42000.0),
            ("total", None, None, None, 3, 1, 14000.0, 42000.0),
        ],
    ),
    "payment_review": (
        {
            "route_roster": [
                route("fine"),
                route("free", route_fare=None),
                route("even"),
                route("fast"),
            ]
            + [
                route("split"),
                route("split", strata=None, final_treatment_window="9-11"),
            ],
            "hourly_stats": [
                hour("fine"),
                hour("free"),
                hour("even", p75=20.0),
                hour("fast", mean=4.0),
                hour("split"),
            ],
        },
        [
            ("phase2", "free", "no_price", 1, 7, None),
            ("phase2", "even", "no_seats", 1, 0, 0.0),
            ("phase2", "fast", "no_target", 1, 14, 14000.0),
            ("phase2", "split", "several_windows", 2, 7, 7000.0),
            ("phase2", "split", "several_labels", 2, 7, 7000.0),
        ],
    ),
    "treated_stage_offers": (
        {
            "route_roster": [
                route("a"),
                route("a", final_treatment_window="9-11"),
                route("B", route_fare=None),
            ]
            + [route("c", "2", TAILS)],
            "hourly_stats": [hour("a"), hour("B"), hour("c", stage="2: Gate")],
            "stage_roster": [stage("7")],
            "route_list": [listed("x", "7")],
        },
        [
            ("phase2", "1", HEADS, 2, 1, "B, a", 7, 7000.0),
            ("phase3", "7", HEADS, 0, 0, "", 0, 0.0),
        ],
    ),
    "eligibility_funnel": (
        {
            "route_roster": [
                route("a", treat_route="No"),
                route("a", final_treatment_window="NA"),
                route("unseen"),
            ]
            + [route("late"), route("a")],
            "route_list": [
                listed(None),
                listed("a", decision="exclude"),
                listed("a", "unknown"),
                listed("A"),
            ],
            "stage_roster": [stage("1")],
            "hourly_stats": [
                hour("a"),
                hour("late", 13),
                hour("a", 12, phase="phase3"),
            ],
        },
        [
            ("phase2", outcome, 1, 0.2)
            for outcome in (
                "ineligible",
                "no_window",
                "no_statistics",
                "no_hours",
                "priced",
            )
        ]
        + [
            ("phase3", outcome, 1, 0.25)
            for outcome in ("no_code", "ineligible", "no_stage", "priced")
        ],
    ),
    "observer_quality": (
        {
            "departures": [
                make_departure(1, 10.0, sent=SECONDS_PER_DAY),
                make_departure(2, 7.0, sent=SECONDS_PER_DAY + 1, form_id=2),
            ]
            + [
                make_departure(3, 7.0),
                make_departure(3, 0.0, sent=9 * SECONDS_PER_DAY),
                make_departure(4, 3.0),
                make_departure(4, 3.0, sent=5),
            ]
            + [
                make_departure(5, 4.0, observer_id=8),
                make_departure(5, None, sent=1, observer_id=9),
            ]
        },
        [(None, 2, 4, 4, 0.5, 1, 1), (9, 1, 1, 0, None, 1, 0)],
    ),
    "headway_clock_check": (
        {
            "departures": [
                make_departure(1, None),
                make_departure(2, 9.0, left=600),
                make_departure(3, 9.0, left=1201),
            ]
            + [
                make_departure(4, float("nan"), left=1201),
                make_departure(5, None, left=9999, form_id=2),
            ]
        },
        [(3, 1, 2, 9.0, 601 / 60, "mismatch"), (4, 1, 3, None, 0.0, "missing")],
    ),
    "stats_validate": (
        {
            "hourly_stats": [
                figures("fine"),
                figures("twice"),
                figures("twice", n=0),
                figures("night", 24),
            ]
            + [
                figures("gap", p50=None, iqr=-1.0),
                figures("zero", p75=0.0),
                figures("off", iqr=30.00001),
            ]
        },
        [("phase2", "twice", 9, "repeated", 2), ("phase2", "twice", 9, "bad_count", 1)]
        + [
            ("phase2", "night", 24, "bad_key", 1),
            ("phase2", "gap", 9, "missing_figure", 1),
        ]
        + [
            ("phase2", "zero", 9, rule, 1)
            for rule in ("bad_order", "bad_iqr", "zero_p75")
        ]
        + [("phase2", "off", 9, "bad_iqr", 1)],
    ),
    "reprice_after_edits": (
        {
            "route_roster": [route("dearer"), route("gone"), route("renamed")],
            "hourly_stats": [
                hour(code) for code in ("dearer", "gone", "renamed", "new")
            ],
            "roster_edits": [
                make_roster_edit(1, "delete", route("dearer")),
                make_roster_edit(2, "upsert", route("dearer", route_fare="2000")),
            ]
            + [
                make_roster_edit(3, "delete", route("gone")),
                make_roster_edit(4, "upsert", route("renamed", route_name="Other")),
            ]
            + [make_roster_edit(5, "upsert", route("new"))],
        },
        [
            ("dearer", "changed", 1000.0, 2000.0, 7, 7, 7000.0, 14000.0),
            ("gone", "removed", 1000.0, None, 7, None, 7000.0, None),
            ("new", "added", None, 1000.0, None, 7, None, 7000.0),
        ],
    ),
    "cross_phase_overlap": (
        {
            "route_roster": [
                route("a", "52"),
                route("b", "8", "Other"),
                route("c", "-8", TAILS),
            ]
            + [route("d", "3", "One"), route("d", "3", "Two")],
            "stage_roster": [stage("52_and_-8", TAILS), stage("3")],
            "route_list": [listed("x", "52_and_-8"), listed("y", "3")],
        },
        [
            ("52", "52_and_-8", "Treatment", "Control", True),
            ("-8", "52_and_-8", "Control", "Control", False),
            ("3", "3", None, "Treatment", None),
        ],
    ),
    "baseline_drift": (
        {
            "hourly_stats": [
                hour("a", 9, 30.0),
                hour("a", 9, 50.0),
                hour("a", 10, 20.0),
                hour("a", 11),
            ]
            + [hour("z", 9, 0.0)],
            "departures": [
                make_departure(1, 10.0),
                make_departure(2, 30.0),
                make_departure(3, 10.0, hr=10),
                make_departure(4, 99.0, hr=12),
            ]
            + [make_departure(5, 5.0, route_code="z")],
        },
        [("phase2", "a", 2, 3, 30.0, 15.0, 0.5), ("phase2", "z", 1, 1, 0.0, 5.0, None)],
    ),
    "price_sensitivity": (
        {
            "route_roster": [route("a"), route("free", route_fare=None)],
            "hourly_stats": [hour("a"), hour("free")],
        },
        [
            ("phase2", *rule, capacity, 1, n, n * 1000.0)
            for rule, seats in SEATS.items()
            for capacity, n in zip((14, 18), seats)
        ]
        + [
            ("phase3", *rule, capacity, 0, 0, 0.0)
            for rule in SEATS
            for capacity in (14, 18)
        ],
    ),
    "roster_key_conflicts": (
        {
            "route_roster": [route("same"), route("same"), route(None), route(None)]
            + [
                route("odd", "2"),
                route("odd", "2", None, route_fare="1500"),
                route("odd", "3", treat_route="No"),
            ]
        },
        [
            ("phase2", "route", "same", 2, 1, ""),
            ("phase2", "route", "odd", 2, 2, "route_fare,strata"),
            ("phase2", "stage", "2", 2, 2, "strata"),
        ],
    ),
    "unmatched_routes": (
        {
            "route_roster": [
                route("a"),
                route("a", treat_route="No"),
                route("b", treat_route="No"),
            ]
            + [route("c", treat_route=None)],
            "route_list": [listed("X-1"), listed("Y-1"), listed(None)],
            "hourly_stats": [
                hour("A"),
                hour("A"),
                hour("b"),
                hour(None),
                hour("x_1", phase="phase3"),
            ],
        },
        [
            ("phase2", "a", "roster_only", 2),
            ("phase2", "A", "survey_only", 2),
            ("phase3", "y_1", "roster_only", 1),
        ],
    ),
    # Stages 3 and 2 have the lowest random draws and are assigned to treatment. With x = 1/2 and residuals of
    # 2 and 4, the variance of the effect is 4 / 2 * (4 + 4 + 16 + 16) / 4.
    "treatment_effect": (
        {
            "route_roster": [route(branch, branch) for branch in "1234"],
            "departures": [
                make_departure(obs_id, headway, route_code=branch)
                for obs_id, (branch, headway) in enumerate(
                    zip("33241", (6.0, 10.0, 12.0, 16.0, 24.0))
                )
            ]
            + [make_departure(9, 99.0, route_code="1", hr=13)],
        },
        [(scope, 1, 2, 2, 20.0, -10.0, 20**0.5) for scope in ("phase2", "pooled")]
        + [("phase3", 0, 0, 0, *[None] * 3)],
    ),
    # Headways of 20 and 60 have a mean of 40 and a p75 of 50, giving 8.4 seats, priced at the edited fare.
    "further_waves_run": (
        {
            "route_roster": [route("a")],
            "roster_edits": [
                make_roster_edit(1, "upsert", route("a", route_fare="2000"))
            ],
            "stage_roster": [stage("1")],
            "route_list": [listed("A")],
            "departures": [
                make_departure(obs_id, headway, stage="1: Hill")
                for obs_id, headway in enumerate((20.0, 60.0))
            ]
            + [make_departure(2, 40.0, phase="phase3")],
        },
        [
            (
                "phase4",
                None,
                "1",
                "Hill",
                HEADS,
                "a",
                None,
                "9:00",
                "13:00",
                20.0,
                2000.0,
                8,
                16000.0,
                "Treatment",
            ),
            (
                "phase5",
                None,
                "1",
                None,
                HEADS,
                "a",
                None,
                "9:00",
                "13:00",
                20.0,
                1000.0,
                7,
                7000.0,
                "Treatment",
            ),
        ],
    ),
    "route_list_code_repair": (
        {
            "stage_roster": [stage("1")],
            "route_list": [listed("RIGHT"), listed("TYPO-1"), listed("twin")],
            "hourly_stats": [
                hour(code, phase="phase3")
                for code in ("right", "Typo_11", "twin1", "twin2")
            ],
            "target_overrides": [{"route_code": "Typo_11", "target_freq": 0.0}],
        },
        [
            (
                None,
                "1",
                None,
                HEADS,
                "right",
                None,
                "9:00",
                "13:00",
                20.0,
                1000.0,
                7,
                7000.0,
                False,
            ),
            (
                None,
                "1",
                None,
                HEADS,
                "Typo_11",
                None,
                "9:00",
                "13:00",
                0.0,
                1000.0,
                14,
                14000.0,
                True,
            ),
        ],
    ),
}


@pytest.fixture(scope="module")
def running(spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield a future for each case's job on its own inputs. Jobs run concurrently because they mostly wait."""
    data_dirs = {
        name: write_inputs(tmp_path_factory.mktemp(name), **tables)
        for name, (tables, _) in CASES.items()
    }
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda job: discover_jobs()[job](spark, data_dirs[job]).toArrow(), name
        )
        for name in CASES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_calculated_result(running, name):
    assert_same_rows(running[name].result(), CASES[name][1])


def test_linked_wave_uses_unweighted_mean_for_merged_routes(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in",
        stage_roster=[stage("1")],
        route_list=[
            listed("A"),
            listed("B", fares="1000-3000"),
            listed("C-1", routes="own NAME"),
        ],
        hourly_stats=[
            hour(code, 9, mean, phase="phase3")
            for code, mean in (("a", 20.0), ("b", 80.0), ("c_1", 40.0))
        ],
        target_overrides=[{"route_code": "a", "target_freq": 5.0}],
    )
    route_list_df = read_table(spark, data_dir, "route_list").selectExpr(
        "*",
        "IF(route_code < 'C', 'A-B', NULL) AS route_code_2",
        "IF(route_code < 'C', 'a (JOINT)', NULL) AS route_name_2",
    )
    payments_df = linked_phase_with_mergers(
        spark, data_dir, str(tmp_path / "out"), route_list_df
    )
    assert_same_rows(
        payments_df.select(
            "route_code_2", "route_name_2", "target_freq_route", "payment_value"
        ),
        [("A-B", "A (Joint)", 25.0, 21000.0), ("c_1", "Own Name", 20.0, 7000.0)],
    )
    route_mappings = {
        (row["route_code"], row["route_code_2"])
        for row in read_csv_output(tmp_path / "out/phase3/route_hourly")
    }
    assert route_mappings == {("a", "A-B"), ("b", "A-B"), ("c_1", "c_1")}
