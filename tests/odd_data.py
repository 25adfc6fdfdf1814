"""Small edge-case input tables with frequent nulls, duplicates, conflicting records and malformed text.

All names, codes and values are synthetic.
"""

import csv
import io
import random
from datetime import datetime, timedelta

NAN, INF = float("nan"), float("inf")

NAMES = [
    "north gate",
    "AB-CD (3RD LANE)",
    "o'NEIL's",
    'the "big", one',
    "two\nlines",
    " padded ",
]
NAMES += ["NA", "", "ÉÑ ŋa", None]
PARKS = ["old", "old", "old", "new", "#1 park", "a, b", "NA", "", None]
STRATA = ["A", "A", "A", "A", "B", "B", "C", "a", "NA", "", None]
FLAT_WINDOWS = ["9-1"] * 6 + [
    "10-2",
    "8-12",
    "11 - 3",
    "3-7",
    "9-13-2",
    "9am-1pm",
    "9",
    "NA",
    "22-30",
    "0-4",
    None,
]
LINKED_WINDOWS = ["9am-1pm"] * 5 + [
    "10am-2pm",
    "6am-10am",
    "11AM-3PM",
    "12 pm - 4 pm",
    "1pm-7pm",
    "12am-11",
]
LINKED_WINDOWS += ["NA", None]
FARES = [
    "1000",
    "2500.0",
    " 3000 ",
    "1500.5",
    "0",
    "9000-10000",
    "3000-varies",
    "4000-",
    "2,500",
    "1e3",
    "NA",
    None,
]
HEADWAYS = [None, NAN, INF, -3.0, 0.0, 2.5, 900.0] + [
    float(minutes) for minutes in range(3, 40, 2)
]
# Just before daylight saving time starts in New York, when clocks skip an hour.
BEFORE_DST_TRANSITION = datetime(2025, 3, 9, 1, 30)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table except the workbooks. Output is deterministic for a given seed."""
    rng = random.Random(seed)
    choice = rng.choice
    branches = [str(i) for i in range(1, 22)] + ["-5", "007", "3_and_-5", "_and_4"]
    route_codes = [f"r_{i}" for i in range(40)] + ["é_1"]
    branch_by_route = {code: choice(branches) for code in route_codes} | {None: None}
    stages = {
        branch: {
            "taxi_park": choice(PARKS),
            "stage": f"{branch}: {choice(NAMES)}",
            "strata": choice(STRATA),
        }
        for branch in [*branches, None]
    }

    def maybe_corrupt(value: object, *replacements: object) -> object:
        return value if rng.random() < 0.92 else choice([None, *replacements])

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8 + 1)
        rng.shuffle(rows)
        return rows

    def make_stage_fields(branch: str | None) -> dict:
        return {
            **stages[branch],
            "branch_code": branch,
            "strata": maybe_corrupt(stages[branch]["strata"], "B"),
        }

    def make_roster_row(code: str | None) -> dict:
        pooling_note = f"Yes (if pooled with {', '.join(rng.sample([*route_codes, 'nobody', ' '], choice([1, 1, 2])))})"
        merged_code = choice([None, None, f"m_{branch_by_route[code]}", "m_all"])
        return {
            **make_stage_fields(branch_by_route[code]),
            "park_name": choice(PARKS),
            "route_code": maybe_corrupt(
                code, f"{code} ", f"{code}x", str(code).upper()
            ),
            "route_name": choice(NAMES),
            "route_code_2": merged_code,
            "route_name_2": maybe_corrupt(merged_code),
            "treat_route": maybe_corrupt(
                choice(
                    ["Yes", "Yes", pooling_note, pooling_note, pooling_note, "no", "No"]
                ),
                "No ",
            ),
            "final_treatment_window": choice(FLAT_WINDOWS),
            "route_fare": choice(FARES[:5] * 3 + FARES),
        }

    def make_statistic() -> float | None:
        return maybe_corrupt(
            choice([45.0, 55.0, rng.uniform(5, 90), rng.uniform(5, 90)]),
            NAN,
            INF,
            0.0,
            -4.0,
        )

    def make_hourly_stats_row(phase: str, code: str | None, hour: int) -> dict:
        return {
            "phase": phase,
            "park_name": maybe_corrupt(stages[branch_by_route.get(code)]["taxi_park"]),
            "stage": maybe_corrupt(
                stages[branch_by_route.get(code)]["stage"],
                "no number",
                " 3: X",
                "4:X",
                ": X",
            ),
            "route_code": code,
            "route_name": choice(NAMES),
            "hr": maybe_corrupt(hour, 25, -1, 23),
            "n": maybe_corrupt(rng.randint(1, 30), 0),
            **{name: make_statistic() for name in ("mean", "iqr", "p25", "p50", "p75")},
        }

    departures = []
    for form_id in range(45):
        code, phase = choice(route_codes[:12]), choice(["phase2", "phase3"])
        departed_at = BEFORE_DST_TRANSITION + timedelta(
            days=choice([0, 0, -2, 1, 8, 9, 15])
        )
        for obs_index in range(rng.randint(1, 14)):
            gap_minutes = choice([0, 5, 6, 7.5, 20])
            departed_at += timedelta(minutes=gap_minutes)
            row = {
                "obs_id": form_id * 100 + obs_index,
                "form_id": form_id,
                "observer_id": maybe_corrupt(form_id % 3, 9),
                "phase": phase,
                "park_name": choice(PARKS),
                "stage": maybe_corrupt(stages[branch_by_route[code]]["stage"]),
                "route_code": maybe_corrupt(code, code.upper()),
                "route_name": choice(NAMES),
                "departed_at": maybe_corrupt(departed_at),
                "hr": maybe_corrupt(choice([9, 10, 11]), 99, -1),
                "headway": choice(
                    [float(gap_minutes), gap_minutes + 1.0, choice(HEADWAYS)]
                ),
            }
            for delay_hours in rng.sample(
                [0.5, 1, 24, 24.001, 100], choice([1, 1, 2, 3])
            ):
                overrides = choice(
                    [
                        {},
                        {},
                        {"headway": choice(HEADWAYS)},
                        {"hr": 12, "route_code": choice(route_codes)},
                    ]
                )
                departures.append(
                    {
                        **row,
                        **overrides,
                        "submitted_at": departed_at + timedelta(hours=delay_hours),
                    }
                )

    def make_stage_file(file_id: int) -> dict:
        header = rng.sample(
            [choice(["taxi_park", "park_name"]), "stage", "branch_code", "stratum", ""],
            choice([4, 5, 5]),
        )
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=choice(["\n", "\r\n"]),
            quoting=choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        )
        writer.writerow(header)
        for _ in range(choice([0, 8, 8, 12])):
            cells = {
                "stage": choice(NAMES),
                "branch_code": maybe_corrupt(rng.randint(-9, 150), "007"),
                "stratum": choice(STRATA),
            }
            record = [cells.get(name, choice(PARKS)) for name in header]
            writer.writerow(maybe_corrupt(record, record[1:], [*record, "spare"]) or [])
        content = choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()
        phase = choice(["phase2", "phase3"])
        return {
            "file_id": file_id,
            "phase": phase,
            "file_path": f"{file_id}.csv",
            "content": content,
        }

    return {
        "departures": add_duplicates(departures),
        "hourly_stats": add_duplicates(
            [
                make_hourly_stats_row(phase, code, hour)
                for phase in ("phase2", "phase3")
                for code in [*route_codes[3:], None, "r_", "e_1", "_r0"]
                for hour in rng.sample(range(7, 19), choice([2, 9, 11, 12]))
            ]
        ),
        "route_roster": add_duplicates(
            [make_roster_row(code) for code in [*route_codes, *route_codes[:4], None]]
        ),
        "stage_roster": add_duplicates(
            [
                {
                    **make_stage_fields(branch),
                    "status": maybe_corrupt("Working with", "working with"),
                    "queue_code": maybe_corrupt(f"{branch}{queue}"),
                    "final_time_window": choice(LINKED_WINDOWS),
                }
                for branch in [*branches[1:], None]
                for queue in choice(["A", "A", "A", "AB"])
            ]
        ),
        "route_list": add_duplicates(
            [
                {
                    "branch_code": maybe_corrupt(branch_by_route[code]),
                    "route_code": maybe_corrupt(
                        code.upper().replace("_", "-"), f" {code}"
                    ),
                    "routes": choice(NAMES),
                    "fares": choice(FARES[:6] * 2 + FARES),
                    "final_ish_decision_for_stage_meetings": maybe_corrupt(
                        choice(["include"] * 4 + ["exclude"]), "Include"
                    ),
                    "route_length": maybe_corrupt(f"{rng.uniform(1, 30):.1f}", "12 km"),
                }
                for code in [*route_codes, *route_codes[:6]]
            ]
        ),
        "pilot_strata": add_duplicates(
            [
                {"stage": name, "stratum": choice(STRATA)}
                for name in [*NAMES, *branches, *branches[:4], "North Gate"]
            ]
        ),
        "roster_edits": add_duplicates(
            [
                {
                    **make_roster_row(choice(route_codes[:20])),
                    **choice([{}, {}, {"branch_code": str(100 + edit_id)}]),
                    "edit_id": edit_id,
                    "edited_at": BEFORE_DST_TRANSITION
                    + timedelta(hours=rng.randint(0, 3)),
                    "received_at": BEFORE_DST_TRANSITION
                    + timedelta(days=rng.randint(1, 6)),
                    "edit_kind": maybe_corrupt(
                        choice(["upsert", "upsert", "delete"]), "UPSERT"
                    ),
                }
                for edit_id in range(35)
            ]
        ),
        "stage_exceptions": add_duplicates(
            [
                {"stage": stages[branch_by_route[code]]["stage"], "route_code": code}
                for code in rng.sample(route_codes, 4)
            ]
        ),
        "excluded_queues": add_duplicates(
            [{"queue_code": f"{branch}B"} for branch in branches[::2]]
        ),
        "target_overrides": add_duplicates(
            [
                {
                    "route_code": maybe_corrupt(choice(route_codes)),
                    "target_freq": choice([20.0, 20.0, 12.5, 0.0, NAN, INF, None]),
                }
                for _ in range(25)
            ]
        ),
        "stage_files": [make_stage_file(file_id) for file_id in range(12)],
    }
