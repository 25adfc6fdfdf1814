"""Edge-case tests for column expressions and header normalization."""

import hashlib
import re
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit, struct

from seatwise.functions import aggregates, clock, draws, headers, numbers, text
from tests.support import configured, make_dataframe

NAN, INF = float("nan"), float("inf")


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on column ``x`` maps each key of ``cases`` to its value."""

    def check_cases(expression, cases: dict, data_type: str = "string") -> None:
        rows = (
            make_dataframe(spark, [(value,) for value in cases], f"x {data_type}")
            .select(expression)
            .collect()
        )
        assert dict(zip(cases, (row[0] for row in rows))) == cases

    return check_cases


def parse_window_struct(**options):
    return struct(*clock.parse_window("x", **options).values())


def test_extract_branch_code_returns_number_before_colon(check):
    cases = {
        "12: Hill": "12",
        "-38: X": "-38",
        "--4:X": "--4",
        " 23: X": "",
        "X": "",
        "٣: X": "",
        None: None,
    }
    check(text.extract_branch_code("x"), cases)


def test_strip_code_prefix_only_removes_unsigned_prefix(check):
    check(
        text.strip_code_prefix("x"),
        {"12: 13: Hill": "13: Hill", ": X": "X", "-15: X": "-15: X", "4:X": "4:X"},
    )


def test_title_case_treats_only_letters_digits_and_apostrophes_as_word_characters(
    check,
):
    cases = {
        "AB-CD (3RD LANE)": "Ab-Cd (3rd Lane)",
        "O'NEIL'S a_b.c": "O'neil's A_B.C",
        "éTÉ ÖST ŊEL": "Été Öst Ŋel",
        "  x\ny": "  X\nY",
        "": "",
        None: None,
        "AB " * 5000: "Ab " * 5000,
    }
    check(text.title_case("x"), cases)


def test_text_helpers_parse_codes_notes_and_cells(check):
    check(text.normalize_code("x"), {"AB-Cé-1 ": "ab_cé_1 ", None: None})
    check(
        text.code_members("x"),
        {"52_and_-8": ["52", "-8"], "7": ["7"], "_and_7_and_7": ["7"], "": []},
    )
    notes = {
        "Yes (if pooled with a,  b c ,,)": ["a", "b c"],
        "Yes (if pooled with a) ": [],
        "Yes": [],
        None: None,
    }
    check(text.pooling_partners("x"), notes)
    check(
        text.clean_cell("x"),
        {" a b ": "a b", " NA ": None, "  ": None, "na": "na", "\ta": "\ta"},
    )
    check(text.split_piece("x", ".", 2), {"a.b.c": "b", "a.": "", "a": None})


def test_parse_window_without_suffix_handling(check):
    cases = {
        "9-1": (9, 13),
        " 6 - 7 ": (18, 7),
        "12-4-6": (12, 16),
        "10": (10, None),
        "9:30-1": (None, 13),
        "9am-1pm": (None, None),
        "9-1\n": (9, None),
        "NA": (None, None),
        None: (None, None),
    }
    check(parse_window_struct(), cases)


def test_parse_window_strips_or_honors_am_pm_suffixes(check):
    check(
        parse_window_struct(strip_suffix=True),
        {"3pm-7pm": (15, 7), "6am-10am": (18, 10), "9AM-1pm": (None, 13)},
    )
    cases = {
        "3pm-7pm": (15, 19),
        "6AM-10 am": (6, 10),
        "12am-12pm": (0, 12),
        "9-1": (9, 13),
        "13pm-2": (13, 14),
    }
    check(parse_window_struct(strip_suffix=True, honor_suffix=True), cases)
    check(parse_window_struct(honor_suffix=True), {"13pm-2pm": (None, 14)})


def test_window_includes_start_and_excludes_end(check):
    check(
        clock.in_window("x", lit(9), lit(13)),
        {8: False, 9: True, 12: True, 13: False, None: False},
        "int",
    )
    check(
        clock.window_hours("x", lit(12)),
        {10: [10, 11], 12: None, 15: None, None: None},
        "int",
    )
    check(clock.hour_label("x"), {9: "9:00", 13: "13:00", None: None}, "int")


def test_clock_functions_ignore_session_time_zone(spark, check):
    midnight = expr("TIMESTAMP_NTZ '2025-03-09 00:00:00'")
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        check(
            clock.start_of_hour("x"),
            {datetime(2025, 3, 9, 2, 30): datetime(2025, 3, 9, 2)},
            "timestamp_ntz",
        )
        cases = {datetime(2025, 3, 9, 4, 0, 0, 1): Decimal("14400.000001")}
        check(clock.seconds_between(midnight, "x"), cases, "timestamp_ntz")


def test_invalid_and_non_finite_numbers_become_null(check):
    invalid_cases = dict.fromkeys(
        ["2,500", "1e3", "-5", "5.", ".5", "NaN", "12.5 km", "5\n", "", None]
    )
    check(numbers.to_number("x"), {" 4000 ": 4000.0, "12.50": 12.5, **invalid_cases})
    check(
        numbers.finite_or_null("x"),
        {-1.5: -1.5, NAN: None, INF: None, -INF: None, None: None},
        "double",
    )


def test_highest_fare_compares_lexicographically_or_numerically(check):
    check(
        numbers.highest_fare("x", "text"),
        {"1500-2500": 2500, "9000-10000": 9000, "3000-varies": None, None: None},
    )
    check(
        numbers.highest_fare("x"),
        {"4000.0": 4000, "9000-10000": 10000, "3000-varies": 3000, "NA": None},
    )
    with pytest.raises(ValueError):
        numbers.highest_fare("x", "longest")


def test_round_to_multiple_rounds_half_to_even_within_float_tolerance(check):
    check(
        numbers.round_to_multiple("x", 5),
        {22.5: 20, 27.5: 30, 22.51: 25, -7.5: -10, None: None},
        "double",
    )
    check(
        numbers.round_to_multiple("x"),
        {8.5 + 9e-10: 8, 7.5 - 9e-10: 8, 8.5 + 1e-8: 9},
        "double",
    )
    check(numbers.round_to_multiple("x").cast("string"), {-0.2: "0.0"}, "double")


def test_format_plain_decimal_omits_exponent_and_trailing_zeros(check):
    cases = {
        5000.0: "5000",
        -0.0: "0",
        1.2e7: "12000000",
        -1.25e-7: "-0.000000125",
        0.1 + 0.2: "0.30000000000000004",
    }
    check(numbers.format_plain_decimal("x"), {**cases, None: None}, "double")


def test_strict_aggregates_propagate_nulls(spark):
    rows = [
        ("full", 10.0, 1),
        ("full", 20.0, 3),
        ("part", 10.0, 1),
        ("part", None, 1),
        ("none", None, 1),
    ]
    aggregated_df = (
        make_dataframe(spark, rows, "key string, x double, weight int")
        .groupBy("key")
        .agg(
            aggregates.strict_mean("x"),
            aggregates.strict_mean("x", "weight"),
            aggregates.strict_max("x"),
            aggregates.sum_or_zero("x"),
            aggregates.has_multiple_values("x"),
        )
    )
    assert {row[0]: row[1:] for row in aggregated_df.collect()} == {
        "full": (15, 17.5, 20, 30, True),
        "part": (None, None, None, 10, True),
        "none": (None, None, None, 0, False),
    }


def test_seeded_draw_matches_md5_digest(check):
    digests = {
        "-8": hashlib.md5(b"7|unit|-8").hexdigest(),
        None: hashlib.md5(b"7|unit").hexdigest(),
    }
    check(draws.seeded_draw(7, "unit", "x"), digests)


def test_headers_become_snake_case():
    raw_headers = [
        "routeCode 2",
        "% full",
        "Chair's N°",
        "Café #",
        "2nd",
        "??",
        "a",
        "A",
        "a_2",
        None,
        "a ",
    ]
    assert headers.make_unique_names(raw_headers) == [
        "route_code_2",
        "percent_full",
        "chairs_n",
        "cafe_number",
        "x2nd",
        "x",
        "a",
        "a_2",
        "a_2_2",
        None,
        "a_3",
    ]


@given(st.lists(st.text(max_size=6) | st.sampled_from(["a", "a 2", "A"])))
def test_header_normalization_is_idempotent_and_returns_unique_valid_names(raw_headers):
    names = headers.make_unique_names(raw_headers)
    assert len(set(names)) == len(raw_headers)
    assert all(re.fullmatch("[a-z][a-z0-9]*(_[a-z0-9]+)*", name) for name in names)
    assert headers.make_unique_names(names) == names
