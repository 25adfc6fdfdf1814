"""Test point-in-time URL filtering against a replay of the filter list. All hosts and entries are synthetic."""

import random
from datetime import UTC, datetime

import pytest

from seatwise.llm.url_filter import (
    ACTIONS,
    judge_captures,
    validate_entries,
    build_validity_intervals,
)
from seatwise.operators.ordering import MAX_GROUP_ROWS_SETTING
from tests.llm.documents import (
    LARGE_DATA_SETTINGS,
    uses_python_workers,
    with_clashing_columns,
)
from tests.support import assert_same_rows, configured, make_dataframe

FILTER_ENTRIES_SCHEMA = (
    "pattern string, action string, listed_at timestamp, reason string"
)
CAPTURES_SCHEMA = "url string, fetched_at timestamp"


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month, tzinfo=UTC)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("Bad.example", "block", None, "always"),
        ("bad.example.", "remove", day(3), None),
        ("https://bad.example/", "BLOCK", day(5), "again"),
        ("bad.example", "allow", day(5), "loses the tie"),
        ("bad.example", "block", day(5), "again"),
        ("bad.example", "ponder", day(6), None),
        (None, "block", day(1), None),
        ("/path", "block", day(1), None),
        ("other.example", None, day(1), None),
    ]
    expected = [
        ("bad.example", "block", "always", None, day(3)),
        ("bad.example", "block", "again", day(5), None),
    ]
    actual = (
        build_validity_intervals(make_dataframe(spark, entries, FILTER_ENTRIES_SCHEMA))
        .toArrow()
        .to_pylist()
    )
    assert {tuple(row.values()) for row in actual} == set(expected) and len(actual) == 2


@pytest.mark.parametrize(
    "settings",
    [{}, LARGE_DATA_SETTINGS | {MAX_GROUP_ROWS_SETTING: 4}],
    ids=["small", "as_if_large"],
)
def test_decisions_match_filter_list_replay(spark, settings):
    rng = random.Random(5)
    patterns_by_specificity = [
        "www.a.example/x",
        "www.a.example",
        "a.example/x/y",
        "a.example/x",
        "a.example",
        "example",
    ]
    entries = [
        (
            rng.choice(patterns_by_specificity),
            rng.choice(ACTIONS),
            day(rng.randint(3, 20)),
            None,
        )
        for _ in range(50)
    ]
    hosts = ["a.example", "www.a.example", "m.www.a.example", "ba.example", "a.test"]
    paths = ["", "/x", "/xy", "/x/y/z"]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), day(rng.randint(1, 22)))
        for _ in range(400)
    ]

    def get_expected_decision(
        host: str, path: str, fetched_at: datetime
    ) -> tuple[bool, str | None]:
        for pattern in patterns_by_specificity:
            domain, slash, path_prefix = pattern.partition("/")
            history = [
                (listed_at, ACTIONS.index(action))
                for entry_pattern, action, listed_at, _ in entries
                if entry_pattern == pattern and listed_at <= fetched_at
            ]
            is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
                f"{slash}{path_prefix}/"
            )
            if is_match and history and ACTIONS[max(history)[1]] != "remove":
                return ACTIONS[max(history)[1]] == "block", pattern
        return False, None

    captures = [
        (page_id, f"http://{host}{path}", fetched_at)
        for page_id, (host, path, fetched_at) in enumerate(fetches)
    ]
    with configured(spark, settings):
        decisions = judge_captures(
            make_dataframe(spark, captures, f"page_id long, {CAPTURES_SCHEMA}"),
            make_dataframe(spark, entries, FILTER_ENTRIES_SCHEMA),
        )
        actual = decisions.select("page_id", "blocked", "pattern")
        assert_same_rows(
            actual,
            [
                (page_id, *get_expected_decision(*fetch))
                for page_id, fetch in enumerate(fetches)
            ],
        )
    assert not uses_python_workers(decisions)


def test_handles_edge_case_captures(spark):
    entries = make_dataframe(
        spark,
        [("bad.example", "block", day(2), "spam"), ("[::1]", "block", day(2), None)],
        FILTER_ENTRIES_SCHEMA,
    )
    rows = [
        ("HTTPS://user:pw@Bad.Example.:8080/a?b#c", day(2), True),
        ("bad.example", None, True),
        ("bad.example", None, True),
        ("http://[::1]:80/", day(3), True),
        ("http://bad.example\\@good.example/", day(3), True),
        ("https:\\/\\bad.example\\a", day(3), True),
        ("http://good.example\\@bad.example/", day(3), False),
        ("http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000, day(3), True),
        ("http://bad.example@good.example/bad.example?bad.example", day(3), False),
        ("http://bad.example", day(1), False),
        (None, None, False),
        ("", day(3), False),
        ("file:///bad.example", day(3), False),
    ]
    captures = with_clashing_columns(
        make_dataframe(spark, rows, f"{CAPTURES_SCHEMA}, wanted boolean"),
        "address",
        "entry",
        "reason",
    )
    actual = judge_captures(captures, entries).collect()
    assert (
        len(actual) == len(rows)
        and [row.url for row in actual if row.blocked != row.wanted] == []
    )
    assert {(row.address, row.entry) for row in actual} == {("address", "entry")}
    assert {row.reason for row in actual} == {"spam", None}


def test_equivalent_urls_do_not_bypass_blocklist(spark):
    entries = make_dataframe(
        spark,
        [
            ("a.example/~bad", "block", None, None),
            ("a.example/c+%2B", "block", None, None),
        ],
        FILTER_ENTRIES_SCHEMA,
    )
    blocked = [
        "%41.example/%7E%62ad",
        "a.example/ok/../~bad/x",
        "a.example/../.././~bad",
        "a.example/x/%2e%2E/~bad",
    ]
    blocked += ["a.example/%63+%2b/100%", "a.example/~bad/%zz%é"]
    allowed = [
        "a.example/~bad/..",
        "a.example/~bad%2Fx",
        "a.example/%257Ebad",
        "a.example/c++",
        "a.example/ok/..~bad",
    ]
    captures = make_dataframe(
        spark, [(f"http://{url}", day(1)) for url in blocked + allowed], CAPTURES_SCHEMA
    )
    actual = judge_captures(captures, entries).select("url", "blocked")
    assert_same_rows(
        actual, [(f"http://{url}", url in blocked) for url in blocked + allowed]
    )


def test_handles_empty_tables(spark):
    captures = make_dataframe(spark, [("a.example", day(1))], CAPTURES_SCHEMA)
    entries = make_dataframe(spark, [], FILTER_ENTRIES_SCHEMA)
    assert_same_rows(judge_captures(captures, entries).select("blocked"), [(False,)])
    assert (
        judge_captures(
            captures.limit(0),
            make_dataframe(spark, [("a", "block", None, None)], FILTER_ENTRIES_SCHEMA),
        ).count()
        == 0
    )


def test_entry_with_unparseable_date_is_rejected_and_blocks_nothing(spark):
    rows = [
        ("a.example", "block", "01/06/2024", None),
        ("b.example", "block", "2024-06-01", None),
    ]
    rows += [("c.example", None, None, None), (None, "block", None, None)]
    entries = make_dataframe(
        spark, rows, FILTER_ENTRIES_SCHEMA.replace("timestamp", "string")
    )
    expected_rejections = [
        ("a.example", "unreadable_date"),
        ("c.example", "unknown_action"),
        (None, "no_host"),
    ]
    assert_same_rows(
        validate_entries(entries).rejected.select("pattern", "reason"),
        expected_rejections,
    )
    capture_rows = [
        ("a.example", "2019-01-01", False),
        ("b.example", "2019-01-01", False),
        ("b.example", "lately", True),
    ]
    captures = make_dataframe(
        spark, capture_rows, "url string, fetched_at string, blocked boolean"
    )
    assert_same_rows(
        judge_captures(captures, entries).select(captures.columns), capture_rows
    )
