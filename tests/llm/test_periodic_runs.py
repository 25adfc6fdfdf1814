"""Test periodic run detection against a brute-force search over all periods and positions."""

import hashlib
import random
from itertools import groupby, product
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from seatwise.llm import corpus, periodic_runs
from seatwise.llm.jobs import build_periodic_run_report
from seatwise.llm.periodic_runs import collapse_runs, z_function
from tests.llm.documents import (
    LONG_TEXT,
    make_empty_documents,
    make_edge_case_documents,
    get_edge_case_rows,
    make_documents,
    make_random_words,
)
from tests.support import assert_same_rows, make_dataframe


def brute_force_runs(
    text: str | None, min_words: int
) -> tuple[list[bytes], list[tuple[int, int, int]]]:
    """Return the words left after collapsing runs, and the (start, length, period) of each run."""
    words = (text or "").encode().split()
    min_periods = {}
    for period in range(len(words) // 2, 0, -1):
        for is_match, positions in groupby(
            range(len(words) - period), lambda i: words[i] == words[i + period]
        ):
            start, *rest = positions
            if is_match and (length := len(rest) + 1 + period) >= max(
                min_words, 2 * period
            ):
                min_periods[start, length] = period
    runs = sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )
    removed_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [
        word for pos, word in enumerate(words) if pos not in removed_positions
    ], runs


def make_adversarial_texts() -> list[str]:
    """Generate run-dense Fibonacci words, repeats at period-range and length boundaries, and small-vocabulary noise."""
    rng = random.Random(2)
    previous = ["a"]
    fibonacci = ["a", "b"]
    while len(fibonacci) < 300:
        previous, fibonacci = fibonacci, fibonacci + previous
    word_lists = [
        fibonacci,
        ["a"] * 200,
        ["a"] * 50 + ["b"] + ["a"] * 90,
        (["é"] * 13 + ["É"]) * 9,
    ]
    for period, prefix_length, length_delta in product(
        (1, 2, 5, 6, 7, 11, 12, 13, 23, 24, 47, 48, 49), (0, 1, 5, 6, 13), (-1, 0, 9)
    ):
        repeated_words = (make_random_words(period, period) * 30)[
            : max(12, 2 * period) + length_delta
        ]
        word_lists.append(
            make_random_words(100, prefix_length)
            + repeated_words
            + make_random_words(101, rng.randrange(3))
        )
    for _ in range(80):
        parts = [
            rng.choices("ab", k=rng.randint(1, 15)) * rng.randint(1, 4)
            for _ in range(rng.randint(1, 4))
        ]
        word_lists.append([word for part in parts for word in part] * rng.randint(1, 2))
    return [
        "".join(rng.choice([" ", " ", "\n", "\t \r"]) + word for word in words)
        for words in word_lists
    ]


def collect_words_and_runs(docs) -> list[tuple]:
    return [
        (row.text.encode().split(), list(map(tuple, row.runs)))
        for row in sorted(docs.collect())
    ]


@given(st.lists(st.integers(0, 1), max_size=30))
def test_z_function_returns_common_prefix_lengths(symbols):
    assert z_function(symbols)[1:] == [
        len(commonprefix([symbols, symbols[i:]])) for i in range(1, len(symbols))
    ]


@pytest.mark.parametrize("min_words", [12, 2, 7])
def test_runs_match_brute_force(spark, monkeypatch, min_words):
    monkeypatch.setattr(corpus, "BLOCK_BYTES", 5_000)
    monkeypatch.setattr(periodic_runs, "NUMBERS_PER_BATCH", 1_000)
    actual = collapse_runs(make_documents(spark, make_adversarial_texts()), min_words)
    assert collect_words_and_runs(actual) == [
        brute_force_runs(text, min_words) for text in make_adversarial_texts()
    ]


def test_detects_long_periods_and_long_runs_without_splitting(spark):
    actual = collapse_runs(
        make_documents(
            spark, [f"x {LONG_TEXT}\n{LONG_TEXT} y", f"{LONG_TEXT}{' ha' * 20_000}"]
        )
    )
    assert [
        (row.text, list(map(tuple, row.runs))) for row in sorted(actual.collect())
    ] == [
        (f"x {LONG_TEXT}\ny", [(1, 90_000, 45_000)]),
        (f"{LONG_TEXT} ha ", [(45_000, 20_000, 1)]),
    ]


def test_nested_runs_match_brute_force(spark):
    rng, texts = random.Random(3), []
    for _ in range(60):
        inner = rng.choices("abc", k=rng.randint(1, 9)) * rng.randint(8, 30)
        texts.append(
            " ".join(
                (inner + rng.choices("abx", k=rng.randint(1, 3))) * rng.randint(1, 3)
                + inner[:50]
            )
        )
    assert collect_words_and_runs(collapse_runs(make_documents(spark, texts))) == [
        brute_force_runs(text, 12) for text in texts
    ]


@pytest.mark.parametrize("period", [1, 5, 40])
def test_tile_replication_factor_does_not_grow_with_run_length(spark, period):
    def compute_replication_factor(n_words: int) -> float:
        texts = make_dataframe(
            spark,
            [(0, " ".join(make_random_words(1, period) * (n_words // period)))],
            "key long, text string",
        )
        return (
            periodic_runs._build_tiles(texts, 12)
            .selectExpr("sum(size(words))")
            .first()[0]
            / n_words
        )

    assert compute_replication_factor(100_000) < 1.1 * compute_replication_factor(2_000)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    actual = collapse_runs(docs.withColumn("runs", docs.lang))
    assert actual.columns == [*docs.columns, "runs"]
    assert_same_rows(actual, [(*row, []) for row in get_edge_case_rows(*range(10))])
    assert build_periodic_run_report(make_empty_documents(spark)).collect() == []


def test_report_selects_first_longest_run_for_each_row(spark):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    text = "z " * 12 + "a b c " * 4 + "a x\n" + "y " * 13
    docs = make_dataframe(
        spark,
        [(1, text), (1, text), (None, text), (2, None)],
        "doc_id long, text string",
    )
    run_metrics = (
        3,
        12,
        13,
        3,
        4333,
        sha256_hex("0,12,1\n12,13,3\n26,13,1\n"),
        sha256_hex("z a b c x y"),
    )
    null_text_row = (2, 0, None, None, None, None, sha256_hex(""), sha256_hex(""))
    assert_same_rows(
        build_periodic_run_report(docs),
        [(1, *run_metrics), (1, *run_metrics), (None, *run_metrics), null_text_row],
    )
