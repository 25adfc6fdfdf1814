"""Tests for source mixing by Poisson replication against a reference Poisson distribution."""

import hashlib
import math
from collections import Counter

import pytest

from seatwise.llm.mixing import mix_sources, compute_repetition_rates
from tests.llm.documents import (
    LARGE_DATA_SETTINGS,
    EDGE_CASE_ROWS,
    make_empty_documents,
    make_edge_case_documents,
    get_edge_case_rows,
    uses_python_workers,
)
from tests.support import (
    assert_same_rows,
    configured,
    make_dataframe,
    collect_sorted_rows,
)

SOURCES = (
    ["hot"] * 3000 + ["small"] * 300 + [None] * 100 + ["unwanted"] * 100 + ["single"]
)
WEIGHTS = {"hot": 1, "small": 1, None: 1, "single": 2, "absent": 5}


def uniform(*parts: object) -> float:
    return (
        int(hashlib.md5("|".join(map(str, parts)).encode()).hexdigest()[:13], 16)
        / 16**13
    )


def poisson_quantile(rate: float, probability: float) -> int:
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["small", "as_if_large"]
)
def test_replication_and_order_are_deterministic_for_seed(spark, settings):
    docs = make_dataframe(
        spark,
        [(*row, "abc") for row in enumerate(SOURCES)],
        "doc_id long, source string, text string",
    )
    rates = {
        source: WEIGHTS.get(source, 0) / 5 * 2 * len(SOURCES) / n
        for source, n in Counter(SOURCES).items()
    }
    copies = [
        (doc_id, copy)
        for doc_id, source in enumerate(SOURCES)
        for copy in range(poisson_quantile(rates[source], uniform(7, "copies", doc_id)))
    ]
    with configured(spark, settings):
        mixed = mix_sources(docs.repartition(5), WEIGHTS, epochs=2, seed=7)
        actual = mixed.toArrow().to_pydict()
    assert list(zip(actual["doc_id"], actual["copy"])) == sorted(
        copies, key=lambda copy: uniform(7, "order", *copy)
    )
    shares = {
        source: n / len(copies) for source, n in Counter(actual["source"]).items()
    }
    assert shares == pytest.approx(
        {"hot": 0.2, "small": 0.2, None: 0.2, "single": 0.4}, abs=0.02
    )
    assert not uses_python_workers(mixed)


def test_temperature_upsamples_small_sources(spark):
    docs = make_dataframe(
        spark,
        [("large", "x" * 89), ("small", "x" * 8), ("small", None)],
        "source string, text string",
    )
    assert_same_rows(
        compute_repetition_rates(docs),
        [("large", 1, 90, 0.75, 75 / 90), ("small", 2, 10, 0.25, 2.5)],
    )


def test_preserves_edge_case_rows(spark):
    source_sizes = Counter()
    for _, text, _, source, _ in EDGE_CASE_ROWS:
        source_sizes[source] += len(text or "") + 1
    mixed = mix_sources(
        make_edge_case_documents(spark), source_sizes, epochs=12, annotate=False
    )
    assert set(collect_sorted_rows(mixed)) == set(
        get_edge_case_rows(*range(len(EDGE_CASE_ROWS)))
    )


def test_empty_input_or_weights_yield_no_rows_and_negative_weights_raise(spark):
    assert mix_sources(make_empty_documents(spark)).count() == 0
    assert mix_sources(make_edge_case_documents(spark), {}).count() == 0
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(make_empty_documents(spark), {"a": -1})


def test_copies_with_same_id_are_ordered_by_text(spark):
    docs = make_dataframe(
        spark,
        [(1, "s", text) for text in "cab"],
        "doc_id long, source string, text string",
    )
    actual = "".join(row.text for row in mix_sources(docs, epochs=9).collect())
    assert actual and actual == "abc" * (len(actual) // 3)
