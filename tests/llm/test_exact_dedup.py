"""Tests for exact deduplication against a dictionary-based reference implementation."""

import random
import re
from collections import defaultdict

import duckdb
import pytest

from seatwise.llm.exact_dedup import (
    PREFIX_CHARS,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from seatwise.llm.jobs import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.llm.documents import (
    LARGE_DATA_SETTINGS,
    LONG_TEXT,
    make_empty_documents,
    make_edge_case_documents,
    get_edge_case_rows,
    make_documents,
)
from tests.support import assert_same_rows, configured, make_dataframe


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["small", "as_if_large"]
)
def test_duplicate_groups_match_brute_force(spark, settings):
    rng = random.Random(0)
    prefix = "x" * PREFIX_CHARS
    texts = [
        "".join(rng.choices("ab \n\xa0é", k=rng.randint(0, 5))) for _ in range(200)
    ] + ["hot"] * 100
    texts += [
        None,
        prefix + "a",
        prefix + "b",
        prefix + " a",
        LONG_TEXT + "a",
        LONG_TEXT + "b",
        LONG_TEXT + "\x0bb",
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    expected = [
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    ]
    with configured(spark, settings):
        assert_same_rows(find_exact_duplicates(make_documents(spark, texts)), expected)


def test_reports_all_edge_case_rows_and_keeps_one_per_text(spark):
    blank_rows = [(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True)]
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (4, 5, None, 6, 7)]
    assert_same_rows(
        find_exact_duplicates(make_edge_case_documents(spark)),
        [*blank_rows, (5, 5, 2, True), (5, 5, 2, False), *unique_rows],
    )
    assert_same_rows(
        drop_exact_duplicates(make_edge_case_documents(spark)),
        get_edge_case_rows(2, 3, 4, 6, 7, 8, 9),
    )


def test_supports_string_ids_and_strict_comparison(spark):
    docs = make_dataframe(
        spark, [("b", "x y"), ("a", "x y"), ("c", "xy")], "url string, body string"
    )
    deduplicated = drop_exact_duplicates(
        docs, lambda text: text, id_col="url", text_col="body"
    )
    assert_same_rows(deduplicated, [("a", "x y"), ("c", "xy")])


def test_empty_input_has_no_duplicates(spark):
    assert find_exact_duplicates(make_empty_documents(spark)).count() == 0


def test_job_matches_reference_sql(spark, sample_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_data}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_same_rows(exact_duplicate_groups(spark, sample_data), expected)
