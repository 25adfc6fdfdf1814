"""Tests for similarity to the next document and to an edited text, against individually sampled shingles."""

import hashlib

import pytest
from pyspark.sql.functions import expr, xxhash64

from seatwise.llm.neighbours import build_similarity_report, with_next_document
from tests.llm.documents import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    uses_python_workers,
    with_clashing_columns,
    make_random_words,
)
from tests.support import assert_same_rows, make_dataframe

OVERLAPPING_DOCUMENTS = [
    (
        (n * 7 % 41 - 20) << 50,
        " ".join(make_random_words(1, 900)[9 * n :][:400]),
        None,
        None,
        0,
    )
    for n in range(41)
]


def shingles(text: str) -> set[tuple]:
    words = text.lower().split()
    padded = words + [None] * 4
    return {
        tuple(padded[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


@pytest.mark.parametrize(
    "rows",
    [[], EDGE_CASE_ROWS[:1], EDGE_CASE_ROWS + OVERLAPPING_DOCUMENTS],
    ids=["empty", "single", "odd"],
)
def test_similarity_matches_jaccard_of_sampled_shingles(spark, rows):
    sorted_docs = sorted(
        (doc_id is None, doc_id, text or "") for doc_id, text, *_ in rows
    )
    next_texts = [text for *_, text in sorted_docs[1:] + sorted_docs[:1]]
    edited_texts = [
        text[:1500] + next_text[:500]
        for (*_, text), next_text in zip(sorted_docs, next_texts)
    ]
    all_shingles = make_dataframe(
        spark,
        set().union(*map(shingles, next_texts + edited_texts)),
        ", ".join(f"w{n} string" for n in range(5)),
    )
    sampled = set(
        map(
            tuple,
            all_shingles.filter(xxhash64("*").between(0, (1 << 61) - 1)).collect(),
        )
    )

    def estimate_jaccard(left_text: str, right_text: str) -> float:
        left = shingles(left_text) & sampled
        right = shingles(right_text) & sampled
        return (
            len(left & right) / len(left | right)
            if left | right
            else float(left_text.split() == right_text.split())
        )

    expected = [
        (
            doc_id,
            len(text),
            hashlib.sha256(edited_text.encode()).hexdigest(),
            estimate_jaccard(text, edited_text),
            estimate_jaccard(text, next_text),
        )
        for (_, doc_id, text), edited_text, next_text in zip(
            sorted_docs, edited_texts, next_texts
        )
    ]
    paired = with_next_document(
        with_clashing_columns(
            make_dataframe(spark, rows, DOCUMENTS_SCHEMA), "own", "next", "range"
        )
    )
    report = build_similarity_report(
        paired.withColumn("edited", expr("left(text, 1500) || left(next.text, 500)"))
    )
    assert_same_rows(
        report.select("doc_id", "n_chars", "edited_sha256", "near_edited", "near_next"),
        expected,
    )
    assert not uses_python_workers(report)
