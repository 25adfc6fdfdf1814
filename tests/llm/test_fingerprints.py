"""Tests for scaled sketches against the full shingle sets they approximate."""

import pytest
from pyspark.sql.functions import col

from seatwise.llm import fingerprints
from seatwise.llm.fingerprints import MAX_HASH, with_fingerprint
from tests.llm.documents import (
    make_empty_documents,
    make_edge_case_documents,
    uses_python_workers,
    make_documents,
    make_random_words,
)
from tests.support import assert_same_rows, make_dataframe

BOOK_WORDS = make_random_words(1, 20_000)


def compare_fingerprints(spark, pairs, **options):
    fingerprinted = with_fingerprint(
        make_dataframe(spark, pairs, "a string, b string"),
        text_col="a",
        output_col="a",
        **options,
    )
    fingerprinted = with_fingerprint(
        fingerprinted, text_col="b", output_col="b", **options
    )
    a, b = col("a"), col("b")
    is_identical = fingerprints.fingerprint_to_hex(
        a
    ) == fingerprints.fingerprint_to_hex(b)
    return fingerprinted.select(
        fingerprints.estimate_jaccard(a, b),
        fingerprints.estimate_containment(a, b),
        is_identical,
    ).collect()


def test_estimates_are_exact_without_sampling(spark):
    pairs = [
        ("a b c d e f g", "b c d e f g h i"),
        ("A  b\n", "a b"),
        ("a b", "b a"),
        (None, " "),
        ("", "a"),
    ]
    expected = [
        (2 / 5, 2 / 3, False),
        (1.0, 1.0, True),
        (0.0, 0.0, False),
        (1.0, 1.0, True),
        (0.0, 0.0, False),
    ]
    assert [
        tuple(row) for row in compare_fingerprints(spark, pairs, scale=1)
    ] == expected


def test_empty_sketches_fall_back_to_word_comparison(spark):
    actual = compare_fingerprints(spark, [("a b", "a b"), ("a b", "c d")], scale=10**12)
    assert [tuple(row) for row in actual] == [(1.0, 1.0, True), (0.0, 0.0, False)]


def test_estimates_containment_for_very_different_text_lengths(spark):
    quoted = BOOK_WORDS[500:700]
    half_quoted = BOOK_WORDS[500:1500] + make_random_words(2, 1000)
    full_overlap, half_overlap = compare_fingerprints(
        spark,
        [(" ".join(words), " ".join(BOOK_WORDS)) for words in (quoted, half_quoted)],
    )
    assert full_overlap[1] == 1 and full_overlap[0] < 0.02
    assert half_overlap[1] == pytest.approx(0.5, abs=0.1)


def test_sketch_contains_all_hashes_up_to_threshold(spark):
    docs = with_fingerprint(
        with_fingerprint(make_documents(spark, [" ".join(BOOK_WORDS)])),
        scale=1,
        output_col="full",
    )
    row = docs.withColumn(
        "coarse", fingerprints.downsample_fingerprint(col("full"), 8)
    ).first()
    assert len(row.full.sketch) == len(BOOK_WORDS) - 4
    assert row.fingerprint.sketch == [
        value for value in row.full.sketch if value <= MAX_HASH // 8
    ]
    assert row.fingerprint == row.coarse and len(row.coarse.sketch) == pytest.approx(
        len(BOOK_WORDS) / 8, rel=0.1
    )


def test_merged_sketch_represents_union_of_texts(spark):
    corpus = with_fingerprint(
        make_documents(spark, ["a b c", "c d e", "a b c"]), 2, scale=1
    )
    docs = with_fingerprint(
        make_documents(spark, ["b c d", "a b x", "x y", None]), 2, scale=1
    )
    actual = fingerprints.estimate_containment_in_sketch(
        docs, fingerprints.merge_sketches(corpus)
    )
    assert_same_rows(actual, [(0, 2, 1.0), (1, 2, 0.5), (2, 1, 0.0), (3, 0, None)])


def test_preserves_edge_case_rows(spark):
    docs = make_edge_case_documents(spark).repartition(2)
    fingerprinted = with_fingerprint(docs)
    assert_same_rows(
        fingerprinted.filter("fingerprint.sketch IS NOT NULL").drop("fingerprint"), docs
    )
    assert with_fingerprint(
        make_empty_documents(spark)
    ).count() == 0 and not uses_python_workers(fingerprinted)
