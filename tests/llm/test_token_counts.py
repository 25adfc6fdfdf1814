"""Test that incrementally maintained token totals match a full recount."""

from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit, raise_error

from seatwise.llm.token_counts import (
    TokenLedger,
    count_tokens,
    build_delete_delta,
    build_insert_delta,
    build_update_delta,
)
from seatwise.llm.tokenizer import Tokenizer
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_empty_documents,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, make_dataframe


def counts(spark, *rows):
    return make_dataframe(
        spark, rows, "source string, lang string, tokenizer string, n_tokens long"
    )


def test_counts_edge_case_documents_with_each_tokenizer(spark):
    tokenizers = [Tokenizer(), Tokenizer("byte_bpe_multi_50k.tiktoken")]
    encoders = {
        tokenizer.version: tokenizer.encoder() for tokenizer in tokenizers
    }.items()
    expected = [
        (row[0], "key", version, len(encode(row[1] or "")))
        for row in EDGE_CASE_ROWS
        for version, encode in encoders
    ]
    actual = count_tokens(
        make_edge_case_documents(spark).withColumn("n_tokens", lit("old")).coalesce(1),
        *tokenizers,
    )
    assert_same_rows(actual.select("doc_id", "key", "tokenizer", "n_tokens"), expected)
    assert count_tokens(make_empty_documents(spark), *tokenizers).count() == 0


def test_totals_reflect_inserts_deletes_and_updates(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.totals().count() == 0
    first_batch = counts(
        spark,
        ("a", "en", "v1", 5),
        ("a", "en", "v1", 5),
        ("b", "en", "v1", 7),
        (None, None, "v1", None),
    )
    ledger.commit("crawl/2024-01 *", build_insert_delta(first_batch))
    ledger.commit(
        2, build_delete_delta(counts(spark, ("b", "en", "v1", 7), ("c", "de", "v1", 3)))
    )
    ledger.commit(
        3,
        build_update_delta(
            counts(spark, ("a", "en", "v1", 5)), counts(spark, ("a", "fr", "v2", 6))
        ),
    )
    ledger.commit(
        4,
        build_insert_delta(counts(spark, ("c", "de", "v1", 3))),
        build_insert_delta(counts(spark)),
    )
    assert_same_rows(
        ledger.totals(),
        [("a", "en", "v1", 1, 5), ("a", "fr", "v2", 1, 6), (None, None, "v1", 1, 0)],
    )
    assert_same_rows(
        ledger.totals(as_of=2).filter("source > 'a'"), [("c", "de", "v1", -1, -3)]
    )
    assert ledger.batches() == ["crawl/2024-01 *", "2", "3", "4"]


def test_commit_is_idempotent_across_failures_and_retries(spark, tmp_path):
    delta = build_insert_delta(counts(spark, ("a", "en", "v1", 5)))
    with pytest.raises(PySparkException):
        TokenLedger(spark, str(tmp_path)).commit(
            1, delta.repartition(2).withColumn("n_docs", raise_error("stop"))
        )
    outcomes = [
        TokenLedger(spark, str(tmp_path)).commit(batch_id, delta)
        for batch_id in (1, 1, 2, 1)
    ]
    assert outcomes == [True, False, True, False]
    assert_same_rows(
        TokenLedger(spark, str(tmp_path)).totals(), [("a", "en", "v1", 2, 10)]
    )


def test_incremental_totals_match_full_recount_on_sample_data(
    spark, sample_data, tmp_path
):
    tokenizer = Tokenizer()
    docs = spark.read.parquet(f"{sample_data}/documents.parquet")
    encode = tokenizer.encoder()
    lengths_by_key = defaultdict(list)
    for doc in docs.filter("doc_id % 3 > 0").collect():
        lengths_by_key[doc.source, doc.lang, tokenizer.version].append(
            len(encode(doc.text))
        )
    ledger = TokenLedger(spark, str(tmp_path))
    exact_counts = spark.createDataFrame(count_tokens(docs, tokenizer).toArrow())
    estimated_counts = exact_counts.withColumn("n_tokens", expr("n_chars DIV 4"))
    ledger.commit(1, build_insert_delta(estimated_counts))
    for _ in range(2):
        ledger.commit(
            2,
            build_update_delta(estimated_counts, exact_counts),
            build_delete_delta(exact_counts.filter("doc_id % 3 = 0")),
        )
    assert_same_rows(
        ledger.totals(),
        [(*key, len(lengths), sum(lengths)) for key, lengths in lengths_by_key.items()],
    )
