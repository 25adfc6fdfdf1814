"""Exact deduplication by progressive candidate filtering.

The first pass computes each text's length and prefix hash. Documents with a unique length are filtered out, followed
by those with a unique length and prefix. Only the remaining candidates are read again and hashed in full with SHA-256.
No text is shuffled, and group counts use map-side partial aggregation, so groups can be arbitrarily large.

Texts are compared after ``normalize``, which by default removes all ASCII whitespace, making null, empty and blank
texts equal. Each group keeps the text with the most characters before normalization, with ties broken by smallest id,
nulls last. Identical rows are treated like any other duplicates, and exactly one row per group is kept.
"""

import string
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from seatwise.llm.corpus import Corpus
from seatwise.operators.columns import quoted
from seatwise.operators.skew import join_summaries, apply_bloom_filter
from seatwise.workspace import materialize_table

PREFIX_CHARS = 128

Normalizer = Callable[[Column], Column]


def without_blanks(text: Column) -> Column:
    """Remove all ASCII whitespace. Uses ``replace`` because, unlike a regex, it does not need to decode the bytes."""
    return reduce(replace, map(lit, string.whitespace), text)


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = without_blanks,
    *,
    details: Sequence[Column] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (the id of the retained row), ``group_size`` and ``kept`` for each input row.

    Null text is treated as empty, ties are broken by smallest id, and only one of several identical rows is ``kept``.
    Long texts are compared in full. Other columns are ignored, and empty input returns no rows. ``details`` are extra
    output columns, computed in the first pass from ``text`` or its normalized form, ``content``.
    """
    corpus = Corpus(docs, id_col, text_col)
    profiles = _build_profiles(corpus, normalize, details)
    doc_details = profiles.select("key", *(["details.*"] if details else []))
    report = doc_details.join(
        _find_duplicate_groups(corpus, profiles, normalize), "key", "left"
    ).selectExpr(
        "key",
        "coalesce(keeper, key) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keeper = key, true) AS kept",
        *map(quoted, doc_details.columns[1:]),
    )
    return corpus.with_ids(report, "keep_id").withColumnRenamed("key", "doc_id")


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = without_blanks,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    corpus = Corpus(docs, id_col, text_col)
    return corpus.without(
        _find_duplicate_groups(
            corpus, _build_profiles(corpus, normalize), normalize
        ).filter("key != keeper")
    )


def _build_profiles(
    corpus: Corpus, normalize: Normalizer, details: Sequence[Column] = ()
) -> DataFrame:
    """Materialize each document's ``key``, normalized ``length`` and ``prefix`` hash, and optional ``details``."""
    return materialize_table(
        corpus.texts.withColumn("content", normalize(col("text"))).select(
            "key",
            octet_length("content").alias("length"),
            xxhash64(substring("content", 1, PREFIX_CHARS)).alias("prefix"),
            *([struct(*details).alias("details")] if details else []),
        )
    )


def _find_duplicate_groups(
    corpus: Corpus, profiles: DataFrame, normalize: Normalizer
) -> DataFrame:
    """Return ``key``, ``keeper`` and ``group_size`` for every document whose text occurs more than once."""
    candidates = _drop_singletons(
        _drop_singletons(profiles.drop("details"), ["length"]), ["length", "prefix"]
    )
    hashed = materialize_table(
        apply_bloom_filter(corpus.texts, candidates, ["key"]).select(
            "key",
            length("text").alias("n_chars"),
            unhex(sha2(normalize(col("text")), 256)).alias("digest"),
        )
    )
    groups = hashed.groupBy("digest").agg(
        F.min(struct(-col("n_chars"), "key"))["key"].alias("keeper"),
        count("*").alias("group_size"),
    )
    duplicates = join_summaries(
        hashed, groups.filter("group_size > 1"), ["digest"], "group_size", "key"
    )
    return duplicates.select("key", "keeper", "group_size")


def _drop_singletons(profiles: DataFrame, group_cols: list[str]) -> DataFrame:
    duplicate_counts = profiles.groupBy(*group_cols).count().filter("count > 1")
    return join_summaries(profiles, duplicate_counts, group_cols, "count", "key").drop(
        "count"
    )
