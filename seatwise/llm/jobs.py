"""Jobs that run the training-data operators on full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    col,
    crc32,
    expr,
    format_string,
    inline,
    lit,
    posexplode_outer,
    sha2,
    size,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from seatwise.llm.chat import render_examples, rotate_perspectives
from seatwise.llm.exact_dedup import find_exact_duplicates
from seatwise.llm.language import identify_languages, train_language_model
from seatwise.llm.minhash import MinHashRule
from seatwise.llm.mixing import mix_sources
from seatwise.llm.near_dedup import near_duplicates
from seatwise.llm.packing import pack_sequences
from seatwise.llm.periodic_runs import collapse_runs
from seatwise.llm.pseudonyms import pseudonymize
from seatwise.llm.substring_dedup import remove_repeated_passages
from seatwise.llm.tokenizer import TOKEN_ID_DTYPE, Tokenizer
from seatwise.llm.whitening import fit_whitening, identity_error, quantize, whiten
from seatwise.llm.words import normalize_whitespace
from seatwise.sources.tables import table_path
from seatwise.workspace import materialize_compact, releasing_scratch

END_OF_DOCUMENT = 1
WHITENED_COMPONENTS = 4
QUANTIZATION_STEPS = 256
PSEUDONYM_KEY_SETTING = "spark.seatwise.pseudonymSecret"
PSEUDONYM_KEY_VARIABLE = "SEATWISE_PSEUDONYM_SECRET"

# DuckDB reference query for validating ``exact_duplicate_groups`` on data that fits on one machine.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM digests
"""

# DuckDB reference query for ``repeated_passages``. It compares the words themselves, not their hashes.
REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM words
), repeats AS (
    SELECT *, len(passage) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<table_name>.parquet`` from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate matching the 25% of documents held out from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", "lang", is_held_out().alias("held_out")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_family"
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample and shuffle documents so that each source's share is proportional to the square root of its size."""
    return mix_sources(read_corpus_table(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with a word-bigram Jaccard similarity of at least 0.8, and flag the one to keep."""
    return near_duplicates(
        read_corpus_table(spark, data_dir), MinHashRule(shingle_words=2)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, flag the one to keep, and add each text's digest."""
    digest = sha2("content", 256).alias("text_sha256")
    return find_exact_duplicates(read_corpus_table(spark, data_dir), details=[digest])


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII in every document. The secret key has no default because anyone with it can reverse this."""
    secret_key = spark.conf.get(PSEUDONYM_KEY_SETTING, None) or os.environ.get(
        PSEUDONYM_KEY_VARIABLE
    )
    if not secret_key:
        raise ValueError(
            f"Give a key, in the setting {PSEUDONYM_KEY_SETTING} or the variable {PSEUDONYM_KEY_VARIABLE}"
        )
    return pseudonymize(read_corpus_table(spark, data_dir), secret_key).withColumn(
        "n_replaced", size("replacements")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    sequences = pack_sequences(
        read_corpus_table(spark, data_dir), Tokenizer(), END_OF_DOCUMENT
    )
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    return sequences.select(
        "sequence_id", "size_class", "tokens", inline("pieces")
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        f"crc32(substring(tokens, int(offset * {bytes_per_token} + 1), int(length * {bytes_per_token}))) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with token ids and a loss mask."""
    return render_examples(
        rotate_perspectives(read_corpus_table(spark, data_dir, "conversations")),
        Tokenizer(),
    )


@releasing_scratch
def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's whitened coordinates on the top four components, one row per component.

    Values are quantized by rounding down to multiples of 1/256. The model is fitted on the ``n`` distinct quantized
    vectors so that duplicates do not bias the components. ``deviation`` is a vector's squared distance from their mean,
    times ``n`` squared: an exact integer, or null on 64-bit overflow. ``explained`` is the component's explained
    variance ratio, and ``identity_error`` measures how far the whitened training covariance is from the identity.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), QUANTIZATION_STEPS).alias("embedding")
    )
    distinct_vectors = materialize_compact(vectors.select("embedding").distinct())
    model = fit_whitening(distinct_vectors, WHITENED_COMPONENTS)
    n = lit(model.n_vectors).cast("long")
    sums = lit(model.sums).try_cast("array<long>")
    scaled_diffs = zip_with(
        "embedding",
        sums,
        lambda value, total: try_subtract(try_multiply(n, value), total),
    )
    deviation = aggregate(
        scaled_diffs, n * 0, lambda acc, diff: try_add(acc, try_multiply(diff, diff))
    )
    projected = whiten(vectors, model).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return (
        projected.select("vec_id", "deviation", posexplode_outer("whitened"))
        .filter("pos IS NOT NULL")
        .select(
            "vec_id",
            (col("pos") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            col("col").alias("whitened"),
            lit(model.explained)[col("pos")].alias("explained"),
            lit(identity_error(distinct_vectors, model)).alias("identity_error"),
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that occur in an earlier document, and summarize each remaining text."""
    deduplicated = remove_repeated_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        expr("aggregate(removed.length, 0L, (so_far, words) -> so_far + words)").alias(
            "n_removed"
        ),
        normalize_whitespace("text").alias("kept"),
    )
    n_kept_expr = (
        "IF(kept = '', 0, octet_length(kept) - octet_length(replace(kept, ' ')) + 1)"
    )
    return deduplicated.selectExpr(
        "doc_id",
        f"n_removed + {n_kept_expr} AS n_words",
        "n_removed",
        "sha2(kept, 256) AS kept_sha256",
    )


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and digests of its runs and of its collapsed text.

    Ties in length are broken by smallest start, then period. The four longest-run columns are null if there is no run.
    """
    longest_run = array_min(
        transform("runs", lambda run: struct(-run["length"], run.alias("run")))
    )["run"]
    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return (
        collapse_runs(docs)
        .withColumn("longest", longest_run)
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "longest.*",
            expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
            sha2(array_join(lines, ""), 256).alias("runs_sha256"),
            sha2(normalize_whitespace("text"), 256).alias("collapsed_sha256"),
        )
    )
