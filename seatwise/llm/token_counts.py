"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive, so a batch of inserts, deletes and updates can be applied without rescanning the rest of the
corpus. A commit takes one pass over its batch and one over the totals.
"""

import uuid
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode_outer

from seatwise.llm.corpus import strings, text_or_empty
from seatwise.llm.tokenizer import Tokenizer
from seatwise.sources.folders import list_committed_folders, write_folder

GROUP_KEYS = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)


def count_tokens(
    docs: DataFrame, *tokenizers: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Return one row per document and tokenizer, replacing the text with the ``tokenizer`` version and ``n_tokens``.

    Texts are not truncated, and null or empty text counts as 0. Duplicate rows are counted separately, and empty input
    gives empty output.
    """
    result_type = pa.list_(
        pa.struct({"tokenizer": pa.string(), "n_tokens": pa.int64()})
    )

    @arrow_udf("array<struct<tokenizer string, n_tokens long>>")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoders = {
            tokenizer.version: tokenizer.encoder() for tokenizer in tokenizers
        }.items()
        for texts in batches:
            yield pa.array(
                [
                    [(version, len(encode(text))) for version, encode in encoders]
                    for text in strings(texts)
                ],
                result_type,
            )

    counts = docs.withColumn(
        "n_tokens", count_tokens_udf(text_or_empty(text_col))
    ).drop(text_col)
    counts = counts.withColumn("n_tokens", explode_outer("n_tokens"))
    return counts.withColumns(
        {name: col("n_tokens")[name] for name in ("tokenizer", "n_tokens")}
    )


def build_insert_delta(counts: DataFrame) -> DataFrame:
    """Return a delta that adds these document counts to the totals. Null counts are treated as 0."""
    return _build_signed_delta(counts, 1)


def build_delete_delta(counts: DataFrame) -> DataFrame:
    """Return a delta that subtracts documents from the totals, given their original counts."""
    return _build_signed_delta(counts, -1)


def build_update_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return a delta that replaces documents' counts. Their source, language or tokenizer may also change."""
    return build_delete_delta(before).union(build_insert_delta(after))


def _build_signed_delta(counts: DataFrame, sign: int) -> DataFrame:
    keys = [f"string({key}) AS {key}" for key in GROUP_KEYS]
    return counts.selectExpr(
        *keys,
        f"{sign}L AS n_docs",
        f"{sign} * coalesce(bigint(n_tokens), 0) AS n_tokens",
    )


class TokenLedger:
    """Token totals stored under ``root``, a folder shared by all executors. Supports one writer at a time.

    Each commit writes a snapshot of the totals to a new folder named after its batch, so the success marker atomically
    records the batch and publishes the totals. Incomplete writes are ignored, and nothing is overwritten.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return list(self._commits())

    def commit(self, batch_id: str | int, *deltas: DataFrame) -> bool:
        """Apply the deltas as one batch. If ``batch_id`` is already committed, do nothing and return ``False``.

        Null keys are grouped like any other key. A row is dropped when its document and token totals are both 0. Totals
        can go negative if a delete arrives before its insert, so batch order does not affect the final result.
        """
        commits = self._commits()
        if str(batch_id) in commits:
            return False
        totals = (
            reduce(
                DataFrame.unionByName,
                deltas,
                self._read(max(commits.values(), default=None)),
            )
            .groupBy(*GROUP_KEYS)
            .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
            .filter("n_docs != 0 OR n_tokens != 0")
        )
        write_folder(
            totals,
            f"{self.root}/{len(commits):012d}-{uuid.uuid4().hex}-{quote(str(batch_id), safe='')}",
        )
        return True

    def totals(self, as_of: str | int | None = None) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per key at batch ``as_of`` (default: latest); empty before any commit."""
        commits = self._commits()
        return self._read(
            max(commits.values(), default=None)
            if as_of is None
            else commits[str(as_of)]
        )

    def _commits(self) -> dict[str, str]:
        return {
            unquote(name.split("-", 2)[2]): name
            for name in list_committed_folders(self.spark, self.root)
        }

    def _read(self, folder: str | None) -> DataFrame:
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(
            *([f"{self.root}/{folder}"] if folder else [])
        )
