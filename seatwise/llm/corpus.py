"""Shared document utilities for assigning unique row keys and reading text."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegralType, StructType

from seatwise.operators.columns import named
from seatwise.operators.skew import flag_bloom_matches, join_summaries, exclude_keys
from seatwise.workspace import materialize_compact, materialize_table

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
BLOCK_BYTES = 8 << 20

# Takes a batch with ``text`` and ``note`` columns, and yields each row's new UTF-8 text and a list of findings.
BatchEditor = Callable[[pa.RecordBatch], Iterator[tuple[bytes, list]]]


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(named(col_name).cast("string"), lit(""))


def strings(texts: pa.Array) -> Iterator[str]:
    """Lazily decode an Arrow array into strings. Invalid UTF-8 becomes the replacement character."""
    return (str(text.as_buffer(), "utf-8", "replace") for text in texts)


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches into blocks of about ``BLOCK_BYTES`` of ``text``, preserving row order. Texts are never split."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(end_offsets // BLOCK_BYTES)) + 1, len(batch)]
        ):
            yield batch[start:stop]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside array functions Spark would recompute it per element."""
    return transform(array(value), lambda x: body(x))[0]


class Corpus:
    """Documents indexed by ``key``, a unique integer that preserves the sort order of their ids.

    Ids that are already unique, non-null integers are used as keys. Otherwise rows get surrogate keys in id order,
    nulls last, and are materialized once. Every row is a separate document, even if it is a duplicate or has a null id.
    """

    def __init__(self, docs: DataFrame, id_col: str, text_col: str) -> None:
        self._names = docs.columns
        self._id, self._text = (
            f"column_{self._names.index(name)}" for name in (id_col, text_col)
        )
        df = docs.toDF(*[f"column_{position}" for position in range(len(self._names))])
        self._id_type = df.schema[self._id].dataType
        invalid_ids = (
            df.groupBy(self._id).count().where(f"count > 1 OR {self._id} IS NULL")
        )
        self._renumbered = not (
            isinstance(self._id_type, IntegralType) and invalid_ids.count() == 0
        )
        if self._renumbered:
            with_tiebreaker = df.withColumn(
                "key", struct(xxhash64(self._text), monotonically_increasing_id())
            )
            sorted_df = with_tiebreaker.orderBy(asc_nulls_last(self._id), "key")
            self._rows = materialize_table(
                sorted_df.withColumn("key", monotonically_increasing_id())
            )
        else:
            self._rows = df.withColumn("key", F.col(self._id).cast("long"))

    @property
    def texts(self) -> DataFrame:
        """The ``key`` and non-null ``text`` of each document."""
        return self._rows.select("key", text_or_empty(self._text).alias("text"))

    def with_ids(self, report: DataFrame, ref_col: str) -> DataFrame:
        """Map ``key`` and ``ref_col``, which references another document's key, back to the original ids."""
        if not self._renumbered:
            return report.withColumns(
                {name: F.col(name).cast(self._id_type) for name in ("key", ref_col)}
            )
        id_lookup = self._rows.select("key", F.col(self._id).alias("own_id"))
        target_ids = (
            report.groupBy(ref_col)
            .count()
            .join(id_lookup.toDF(ref_col, "target_id"), ref_col)
        )
        joined = join_summaries(report, target_ids, [ref_col], "count", "key").join(
            id_lookup, "key"
        )
        return joined.withColumns(
            {"key": F.col("own_id"), ref_col: F.col("target_id")}
        ).select(report.columns)

    def without(self, keys: DataFrame) -> DataFrame:
        """Return the original documents excluding the given keys, shuffling as little text as possible."""
        return (
            exclude_keys(self._rows, keys.select("key")).drop("key").toDF(*self._names)
        )

    def edited(
        self,
        notes: DataFrame,
        editor: BatchEditor,
        findings_col: str,
        finding_type: str,
    ) -> DataFrame:
        """Apply ``editor`` to documents whose ``key`` has a ``note``, and add its findings as ``findings_col``.

        Other documents keep their text, even if null, and have no findings. A Bloom filter lets nearly all of them
        bypass the shuffle.
        """
        schema = StructType.fromDDL(f"text binary, findings array<{finding_type}>")
        arrow_type = to_arrow_type(schema)

        @arrow_udf(schema)
        def apply_edits(texts: pa.Array, notes: pa.Array) -> pa.Array:
            to_edit = pa.record_batch({"text": texts, "note": notes}).filter(
                notes.is_valid()
            )
            edits = (edit for block in iter_blocks([to_edit]) for edit in editor(block))
            return pa.array(
                [
                    next(edits) if has_note else (None, [])
                    for has_note in notes.is_valid().to_pylist()
                ],
                arrow_type,
            )

        notes = materialize_compact(notes)
        df = flag_bloom_matches(self._rows, notes, ["key"], "flagged")
        candidates = df.where("flagged").join(notes.hint("shuffle_hash"), "key", "left")
        combined = candidates.select(
            *df.columns, apply_edits(text_or_empty(self._text), "note").alias("edit")
        ).union(
            df.where("NOT flagged").select("*", struct(lit(None), array()).cast(schema))
        )
        text = coalesce(
            F.col("edit.text").cast("string"), F.col(self._text).cast("string")
        )
        output_cols = [
            F.col(col).alias(name)
            for col, name in zip(df.columns, self._names)
            if name.lower() != findings_col
        ]
        return combined.withColumn(self._text, text).select(
            *output_cols, F.col("edit.findings").alias(findings_col)
        )
