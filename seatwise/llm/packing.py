"""Pack documents into training sequences using harmonic bin packing (Lee and Lee, 1985).

A piece longer than 1/(k+1) and at most 1/k of the capacity has size class k, and a sequence of that class holds exactly
k pieces. The shortest pieces form a final class that is packed next-fit. Each task therefore keeps only one open
sequence per class and is independent of other tasks, so packing takes one pass and no shuffle.

Plain harmonic packing leaves about a fifth of each sequence as padding. To reduce this, a document that would underfill
its slot is split to fill a slot of the next class exactly, and the remainder is packed in the same way.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, count, islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seatwise.llm.corpus import strings, text_or_empty
from seatwise.llm.tokenizer import TOKEN_ID_DTYPE, Tokenizer
from seatwise.operators.columns import named

# Sequence and row ids use this many low bits for a per-task counter and the high bits for the partition id.
TASK_SHIFT = 33
TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous slice of token ``ids`` from a ``document``, beginning at offset ``start``."""

    document: Any
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split after ``length`` tokens. The head is copied so that it does not keep a long document in memory."""
        remainder = Piece(self.document, self.start + length, self.ids[length:])
        return Piece(self.document, self.start, self.ids[:length].copy()), remainder


@dataclass(frozen=True)
class HarmonicRule:
    """Pack sequences of ``capacity`` tokens in ``classes`` size classes, with at most ``max_slack`` padding per piece.

    A larger ``max_slack`` means fewer splits. If it equals ``capacity``, only documents longer than that are split.
    """

    capacity: int = 2048
    classes: int = 32
    max_slack: int = 16

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 1 or self.max_slack < 0:
            raise ValueError(
                "Capacity and classes must be positive, and the slack not negative"
            )

    def pack(self, documents: Iterable[Piece]) -> Iterator[tuple[int, list[Piece]]]:
        """Yield each sequence's size class and pieces. Bins still open at the end are repacked into the final class."""
        open_bins: dict[int, list[Piece]] = defaultdict(list)
        next_fit_bin: list[Piece] = []
        for document in documents:
            for piece in self._fitted(document):
                size_class = self.capacity // len(piece.ids)
                if size_class >= self.classes:
                    yield from self._pour(piece, next_fit_bin)
                    continue
                open_bins[size_class].append(piece)
                if len(open_bins[size_class]) == size_class:
                    yield size_class, open_bins.pop(size_class)
        for size_class in sorted(open_bins):
            for piece in open_bins[size_class]:
                yield from self._pour(piece, next_fit_bin)
        if next_fit_bin:
            yield self.classes, next_fit_bin

    def _fitted(self, remainder: Piece) -> Iterator[Piece]:
        while True:
            n_slots = self.capacity // len(remainder.ids)
            if n_slots >= self.classes or (
                n_slots
                and self.capacity // n_slots - len(remainder.ids) <= self.max_slack
            ):
                yield remainder
                return
            piece, remainder = remainder.cut(self.capacity // (n_slots + 1))
            yield piece

    def _pour(
        self, piece: Piece, next_fit_bin: list[Piece]
    ) -> Iterator[tuple[int, list[Piece]]]:
        remaining_capacity = self.capacity - sum(
            len(packed.ids) for packed in next_fit_bin
        )
        if len(piece.ids) > remaining_capacity:
            if remaining_capacity > self.max_slack:
                head, piece = piece.cut(remaining_capacity)
                next_fit_bin.append(head)
            yield self.classes, next_fit_bin.copy()
            next_fit_bin.clear()
        next_fit_bin.append(piece)


def pack_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    rule: HarmonicRule = HarmonicRule(),
    *,
    pad_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``size_class``, unpadded ``n_tokens``, ``tokens`` and ``pieces``.

    ``tokens`` holds ``capacity`` token ids encoded as little-endian uint32. Each document is tokenized and terminated
    with ``eos_id``, and every token belongs to exactly one piece. A piece records its ``doc_id``, its ``start`` within
    the document's ``doc_tokens`` tokens, its ``length`` and its ``offset`` in the sequence.

    Null or empty text produces only ``eos_id``, and long text spans multiple sequences. Rows with null or duplicate
    ids are also packed, and ``doc_row`` distinguishes them. Other columns are ignored, and empty input produces no
    rows. Rows are packed in read order, so task retries are deterministic when reading from stored files.
    """
    rows = docs.select(
        named(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    schema = StructType.fromDDL(
        "sequence_id long, size_class int, n_tokens long, tokens binary, pieces array<struct<"
        f"doc_id {rows.dtypes[0][1]}, doc_row long, doc_tokens long, start long, length long, offset long>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def tokenize_documents(
        batches: Iterator[pa.RecordBatch], row_ids: Iterator[int]
    ) -> Iterator[Piece]:
        encode = tokenizer.encoder()
        eos = np.array([eos_id], TOKEN_ID_DTYPE)
        for batch in batches:
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), strings(batch["text"])
            ):
                token_ids = np.concatenate([encode(text), eos])
                yield Piece((doc_id, next(row_ids), len(token_ids)), 0, token_ids)

    def build_record(
        sequence_id: int, size_class: int, pieces: list[Piece]
    ) -> dict[str, Any]:
        *offsets, n_tokens = accumulate((len(piece.ids) for piece in pieces), initial=0)
        padding = np.full(rule.capacity - n_tokens, pad_id, TOKEN_ID_DTYPE)
        tokens = np.concatenate([*(piece.ids for piece in pieces), padding]).tobytes()
        spans = [
            (*piece.document, piece.start, len(piece.ids), offset)
            for piece, offset in zip(pieces, offsets)
        ]
        return dict(
            zip(arrow_schema.names, (sequence_id, size_class, n_tokens, tokens, spans))
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << TASK_SHIFT
        sequences = rule.pack(tokenize_documents(batches, count(base_id)))
        records = (
            build_record(sequence_id, *sequence)
            for sequence_id, sequence in enumerate(sequences, base_id)
        )
        while chunk := list(islice(records, TOKENS_PER_BATCH // rule.capacity + 1)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return rows.mapInArrow(pack_partition, schema)
