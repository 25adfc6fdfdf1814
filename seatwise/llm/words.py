"""Word tokenization and span utilities. Texts are split on ASCII whitespace and words are compared exactly."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, trim

from seatwise.llm.corpus import text_or_empty


class Words(NamedTuple):
    """Tokenized texts as a flat array of ``vocabulary`` indices (``numbers``). Text i starts at ``bounds[i]``."""

    numbers: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize and dictionary-encode texts, which must be non-null."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        bounds = np.concatenate([[0], np.cumsum(is_word)])[tokens.offsets.to_numpy()]
        return cls(encoded.indices.to_numpy()[is_word], bounds, encoded.dictionary)

    def spans(self) -> Iterator[tuple[int, int]]:
        """Return the start and stop word offsets of each text."""
        return pairwise(self.bounds.tolist())


def enumerate_group_items(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and position within its group, given the sizes of consecutive groups."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return their starts and stops. Requires at least one interval."""
    starts, stops = np.sort(starts), np.sort(stops)
    gaps = starts[1:] > stops[:-1]
    return starts[np.append(True, gaps)], stops[np.append(gaps, True)]


def remove_word_spans(text: pa.Scalar, starts: np.ndarray, stops: np.ndarray) -> bytes:
    """Remove word spans (as returned by ``merge_spans``) and their trailing whitespace, leaving the rest unchanged."""
    content = text.as_buffer().to_pybytes()
    codes = np.frombuffer(b" " + content, np.uint8)
    is_whitespace = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(content)
    )
    return b"".join(
        content[start:stop]
        for start, stop in zip([0, *offsets[stops]], [*offsets[starts], None])
    )


def normalize_whitespace(text_col: str) -> Column:
    """Collapse whitespace runs to a single space and trim. Null is treated as an empty string."""
    return trim(regexp_replace(text_or_empty(text_col), r"\s(?:\s+|(?<! ))", " "))
