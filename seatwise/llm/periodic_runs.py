"""Detect periodic repetitions in text, which are typical of generated spam and broken scrapes.

A *run* is a maximal span of words that is at least twice as long as its smallest period. Detection is exact for all
periods, and the work for a long document is distributed across tasks:

1. Periods are grouped into *octaves* (doubling ranges). For each octave, a document is split into overlapping *tiles*
   around *boundaries*, spaced so that every run in the octave has a word on a boundary that repeats one period later.
2. Tiles are processed independently. Two Z-functions give the match length on both sides of the boundary for all
   periods at once (Main and Lorentz, 1984).
3. The resulting fragments are shuffled by document and period, and adjacent or overlapping ones are merged into runs.

For ordinary prose, probing a few words around the boundary prunes most tiles before the shuffle. Tiles found to lie
inside a run from a lower octave are also pruned, so a long repetition is not reprocessed in every octave.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lag, sort_array, struct, when

from seatwise.llm.corpus import Corpus, iter_blocks
from seatwise.llm.words import (
    Words,
    enumerate_group_items,
    merge_spans,
    remove_word_spans,
)
from seatwise.workspace import releasing_scratch, repartition_across_cores

# A tile covers periods in ``[shortest, 2 * step)``, where ``step`` is the distance between boundaries. It contains
# the words from one step before its boundary to three steps after it.
TILE_SCHEMA = "key long, boundary long, step long, shortest long, words array<int>"
RUN_SCHEMA = "struct<start long, length long, period long>"
NUMBERS_PER_BATCH = 1 << 18


@releasing_scratch
def collapse_runs(
    docs: DataFrame,
    min_words: int = 12,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Collapse every run of at least ``min_words`` words to its first period, and add a ``runs`` column.

    ``runs`` lists each run's ``start``, ``length`` and ``period`` in words of the original text, sorted by start, then
    period. Runs may overlap; a word is removed if it lies past the first period of any run. Words must match exactly.

    Null text stays null, and null or empty text has no runs. Long text is split into words by one task and searched in
    full by many. Rows are processed independently, even with null or duplicate ids, so duplicate rows give the same
    result. Other columns pass through, and empty input produces no rows.
    """
    if min_words < 2:
        raise ValueError("A run has at least two words")
    corpus = Corpus(docs, id_col, text_col)
    tiles = repartition_across_cores(
        _build_tiles(corpus.texts, min_words), "key", "step", "boundary"
    )
    runs = _merge_fragments(_find_fragments(tiles)).filter(
        f"length >= greatest({min_words}, 2 * period)"
    )
    doc_runs = runs.groupBy("key").agg(
        sort_array(collect_list(struct("start", "period", "length"))).alias("note")
    )
    return corpus.edited(doc_runs, _collapse_block_runs, "runs", RUN_SCHEMA)


def z_function(symbols: list) -> list[int]:
    """Compute the Z-array in linear time: the length of the longest prefix match at each index except the first."""
    n, left, right = len(symbols), 0, 0
    z = [0] * n
    for i in range(1, n):
        length = min(right - i, z[i - left]) if i < right else 0
        while i + length < n and symbols[length] == symbols[i + length]:
            length += 1
        z[i] = length
        if i + length > right:
            left, right = i, i + length
    return z


def solve_tile(
    words: list[int], boundary: int, step: int, shortest: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(period, start, stop)`` for spans within one step of the boundary that repeat one period later.

    Fragments shorter than a step, or whose period is a multiple of a smaller one, belong to no run and are skipped.
    """
    split = min(boundary, step)
    forward_z = z_function(words[split:])
    backward_z = z_function(
        [*reversed(words[:split]), None, *reversed(words[: split + 2 * step])]
    )
    base_period = 1
    for period in range(shortest, min(2 * step, len(forward_z))):
        forward_len = forward_z[period]
        backward_len = backward_z[-split - period]
        if forward_len and forward_len + backward_len >= step:
            while base_period + forward_z[base_period] < period:
                base_period += 1
            if base_period == period or period % base_period:
                yield period, boundary - backward_len, boundary + min(forward_len, step)


def _build_tiles(texts: DataFrame, min_words: int) -> DataFrame:
    """Build each octave's tiles. The lowest also covers all shorter periods, as ``min_words / 2`` words must repeat."""

    def generate_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            words = Words.of(block["text"])
            shortest = 1
            step = (min_words + 1) // 2
            while 2 * shortest <= np.diff(words.bounds).max():
                yield from _iter_octave_tiles(
                    block["key"].to_numpy(), words, step, shortest
                )
                shortest = step = 2 * step

    return texts.mapInArrow(generate_tiles, TILE_SCHEMA)


def _iter_octave_tiles(
    keys: np.ndarray, words: Words, step: int, shortest: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate tiles. Boundaries are probed in batches, as every period is a candidate in repetitive text."""
    lengths = np.diff(words.bounds)
    rows, ordinals = enumerate_group_items(
        np.where(lengths >= 2 * shortest, (lengths - shortest - 1) // step + 1, 0)
    )
    padded = np.pad(words.numbers, (0, 3 * step), constant_values=-1)
    batch_size = NUMBERS_PER_BATCH // (4 * step) + 1
    for offset in range(0, len(rows), batch_size):
        row_idx = rows[offset : offset + batch_size]
        boundary = ordinals[offset : offset + batch_size] * step
        doc_start = words.bounds[row_idx]
        doc_end = words.bounds[row_idx + 1]
        starts = doc_start + np.maximum(boundary - step, 0)
        stops = np.minimum(doc_start + boundary + 3 * step, doc_end)
        tiles, content = [], []
        for tile_idx, gap in _find_candidate_boundaries(
            padded, doc_start + boundary, doc_end, step, shortest
        ):
            if not _has_lower_period(
                word_ids := padded[starts[tile_idx] : stops[tile_idx]], gap, shortest
            ):
                tiles.append(tile_idx)
                content.append(word_ids)
        if tiles:
            octave = {
                "step": np.full(len(tiles), step),
                "shortest": np.full(len(tiles), shortest),
            }
            yield pa.record_batch(
                {
                    "key": keys[row_idx[tiles]],
                    "boundary": boundary[tiles],
                    **octave,
                    "words": content,
                }
            )


def _find_candidate_boundaries(
    padded: np.ndarray,
    boundaries: np.ndarray,
    doc_ends: np.ndarray,
    step: int,
    shortest: int,
) -> Iterator[tuple[int, int]]:
    """Find boundaries that could lie in a fragment, by probing the half step it must cover on at least one side.

    Return each boundary's index with the gap between its first two candidate periods, or 0 if it has only one.
    """
    lookahead = sliding_window_view(padded, 2 * step - shortest)[boundaries + shortest]
    tile_idx, period_idx = np.nonzero(lookahead == padded[boundaries, None])
    left = boundaries[tile_idx]
    right = boundaries[tile_idx] + shortest + period_idx
    probes = np.linspace(0, step // 2, 4, dtype=int)[1:, None]
    forward, backward = (
        (padded[left + shift] == padded[right + shift]).all(axis=0)
        for shift in (probes, -probes)
    )
    is_candidate = (forward | backward) & (right < doc_ends[tile_idx])
    tile_idx = tile_idx[is_candidate]
    period_idx = period_idx[is_candidate]
    gaps = np.where(np.diff(tile_idx, append=-1) == 0, np.diff(period_idx, append=0), 0)
    is_first = np.diff(tile_idx, prepend=-1) > 0
    return zip(tile_idx[is_first].tolist(), gaps[is_first].tolist())


def _has_lower_period(tile: np.ndarray, period: int, shortest: int) -> bool:
    """Return whether the whole tile repeats with a ``period`` below the octave, in which case it has no fragments.

    A fragment spans a step, which covers the tile's smallest period, so its own period would be a multiple of that.
    """
    return 0 < period < shortest and np.array_equal(tile[period:], tile[:-period])


def _find_fragments(tiles: DataFrame) -> DataFrame:
    column_names = ["key", "period", "start", "stop"]

    def solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments = (
            (key, *fragment)
            for batch in batches
            for key, *args, words in zip(
                *(
                    column.to_numpy(zero_copy_only=False).tolist()
                    for column in batch.columns
                )
            )
            for fragment in solve_tile(words.tolist(), *args)
        )
        while chunk := list(islice(fragments, NUMBERS_PER_BATCH // len(column_names))):
            yield pa.record_batch(list(np.array(chunk).T), column_names)

    return tiles.mapInArrow(
        solve_tiles, ", ".join(f"{name} long" for name in column_names)
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping fragments into runs. A run is one period longer than its merged fragments."""
    window = Window.partitionBy("key", "period").orderBy("start", "stop")
    is_run_start = col("start") > lag("stop", default=-1).over(window)
    return (
        fragments.withColumn("opening", when(is_run_start, col("start")))
        .withColumn("start", F.max("opening").over(window))
        .groupBy("key", "period", "start")
        .agg(expr("max(stop) + period - start").alias("length"))
    )


def _collapse_block_runs(block: pa.RecordBatch) -> Iterator[tuple[bytes, list]]:
    for text, runs in zip(block["text"], block["note"]):
        start, length, period = (
            runs.values.field(name).to_numpy() for name in ("start", "length", "period")
        )
        yield remove_word_spans(
            text, *merge_spans(start + period, start + length)
        ), list(zip(start, length, period))
