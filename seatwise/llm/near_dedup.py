"""Near-duplicate detection using one-permutation MinHash and star graphs of candidate edges.

1. A single pass assigns each document one LSH bucket per band. Only these ids are shuffled for the whole corpus.
2. Each bucket becomes a star graph: members are paired only with the centre, the document with the smallest id. Each
   document therefore has at most one candidate per band, regardless of how many duplicates it has.
3. A bitmap filter prunes most false positives before any text is shuffled. The remaining candidates are verified
   against their full shingle sets, and the matches are grouped into connected components.
4. A star that still spans multiple components may contain an undetected match between two members. Among the
   documents in these stars, ``hidden_links`` finds every match that would merge two components.

There are no false positives, and a match is missed only if its two documents share no bucket; see ``MinHashRule``.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr

from seatwise.llm.corpus import Corpus
from seatwise.llm.hidden_links import (
    label_connected_components,
    complete_components,
    with_component,
)
from seatwise.llm.minhash import MinHashRule
from seatwise.llm.overlap import symmetric_difference_lower_bound, parity_bitmap
from seatwise.operators.skew import (
    join_high_cardinality_summaries,
    join_summaries,
    apply_bloom_filter,
)
from seatwise.workspace import (
    materialize_compact,
    materialize_table,
    releasing_scratch,
    scratch_scope,
)

# Large stars are salted into groups (the ``lane`` column) of about this many documents.
STAR_LANE_ROWS = 32


@releasing_scratch
def near_duplicates(
    docs: DataFrame,
    rule: MinHashRule = MinHashRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and only that row is ``kept``. Null, empty or blank
    text has no shingles and never matches. Long text is shingled and compared without truncation. Rows with duplicate
    or null ids are treated as separate documents, with nulls sorted last, and one row per component is kept. Other
    columns are ignored, and empty input produces no rows.
    """
    corpus = Corpus(docs, id_col, text_col)
    sketches = _build_sketches(corpus.texts, rule)
    report = with_component(
        sketches.select("key", "size"), _find_components(corpus.texts, sketches, rule)
    ).selectExpr(
        "key",
        "size AS n_shingles",
        "component AS component_id",
        "key = component AS kept",
    )
    return corpus.with_ids(report, "component_id").withColumnRenamed("key", "doc_id")


@releasing_scratch
def drop_near_duplicates(
    docs: DataFrame,
    rule: MinHashRule = MinHashRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicates`` marks as ``kept``, with all columns unchanged."""
    corpus = Corpus(docs, id_col, text_col)
    return corpus.without(
        _find_components(corpus.texts, _build_sketches(corpus.texts, rule), rule)
    )


def _find_components(
    texts: DataFrame, sketches: DataFrame, rule: MinHashRule
) -> DataFrame:
    """Return the ``key`` and ``component`` of every document connected to one with a smaller key."""
    with scratch_scope() as scratch:
        edges = materialize_compact(_build_star_edges(sketches))
        texts = materialize_table(
            apply_bloom_filter(texts, _explode_endpoints(edges), ["key"])
        )
        components = label_connected_components(
            _verify_edges(edges, sketches, texts, rule)
        )
        unresolved = materialize_compact(_find_unresolved_members(edges, components))
        if unresolved.isEmpty():
            return components
        shingle_sets = materialize_table(_with_shingles(unresolved, texts, rule))
        scratch.keep_only(components, shingle_sets)
        return complete_components(components, shingle_sets, rule)


def _build_sketches(texts: DataFrame, rule: MinHashRule) -> DataFrame:
    """Return each document's ``key`` with the ``size``, parity ``bitmap`` and LSH ``buckets`` of its shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute_buckets = rule.bucketer()
        for batch in batches:
            sketches = [
                (len(s), parity_bitmap(s), compute_buckets(s))
                for s in _iter_shingle_sets(batch, rule)
            ]
            sizes, bitmaps, buckets = zip(*sketches)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "size": sizes,
                    "bitmap": bitmaps,
                    "buckets": buckets,
                }
            )

    return materialize_table(
        texts.mapInArrow(
            sketch_batches, "key long, size long, bitmap binary, buckets array<long>"
        )
    )


def _build_star_edges(sketches: DataFrame) -> DataFrame:
    """Return the distinct candidate edges between each bucket's ``centre`` and the ``key`` of each other member."""
    members = sketches.select("key", explode("buckets").alias("bucket"))
    stars = members.groupBy("bucket").agg(
        F.min("key").alias("centre"), count("*").alias("crowd")
    )
    star_members = join_high_cardinality_summaries(
        members, stars.filter("crowd > 1"), ["bucket"], "crowd", "key"
    )
    return star_members.filter("key != centre").select("centre", "key").distinct()


def _verify_edges(
    edges: DataFrame, sketches: DataFrame, texts: DataFrame, rule: MinHashRule
) -> DataFrame:
    """Return the edges that meet the threshold. Texts are shuffled because they are half the size of shingle sets."""

    def read_sketches(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
        return zip(batch["size"].to_pylist(), batch["bitmap"].to_pylist())

    def could_match(left: tuple[int, bytes], right: tuple[int, bytes]) -> bool:
        return rule.allows(
            max(
                abs(left[0] - right[0]),
                symmetric_difference_lower_bound(left[1], right[1]),
            ),
            left[0] + right[0],
        )

    large_stars = edges.groupBy("centre").count().filter(col("count") > STAR_LANE_ROWS)
    salted_edges = join_summaries(
        edges, large_stars, ["centre"], "count", "key", "left"
    ).selectExpr(
        "centre",
        f"nvl(pmod(xxhash64(key), ceil(count / {STAR_LANE_ROWS})), 0) AS lane",
        "key",
    )
    candidates = _filter_edges(
        salted_edges, sketches.drop("buckets"), read_sketches, could_match
    )
    return _filter_edges(
        candidates, texts, partial(_iter_shingle_sets, rule=rule), rule.links
    ).drop("lane")


def _filter_edges(
    edges: DataFrame,
    docs: DataFrame,
    read: Callable[[pa.RecordBatch], Iterable],
    predicate: Callable[[Any, Any], bool],
) -> DataFrame:
    """Keep edges whose endpoints satisfy ``predicate``. Each salt group reads its centre once, then streams members."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre_value = None
        for batch in batches:
            mask = []
            for is_centre, value in zip(
                batch["centre"].to_numpy() == batch["key"].to_numpy(), read(batch)
            ):
                centre_value = value if is_centre else centre_value
                mask.append(not is_centre and predicate(centre_value, value))
            yield batch.select(["centre", "lane", "key"]).filter(mask)

    return (
        docs.join(_explode_endpoints(edges).distinct().hint("shuffle_hash"), "key")
        .repartition("centre", "lane")
        .sortWithinPartitions("centre", col("key") != col("centre"))
        .mapInArrow(filter_batches, "centre long, lane long, key long")
    )


def _find_unresolved_members(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ``key`` and ``component`` of each member of a star that spans multiple components."""
    vertices = materialize_compact(
        with_component(_explode_endpoints(edges).distinct(), components)
    )
    stars = vertices.groupBy("centre").agg(
        count("*").alias("crowd"),
        expr("min(component) != max(component)").alias("divided"),
    )
    # The centre has already been compared with every member, so a missed match must be between two members.
    members = vertices.filter("key != centre")
    split_stars = stars.filter("divided AND crowd > 2")
    return (
        join_summaries(members, split_stars, ["centre"], "crowd", "key")
        .select("key", "component")
        .distinct()
    )


def _with_shingles(docs: DataFrame, texts: DataFrame, rule: MinHashRule) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = pa.array(
                [
                    shingles.view(np.int64)
                    for shingles in _iter_shingle_sets(batch, rule)
                ]
            )
            yield batch.select(["key", "component"]).append_column(
                "shingles", shingle_sets
            )

    with_text = apply_bloom_filter(texts, docs, ["key"]).join(
        docs.hint("shuffle_hash"), "key"
    )
    return with_text.mapInArrow(
        shingle_batches, "key long, component long, shingles array<long>"
    )


def _iter_shingle_sets(
    batch: pa.RecordBatch, rule: MinHashRule
) -> Iterator[np.ndarray]:
    return (rule.shingles(text.as_buffer().to_pybytes()) for text in batch["text"])


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.withColumn("key", explode(array("centre", "key")))
