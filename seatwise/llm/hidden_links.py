"""Exact similarity join that finds links between near-duplicate components without materializing candidate pairs.

A prefix filter (Xiao et al., 2008) selects as candidates the documents that share one of their rarest shingles. Pages
generated from one template can all pass this filter and still fall just below the threshold, so pairs are not
enumerated. Instead, documents with the same rare shingles are grouped into a *tile* as its build side (*hosts*). Any
other document that shares such a shingle is sent to that tile once, on the probe side (*guests*). Each tile compares
its shingle sets in memory and emits only the links.

A large block of build-side documents spans many tiles, which are processed in passes of increasing size. Early passes
merge similar documents, so the many later tiles can skip probe documents that are already in the same component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from seatwise.llm.minhash import MinHashRule
from seatwise.llm.overlap import find_tile_links
from seatwise.operators.graphs import connected_components
from seatwise.operators.skew import join_high_cardinality_summaries, join_summaries
from seatwise.workspace import materialize_compact, releasing_scratch, scratch_scope

# Approximate shingle budget per task for each of the build and probe sides. Short texts count as the minimum size.
TILE_SHINGLES = 1 << 18
MIN_DOC_TILE_SHINGLES = 1 << 10
# Target rows per salt bucket when joining the documents that contain a frequent shingle to tiles.
SHINGLE_LANE_ROWS = 256
# The first pass covers this many tiles per block, and each later pass extends the range by this factor.
PASS_GROWTH = 8


def label_connected_components(links: DataFrame) -> DataFrame:
    """Return ``key`` and ``component`` for linked documents, omitting each component's root, whose key is the label."""
    return (
        connected_components(links).toDF("key", "component").filter("key != component")
    )


def with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each key's ``component``, defaulting to the key itself."""
    return rows.join(components, "key", "left").withColumn(
        "component", coalesce("component", "key")
    )


def complete_components(
    components: DataFrame, sets: DataFrame, rule: MinHashRule
) -> DataFrame:
    """Merge components on all links in ``sets``, a materialized table of ``key``, ``component`` and ``shingles``."""
    with scratch_scope() as scratch:
        entries = _filter_cross_component_entries(_build_prefix_index(sets, rule))
        if entries.isEmpty():
            return components
        build_tiles = _assign_host_tiles(entries)
        max_tile_index, tile_indices = build_tiles.agg(F.max("tile.turn")).first()[
            0
        ], range(PASS_GROWTH)
        while True:
            scratch.keep_only(components, entries, build_tiles)
            links = materialize_compact(
                _links(
                    _assign_tile_members(entries, build_tiles, tile_indices), sets, rule
                )
            )
            if not links.isEmpty():
                components = label_connected_components(components.union(links))
            if max_tile_index in tile_indices:
                return components
            entries = _filter_cross_component_entries(
                with_component(
                    entries.select("key", "size", "shingle", "largest", "leads"),
                    components,
                )
            )
            tile_indices = range(tile_indices.stop, tile_indices.stop * PASS_GROWTH)


@releasing_scratch
def _build_prefix_index(sets: DataFrame, rule: MinHashRule) -> DataFrame:
    """Index each document's shingles that could be the rarest one it shares with a match in another component.

    ``reach`` is the shingle's rank in the document by descending frequency. It bounds the overlap starting at that
    shingle, and therefore the ``largest`` size of a match. ``leads`` is true if that bound is at least the document's
    own size, so every linked pair shares a shingle with ``leads`` set in the smaller document. Shingles confined to one
    component are excluded, which prunes documents that merely share a passage, however many there are.
    """
    postings = sets.selectExpr(
        "key",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    frequencies = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        expr("min(component) != max(component)").alias("shared"),
    )
    shared_postings = join_high_cardinality_summaries(
        postings, frequencies.filter("shared"), ["shingle"], "holders", "key"
    )
    max_overlap = (
        row_number()
        .over(Window.partitionBy("key").orderBy(desc("holders"), "shingle"))
        .cast("long")
    )
    numerator, denominator = rule.ratio
    return materialize_compact(
        shared_postings.withColumn("reach", max_overlap)
        .filter(f"reach * {denominator} >= size * {numerator}")
        .withColumn(
            "largest", expr(f"reach * {numerator + denominator} DIV {numerator} - size")
        )
        .selectExpr(
            "key", "component", "size", "shingle", "largest", "largest >= size AS leads"
        )
    )


def _filter_cross_component_entries(prefix_index: DataFrame) -> DataFrame:
    """Keep the index entries whose shingle could link different components.

    Adds the shingle's document count (``crowd``), smallest key (``first``) and most common component (``main``).
    """
    shingle_stats = (
        prefix_index.groupBy("shingle", "component")
        .agg(
            count("*").alias("holding"),
            bool_or("leads").alias("leads"),
            F.min("key").alias("first"),
        )
        .groupBy("shingle")
        .agg(
            F.sum("holding").alias("crowd"),
            F.min("first").alias("first"),
            max_by("component", "holding").alias("main"),
            expr("any(leads) AND count(*) > 1").alias("contested"),
        )
    )
    return materialize_compact(
        join_summaries(
            prefix_index, shingle_stats.filter("contested"), ["shingle"], "crowd", "key"
        )
    )


def _assign_host_tiles(entries: DataFrame) -> DataFrame:
    """Assign a build-side ``tile`` to each document that has a shingle with ``leads`` set.

    A tile is identified by a blocking key (``circle``) and its index within that block (``turn``). The blocking key is
    derived from the smallest document key indexed under those shingles.
    """
    blocking_key = xxhash64(
        F.min("first"), min_by(col("component") == col("main"), "first")
    )
    build_docs = materialize_compact(
        entries.filter("leads").groupBy("key", "size").agg(blocking_key.alias("circle"))
    )
    block_stats = build_docs.groupBy("circle").agg(
        count("*").alias("crowd"), _count_required_tiles(lit(True)).alias("n_turns")
    )
    tile = struct(pmod(xxhash64("key"), "n_turns").alias("turn"), "circle")
    return join_summaries(build_docs, block_stats, ["circle"], "crowd", "key").select(
        "key", tile.alias("tile")
    )


def _assign_tile_members(
    entries: DataFrame, build_tiles: DataFrame, tile_indices: range
) -> DataFrame:
    """Split the given tiles into batches (``shift``), each with the full build side and part of the probe side.

    A shingle's most common component does not probe itself. If a shingle has ``leads`` set in two tiles, only the
    later tile's documents probe the earlier tile.
    """
    entries = entries.join(build_tiles, "key", "left").selectExpr(
        "*",
        "component = main AS in_main",
        f"ceil(crowd / {SHINGLE_LANE_ROWS}) AS n_lanes",
    )
    build_entries = entries.filter(
        col("leads") & col("tile.turn").between(tile_indices[0], tile_indices[-1])
    )
    probe_in_main_expr = (
        "explode(IF(in_main, array(false), array(false, true))) AS in_main"
    )
    tile_lookup = (
        build_entries.selectExpr(
            "shingle",
            "n_lanes",
            "tile AS visited",
            "size",
            "largest",
            probe_in_main_expr,
        )
        .groupBy("shingle", "n_lanes", "visited", "in_main")
        .agg(
            F.min("size").alias("smallest_host"),
            F.max("largest").alias("largest_guest"),
        )
        .selectExpr("* EXCEPT (n_lanes)", "explode(sequence(0, n_lanes - 1)) AS lane")
    )
    probe_docs = (
        entries.withColumn("lane", pmod(xxhash64("key"), "n_lanes"))
        .join(tile_lookup.hint("shuffle_hash"), ["shingle", "in_main", "lane"])
        .filter("smallest_host <= largest AND size <= largest_guest")
        .filter("NOT (tile <=> visited OR leads AND tile < visited)")
        .selectExpr("visited AS tile", "key", "component", "size", "true AS is_guest")
    )
    tile_members = materialize_compact(
        probe_docs.union(
            build_entries.select(*probe_docs.columns[:-1], lit(False))
        ).distinct()
    )
    tile_stats = tile_members.groupBy("tile").agg(
        count("*").alias("crowd"),
        _count_required_tiles(col("is_guest")).alias("n_shifts"),
    )
    batch_ids_expr = "IF(is_guest, array(pmod(xxhash64(key, tile), n_shifts)), sequence(0, n_shifts - 1))"
    return join_summaries(
        tile_members, tile_stats, ["tile"], "crowd", "key"
    ).selectExpr(
        "tile.*", "key", "component", "is_guest", f"explode({batch_ids_expr}) AS shift"
    )


def _count_required_tiles(condition: Column) -> Column:
    effective_size = when(
        condition, greatest("size", lit(MIN_DOC_TILE_SHINGLES))
    ).otherwise(0)
    return floor(F.sum(effective_size) / TILE_SHINGLES) + 1


def _links(seats: DataFrame, sets: DataFrame, rule: MinHashRule) -> DataFrame:
    def find_batch_links(batch: pa.Table) -> pa.Table:
        members = batch.sort_by([("is_guest", "ascending"), ("key", "ascending")])
        n_build_docs = members["is_guest"].to_pylist().count(False)
        is_first_batch = members["shift"][0].as_py() == 0
        links = find_tile_links(
            list(members["shingles"].to_numpy()),
            members["component"].to_numpy(),
            n_build_docs,
            is_first_batch,
            rule,
        )
        build_keys, matched_keys = members["key"].to_numpy()[
            np.array(list(links), int).reshape(-1, 2).T
        ]
        return pa.table({"host": build_keys, "key": matched_keys})

    member_shingles = sets.select("key", "shingles").join(
        seats.hint("shuffle_hash"), "key"
    )
    return member_shingles.groupBy("circle", "turn", "shift").applyInArrow(
        find_batch_links, "host long, key long"
    )
