"""Connected components and shortest paths over linked nodes, such as routes or stages.

Both algorithms are iterative. In each iteration, a task solves as much as it can locally on a *bucket* of edges sized
to fit one task. Edges are range-partitioned by node because linked codes tend to sort together; this saves iterations
but is not required for correctness. There is no limit on the number of iterations.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit, spark_partition_id

from seatwise.operators.joins import join_on, filter_by_keys
from seatwise.operators.ordering import max_group_rows
from seatwise.operators.skew import join_summaries
from seatwise.sources.folders import delete_scratch_on_exit
from seatwise.workspace import (
    materialize_compact,
    materialize_table,
    new_folder,
    releasing_scratch,
    scratch_scope,
)


@releasing_scratch
def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another with its ``component``, the minimum node in its connected component.

    ``links`` has two columns of the same type, string or integer. Alternating large-star and small-star steps
    (Kiveris et al., 2014) turn every component into a star rooted at its minimum node in few iterations, without
    increasing the edge count.
    """
    edges = (
        links.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    with scratch_scope() as scratch:
        while True:
            edges = materialize_compact(edges)
            scratch.keep_only(edges)
            n_buckets = _get_bucket_count(edges)
            edges = _merge_local_components(edges, n_buckets)
            scratch.keep_only(edges)
            if n_buckets == 1 or _is_star_forest(edges):
                return edges.union(edges.select("low", "low").distinct()).toDF(
                    "node", "component"
                )
            edges = _small_star(materialize_table(_large_star(edges)))


def _get_bucket_count(edges: DataFrame) -> int:
    return edges.count() // max_group_rows(edges.sparkSession) + 1


def _with_min_neighbour(
    edges: DataFrame, node_col: str, neighbour_col: str
) -> DataFrame:
    """Add ``lowest`` to each edge: the minimum of its ``node_col`` endpoint and all of that node's neighbours."""
    neighbours = edges.selectExpr(
        f"stack(2, high, low, low, low) AS ({node_col}, neighbour)"
    )
    min_neighbours = neighbours.groupBy(node_col).agg(
        F.min("neighbour").alias("lowest"), F.count("*").alias("degree")
    )
    return join_summaries(edges, min_neighbours, [node_col], "degree", neighbour_col)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low", "high").selectExpr("high", "lowest AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    return _with_min_neighbour(edges, "high", "low").selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(points) AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )


def _merge_local_components(edges: DataFrame, n_buckets: int) -> DataFrame:
    """Replace each bucket of edges with one star per local connected component."""
    row_limit = max_group_rows(edges.sparkSession)

    def to_stars(bucket: pa.Table) -> pa.RecordBatch:
        endpoints = pa.chunked_array(bucket["high"].chunks + bucket["low"].chunks)
        nodes = pc.unique(endpoints).sort()
        pairs = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        parents = np.arange(len(nodes))
        while pairs.size:
            np.minimum.at(parents, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
            pairs = parents[pairs]
            pairs = pairs[:, pairs[0] != pairs[1]]
        leaves = np.flatnonzero(parents != np.arange(len(nodes)))
        return pa.record_batch(
            {"high": nodes.take(leaves), "low": nodes.take(parents[leaves])},
            bucket.schema,
        )

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer = [first_batch]
            while (
                sum(map(len, buffer)) < row_limit
                and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
            yield to_stars(pa.Table.from_batches(buffer))

    partitioned = edges.repartitionByRange("low", "high") if n_buckets > 1 else edges
    return materialize_table(
        partitioned.coalesce(n_buckets)
        .sortWithinPartitions("low")
        .mapInArrow(merge_batches, edges.schema)
    )


@releasing_scratch
def steps_to_goal(edges: DataFrame) -> DataFrame:
    """Compute the shortest directed path length, ``steps``, for each ``node`` that can reach a goal.

    ``edges`` has string columns ``node`` and ``target``; a null target is a goal. The edges are materialized up front.
    Each iteration starts from the *frontier*, the nodes whose distance improved in the previous iteration, and writes
    only the next frontier.
    """
    spark = edges.sparkSession
    edges = materialize_table(
        edges.select("node", "target")
        .distinct()
        .withColumn("length", lit(1).cast("long"))
    )
    n_buckets = _get_bucket_count(edges)
    compressed = _compress_chains(edges) if n_buckets > 1 else edges
    partitioned = compressed.repartitionByRange(n_buckets, "node", "target")
    edges = materialize_table(partitioned.withColumn("parcel", spark_partition_id()))

    folder = new_folder(spark)
    reader = spark.read.schema("node string, steps long")
    frontier = spark.range(1, numPartitions=1).selectExpr(
        "string(NULL) AS node", "id AS steps"
    )
    with scratch_scope() as scratch:
        for iteration in count():
            frontier.write.parquet(path := f"{folder}/pass={iteration}")
            scratch.keep_only()
            frontier, visited = reader.parquet(path), reader.parquet(folder)
            if not (frontier_size := frontier.count()):
                delete_scratch_on_exit(spark, folder)
                return (
                    visited.filter(isnotnull("node"))
                    .groupBy("node")
                    .agg(F.min("steps").alias("steps"))
                )
            targets = frontier.toDF("target", "beyond")
            frontier_edges = join_on(
                filter_by_keys(edges, targets.select("target"), frontier_size),
                targets,
                ["target"],
            )
            active_edges = filter_by_keys(
                edges, frontier_edges.select("parcel").distinct(), n_buckets
            )
            candidates = materialize_table(
                _local_shortest_paths(active_edges, frontier_edges)
            )
            known_steps = filter_by_keys(
                visited, candidates.select("node"), candidates.count()
            )
            best_steps = known_steps.groupBy("node").agg(F.min("steps").alias("best"))
            frontier = (
                candidates.join(best_steps, "node", "left")
                .filter("best IS NULL OR steps < best")
                .drop("best")
            )


def _compress_chains(edges: DataFrame) -> DataFrame:
    """Shortcut chains of nodes with out-degree 1 by pointer jumping.

    Each iteration halves the chains. A chain longer than any possible simple path contains a cycle and is dropped.
    """

    def jump_pointers(df: DataFrame) -> DataFrame:
        return join_on(
            df, successors.toDF("target", "onward", "further"), ["target"], "left"
        ).selectExpr(
            "node",
            "IF(further IS NULL, target, onward) AS target",
            "length + nvl(further, 0) AS length",
        )

    successors = edges.groupBy("node").agg(
        F.max("target").alias("target"), F.sum("length").alias("length")
    )
    successors = materialize_table(successors.filter("length = 1"))
    max_length = successors.count()
    with scratch_scope() as scratch:
        while not join_on(
            successors, successors.selectExpr("node AS target"), ["target"], "left_semi"
        ).isEmpty():
            successors = materialize_table(
                jump_pointers(successors).filter(
                    f"NOT node <=> target AND length <= {max_length}"
                )
            )
            scratch.keep_only(successors)
    return jump_pointers(edges)


def _local_shortest_paths(edges: DataFrame, frontier_edges: DataFrame) -> DataFrame:
    """Run Dijkstra's algorithm from ``frontier_edges`` within each bucket and return the minimum steps per node."""

    def run_dijkstra(bucket: pa.Table) -> pa.Table:
        incoming_edges = defaultdict(list)
        queue = []
        distances = {}
        for edge in bucket.to_pylist():
            if edge["beyond"] is None:
                incoming_edges[edge["target"]].append(edge)
            else:
                heapq.heappush(queue, (edge["beyond"] + edge["length"], edge["node"]))
        while queue:
            steps, node = heapq.heappop(queue)
            if node not in distances:
                distances[node] = steps
                for edge in incoming_edges[node]:
                    heapq.heappush(queue, (steps + edge["length"], edge["node"]))
        return pa.table({"node": list(distances), "steps": list(distances.values())})

    buckets = edges.unionByName(frontier_edges, allowMissingColumns=True).groupBy(
        "parcel"
    )
    return (
        buckets.applyInArrow(run_dijkstra, "node string, steps long")
        .groupBy("node")
        .agg(F.min("steps").alias("steps"))
    )
