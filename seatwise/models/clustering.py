"""Deterministic k-means for each group of a DataFrame.

MLlib's k-means fits one group at a time, and its initialization depends on partitioning. Here the centres are
initialized from a grid summary of bounded size, then refined over all points, for all groups at once.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    col,
    count,
    expr,
    log,
    struct,
    transform,
    xxhash64,
)

from seatwise.design import SEED
from seatwise.operators.statistics import DAY_PARTS
from seatwise.workspace import materialize, materialize_table, scratch_scope

GRID_CELLS = 32_768
N_INITS = 8
INIT_ITERATIONS = 60
# A group has converged when at most this fraction of its points is closer to another cluster's mean.
CONVERGENCE_TOLERANCE = 0.03


def stratify_by_profile(profiles: DataFrame, k: int = 7, seed: int = SEED) -> DataFrame:
    """Add a ``stratum`` from 1 to ``k`` by clustering each phase's stages on their log-transformed day profiles."""
    points = profiles.withColumn("point", array(*[log(part) for part in DAY_PARTS]))
    clustered = cluster_points(points, "phase", len(DAY_PARTS), k, seed)
    return clustered.select(*profiles.columns, col("cluster").alias("stratum"))


def cluster_points(
    points: DataFrame, group_col: str, n_dims: int, k: int, seed: int = SEED
) -> DataFrame:
    """Add a ``cluster`` by running k-means on the ``point`` array per ``group_col``, a non-null string column.

    A group gets ``k`` non-empty clusters, or one per distinct point if it has fewer. They are numbered from 1 by
    the sum of their mean's coordinates. Iteration also stops once the sum of squared errors (SSE) no longer decreases.
    """
    points = materialize(points)
    centres = materialize(
        _initialize_centres(
            _summarize_grid(points, group_col, n_dims), group_col, k, seed
        )
    )
    best_sse = float("inf")
    with scratch_scope() as scratch:
        while True:
            labelled = (
                points.join(centres, group_col)
                .withColumn("label", _nearest_centre_index("centres"))
                .drop("centres")
            )
            clusters = materialize_table(
                _summarize_clusters(labelled, group_col, n_dims, k)
            )
            assigned = labelled.join(clusters, group_col).selectExpr(
                "*", "int(array_position(labels, label)) AS cluster"
            )
            scratch.keep_only(assigned)
            unconverged, sse = _check_convergence(assigned, group_col)
            if not (unconverged and sse < best_sse):
                return assigned.select(*points.columns, "cluster")
            centres, best_sse = clusters.select(group_col, "centres"), sse


def _squared_distances(centres_col: str) -> Column:
    return expr(
        f"transform({centres_col}, c -> aggregate(zip_with(point, c, (a, b) -> (a - b) * (a - b)), 0D, (s, d) -> s + d))"
    )


def _nearest_centre_index(centres_col: str) -> Column:
    return array_min(
        transform(
            _squared_distances(centres_col), lambda dist, i: struct(dist, i.alias("at"))
        )
    )["at"]


def _mean_point(n_dims: int) -> Column:
    return array(*[expr(f"avg(point[{axis}])") for axis in range(n_dims)])


def _summarize_grid(points: DataFrame, group_col: str, n_dims: int) -> DataFrame:
    """Return the count and mean point of each non-empty grid cell, at most ``GRID_CELLS`` rows per group."""
    n_bins = int(GRID_CELLS ** (1 / n_dims) + 1e-9)
    bounds = points.groupBy(group_col).agg(
        *[
            array(*[expr(f"{agg}(point[{axis}])") for axis in range(n_dims)]).alias(agg)
            for agg in ("min", "max")
        ]
    )
    cell = expr(
        f"transform(point, (x, i) -> int(rint(try_divide(x - min[i], max[i] - min[i]) * {n_bins - 1})))"
    )
    return (
        points.join(bounds, group_col)
        .groupBy(group_col, cell.alias("cell"))
        .agg(count("*").alias("n"), _mean_point(n_dims).alias("point"))
        .withColumn("cell", xxhash64("cell"))
    )


def _initialize_centres(
    cells: DataFrame, group_col: str, k: int, seed: int
) -> DataFrame:
    """Return the centres from the best of several weighted k-means++ runs on each group's grid summary."""

    def fit(summary: pd.DataFrame) -> pd.DataFrame:
        summary = summary.sort_values("cell")
        points = np.stack(summary["point"].tolist())
        weights = summary["n"].to_numpy(float)
        rng = np.random.default_rng(seed)

        def squared_distances(centres: np.ndarray) -> np.ndarray:
            return ((points[:, None] - centres) ** 2).sum(axis=2)

        def run_kmeans() -> np.ndarray:
            centres, sampling_weights = points[:0], weights
            while len(centres) < k and sampling_weights.any():
                centres = np.vstack(
                    [
                        centres,
                        points[
                            rng.choice(
                                len(points), p=sampling_weights / sampling_weights.sum()
                            )
                        ],
                    ]
                )
                sampling_weights = weights * squared_distances(centres).min(axis=1)
            for _ in range(INIT_ITERATIONS):
                nearest = squared_distances(centres).argmin(axis=1)
                member_weights = (np.unique(nearest)[:, None] == nearest) * weights
                previous = centres
                centres = (
                    member_weights @ points / member_weights.sum(axis=1, keepdims=True)
                )
                if np.array_equal(previous, centres):
                    break
            return centres

        best = min(
            (run_kmeans() for _ in range(N_INITS)),
            key=lambda centres: weights @ squared_distances(centres).min(axis=1),
        )
        return pd.DataFrame(
            {group_col: [summary[group_col].iloc[0]], "centres": [best.tolist()]}
        )

    return cells.groupBy(group_col).applyInPandas(
        fit, f"{group_col} string, centres array<array<double>>"
    )


def _summarize_clusters(
    labelled: DataFrame, group_col: str, n_dims: int, k: int
) -> DataFrame:
    """Return each group's cluster ``labels`` and ``means`` in final order, and the next iteration's ``centres``.

    If a group has fewer than ``k`` clusters (``short``), its largest cluster with distinct points is split by
    replacing its centre with its minimum and maximum points.
    """
    return (
        labelled.groupBy(group_col, "label")
        .agg(
            count("*").alias("n"),
            _mean_point(n_dims).alias("mean"),
            array(F.min("point"), F.max("point")).alias("extremes"),
        )
        .groupBy(group_col)
        .agg(
            expr(
                "sort_array(collect_list(struct(aggregate(mean, 0D, (s, x) -> s + x), mean, label))) AS ranked"
            ),
            expr(
                "max(struct(n, mean, extremes)) FILTER (WHERE extremes[0] != extremes[1]) AS largest"
            ),
        )
        .withColumn("short", expr(f"size(ranked) < {k} AND largest IS NOT NULL"))
        .selectExpr(
            group_col,
            "short",
            "ranked.label AS labels",
            "ranked.mean AS means",
            "IF(short, concat(array_remove(ranked.mean, largest.mean), largest.extremes), ranked.mean) AS centres",
        )
    )


def _check_convergence(
    assigned: DataFrame, group_col: str
) -> tuple[bool | None, float | None]:
    """Return whether any group has yet to converge, and the total within-cluster sum of squared errors."""
    misassigned_fraction = expr(
        "avg(IF(array_min(gaps) < gaps[cluster - 1] - 1E-18, 1, 0))"
    )
    return (
        assigned.withColumn("gaps", _squared_distances("means"))
        .groupBy(group_col)
        .agg(
            (bool_or("short") | (misassigned_fraction > CONVERGENCE_TOLERANCE)).alias(
                "open"
            ),
            expr("sum(gaps[cluster - 1]) AS scatter"),
        )
        .agg(bool_or("open"), F.sum("scatter"))
        .first()
    )
