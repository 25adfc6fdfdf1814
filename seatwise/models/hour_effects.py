"""Imputation of unobserved hours from the least-squares fit ``log(headway) = route effect + hour effect``.

Each route effect is the route's mean residual, so it can be eliminated by substitution. This leaves one equation per
hour of the day, whose terms are sums over routes, so the fit is exact and needs no iteration.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    create_map,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    struct,
)

from seatwise.design import HOURS_PER_DAY
from seatwise.functions.clock import is_hour_of_day
from seatwise.workspace import materialize

_ROUTE_KEYS = ["phase", "route_code"]


def estimate_hours(
    targets: DataFrame, stats: DataFrame, phases: Sequence[str]
) -> DataFrame:
    """Estimate the headway for each route and hour in ``targets``; null if observations do not connect the two."""
    routes = materialize(
        _aggregate_route_totals(stats.filter(col("phase").isin(*phases)))
    )
    equations = _build_hour_equations(routes).collect()
    effects, components = [], []
    for phase in phases:
        phase_effects, phase_components = _solve_hour_effects(
            [row for row in equations if row.phase == phase]
        )
        effects += [lit(phase), lit(phase_effects)]
        components += [lit(phase), lit(phase_components)]
    fitted = routes.withColumns(
        {
            "effects": create_map(*effects)[col("phase")],
            "islands": create_map(*components)[col("phase")],
        }
    ).withColumn(
        "level",
        expr(
            "aggregate(cells, total, (rest, cell) -> rest - cell.n * effects[cell.hour]) / n"
        ),
    )
    return targets.join(fitted, _ROUTE_KEYS, "left").selectExpr(
        *_ROUTE_KEYS,
        "start_hour",
        "coalesce(n, 0) AS n_observed",
        "IF(islands[start_hour] = islands[cells[0].hour], exp(level + effects[start_hour]), NULL) AS estimated_headway",
    )


def _aggregate_route_totals(stats: DataFrame) -> DataFrame:
    """Aggregate the count and sum of log headways per route, both overall and per observed hour (``cells``)."""
    return (
        stats.filter(
            isnotnull("route_code") & is_hour_of_day("start_hour") & (col("oaf") > 0)
        )
        .groupBy(*_ROUTE_KEYS, col("start_hour").alias("hour"))
        .agg(count("*").alias("n"), F.sum(log("oaf")).alias("total"))
        .groupBy(*_ROUTE_KEYS)
        .agg(
            collect_list(struct("hour", "n", "total")).alias("cells"),
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
        )
    )


def _build_hour_equations(routes: DataFrame) -> DataFrame:
    """Return each hour's count, deviation from route means and overlap with every hour; at most 24 rows per phase."""
    overlaps = [
        f"coalesce(sum(cell.n * shares[{hour}]), 0)" for hour in range(HOURS_PER_DAY)
    ]
    return (
        routes.withColumn(
            "shares",
            expr("map_from_arrays(cells.hour, transform(cells.n, own -> own / n))"),
        )
        .withColumn("cell", explode("cells"))
        .groupBy("phase", "cell.hour")
        .agg(
            F.sum("cell.n").alias("n"),
            expr("sum(cell.total - cell.n * total / n)").alias("deviation"),
            expr(f"array({', '.join(overlaps)})").alias("overlaps"),
        )
    )


def _solve_hour_effects(equations: Sequence[Row]) -> tuple[np.ndarray, np.ndarray]:
    """Return each hour's effect and connected component. A component's ID is its first hour, whose effect is 0."""
    overlaps = np.zeros((HOURS_PER_DAY, HOURS_PER_DAY))
    counts, deviations, effects = np.zeros((3, HOURS_PER_DAY))
    for row in equations:
        overlaps[row.hour], counts[row.hour], deviations[row.hour] = (
            row.overlaps,
            row.n,
            row.deviation,
        )
    connected = np.linalg.matrix_power(
        (overlaps > 0) | np.eye(HOURS_PER_DAY, dtype=bool), HOURS_PER_DAY
    )
    components = connected.argmax(axis=1)
    free = np.flatnonzero(components != np.arange(HOURS_PER_DAY))
    effects[free] = np.linalg.solve(
        (np.diag(counts) - overlaps)[np.ix_(free, free)], deviations[free]
    )
    return effects, components
