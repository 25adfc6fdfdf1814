"""Distributed bootstrap intervals and permutation tests that never need a whole route or stratum in one task.

The members of a group are numbered and split into blocks. A replicate makes a fixed number of draws from the
whole group; each block computes how many of them fall in its range, samples those, and returns only their sums.
"""

import hashlib
import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from seatwise.design import SEED
from seatwise.functions.numbers import TOLERANCE
from seatwise.operators.balance import MEASURES, balance_table
from seatwise.operators.ordering import running_total
from seatwise.workspace import materialize_table, repartition_across_cores

# Pickle this module by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SIZE = 2048
# Above this mean count per value, sampling multinomial counts is cheaper than making individual draws.
VALUE_COUNTS_THRESHOLD = 12


def _create_rng(*key: object) -> np.random.Generator:
    """Create a random generator seeded deterministically from ``key``."""
    return np.random.default_rng(
        int.from_bytes(hashlib.sha256(repr(key).encode()).digest(), "big")
    )


def count_draws_in_range(
    start: int, end: int, size: int, n_draws: np.ndarray, key: tuple, replace: bool
) -> np.ndarray:
    """Count, per replicate, how many of a group's ``n_draws`` fall in the index range ``[start, end)``.

    Draws are allocated by repeatedly bisecting the group. Each split has its own deterministically seeded
    generator, so all blocks compute the same allocation without coordination.
    """

    def count_draws_before(position: int) -> np.ndarray:
        low = 0
        high = size
        n_before = np.zeros_like(n_draws)
        n_inside = n_draws
        while low < position < high:
            middle = (low + high) // 2
            rng = _create_rng(*key, low, high)
            if replace:
                n_left = rng.binomial(n_inside, (middle - low) / (high - low))
            else:
                n_left = rng.hypergeometric(middle - low, high - middle, n_inside)
            if position <= middle:
                high, n_inside = middle, n_left
            else:
                low = middle
                n_before = n_before + n_left
                n_inside = n_inside - n_left
        return n_before + n_inside if position == high else n_before

    return count_draws_before(end) - count_draws_before(start)


def _bootstrap_sums(
    rng: np.random.Generator,
    values: np.ndarray,
    counts: np.ndarray,
    n_draws: np.ndarray,
) -> np.ndarray:
    """Sum ``n_draws`` samples per replicate, drawn with replacement from ``values`` weighted by ``counts``."""
    size = counts.sum()
    if size > VALUE_COUNTS_THRESHOLD * len(values):
        return (rng.multinomial(n_draws, counts / size) * values).sum(axis=1)
    samples = np.repeat(values, counts)[
        rng.integers(size, size=(len(n_draws), n_draws.max()))
    ]
    return samples.sum(axis=1, where=np.arange(n_draws.max()) < n_draws[:, None])


def bootstrap_intervals(
    departures: DataFrame,
    seed: int = SEED,
    *,
    replicates: int = 400,
    tail: float = 0.05,
    min_departures: int = 20,
) -> DataFrame:
    """Compute each route's departure count, mean headway and bootstrap confidence interval.

    ``tail`` is the probability excluded at each end. Routes with fewer than ``min_departures`` get no interval.
    """
    route_keys = ["route_code", "phase"]
    counts = materialize_table(departures.groupBy(*route_keys, "headway").count())
    blocks = (
        running_total(counts, route_keys, ["headway"], col("count"), "upto", "n")
        .groupBy(*route_keys, "n", expr(f"(upto - 1) DIV {BLOCK_SIZE}").alias("block"))
        .agg(
            F.max("upto").alias("end"),
            sort_array(collect_list(struct("headway", "count"))).alias("tally"),
        )
        .selectExpr(
            *route_keys,
            "n",
            "end",
            "tally.headway AS headways",
            "tally.count AS counts",
        )
    )
    bound_indices = [
        math.ceil(tail * replicates) - 1,
        math.ceil((1 - tail) * replicates) - 1,
    ]

    def resample(block: tuple) -> np.ndarray:
        """Return the block's contribution to each replicate mean, or just the interval bounds for a one-block route."""
        size = int(block.counts.sum())
        end = int(block.end)
        n = int(block.n)
        if n < min_departures:
            return np.array([np.nan])
        key = (seed, block.phase, block.route_code)
        n_draws = count_draws_in_range(
            end - size, end, n, np.full(replicates, n), key, replace=True
        )
        contributions = (
            _bootstrap_sums(
                _create_rng(*key, end), block.headways, block.counts, n_draws
            )
            / n
        )
        return np.sort(contributions)[bound_indices] if size == n else contributions

    def resample_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = list(batch.itertuples())
            totals = [(block.counts * block.headways).sum() for block in rows]
            yield batch[[*route_keys, "n"]].assign(
                total=totals, shares=[resample(block) for block in rows]
            )

    return (
        repartition_across_cores(blocks, *route_keys, "end")
        .mapInPandas(
            resample_blocks,
            "route_code string, phase string, n long, total double, shares array<double>",
        )
        .select(
            *route_keys, "n", "total", posexplode("shares").alias("replicate", "share")
        )
        .groupBy(*route_keys, "n", "replicate")
        .agg(F.sum("total").alias("total"), F.sum("share").alias("mean"))
        .groupBy(*route_keys, "n")
        .agg(
            F.max("total").alias("total"),
            sort_array(collect_list("mean")).alias("means"),
        )
        .selectExpr(
            "phase",
            "route_code",
            "n",
            "total / n AS mean_headway",
            f"get(means, int(ceil({tail}D * size(means))) - 1) AS low",
            f"get(means, int(ceil({1 - tail}D * size(means))) - 1) AS high",
        )
    )


def permutation_test(
    assigned: DataFrame, phases: Sequence[str], seed: int = SEED, replicates: int = 1500
) -> DataFrame:
    """Compute the difference in group means and its two-sided permutation p-value, per phase and measure.

    Permutations follow the trial's design: half of each stratum is treated, with a coin flip for an odd unit.
    ``assigned`` is the result of ``assign_stages`` on stage baselines.
    """
    measures = list(MEASURES)
    blocks = (
        assigned.groupBy(
            "phase",
            "strata",
            "stratum_size",
            expr(f"(draw_rank - 1) DIV {BLOCK_SIZE}").alias("number"),
        )
        .agg(sort_array(collect_list(struct("draw_rank", *measures))).alias("units"))
        .select(
            "phase",
            "strata",
            "stratum_size",
            "number",
            *[f"units.{measure}" for measure in measures],
        )
    )

    def sum_treated_units(block: tuple) -> np.ndarray:
        """Return, per replicate, each measure's sum over the block's treated units, followed by the non-null counts."""
        values = np.column_stack(
            [getattr(block, measure) for measure in measures]
        ).astype(float)
        key = (seed, block.phase, block.strata)
        size = int(block.stratum_size)
        start = int(block.number) * BLOCK_SIZE
        stratum_quotas = (
            size + _create_rng(*key, "coin").integers(2, size=replicates)
        ) // 2
        block_quotas = count_draws_in_range(
            start, start + len(values), size, stratum_quotas, key, replace=False
        )
        treated_mask = _create_rng(*key, start).permuted(
            np.arange(len(values)) < block_quotas[:, None], axis=1
        )
        return treated_mask @ np.hstack([np.nan_to_num(values), ~np.isnan(values)])

    def permute_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for block in batch.itertuples():
                totals[block.phase] = totals.get(block.phase, 0) + sum_treated_units(
                    block
                )
        for phase, phase_totals in totals.items():
            for measure, total, n in zip(
                measures, phase_totals.T, phase_totals.T[len(measures) :]
            ):
                yield pd.DataFrame(
                    {
                        "phase": phase,
                        "measure": measure,
                        "replicate": np.arange(replicates),
                        "total": total,
                        "n": n,
                    }
                )

    permuted_totals = (
        repartition_across_cores(blocks, "phase", "strata", "number")
        .mapInPandas(
            permute_blocks,
            "phase string, measure string, replicate long, total double, n double",
        )
        .groupBy("phase", "measure", "replicate")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    )
    observed = balance_table(assigned, phases).selectExpr(
        "phase",
        "measure",
        "mean_treatment - mean_control AS difference",
        "n_treatment + n_control AS n_all",
        "n_treatment * mean_treatment + n_control * mean_control AS total_all",
    )
    permuted_abs_diff = expr(
        "abs(try_divide(total, n) - try_divide(total_all - total, n_all - n))"
    )
    is_as_extreme = coalesce(
        permuted_abs_diff >= F.abs("difference") - TOLERANCE, lit(True)
    )
    return (
        observed.join(permuted_totals, ["phase", "measure"], "left")
        .groupBy("phase", "measure", "difference")
        .agg(
            when(isnotnull("difference"), avg(is_as_extreme.cast("double"))).alias(
                "p_value"
            )
        )
    )
