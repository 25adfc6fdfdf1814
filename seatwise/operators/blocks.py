"""Grouped transformations on large tables using a single shuffle that preserves row locality.

Spark hash-partitions rows by the full grouping key. When most groups have only a row or two, the map-side sort or hash
aggregation gains nothing, and separating adjacent rows makes both the shuffle and the output files compress poorly.
Partitioning by a coarser *block* key avoids both problems, and finer groupings then need no further shuffle.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, shiftright, when, xxhash64

from seatwise.operators.ordering import max_group_rows
from seatwise.workspace import estimate_input_bytes

ID_BLOCK = "_id_block"
ID_BLOCK_BITS = 12
# Both multiply ``max_group_rows``. By default, inputs up to 10 MB are small and a task gets at most 2 million rows.
SMALL_INPUT_BYTES = 100
MAX_TASK_LOAD = 20
# Up to this many partitions, Spark writes shuffle files directly. Above it, rows are buffered in memory first.
UNBUFFERED_PARTITIONS = 200
# Expected sample size for a block near the row limit, which estimates its size to within about 3 percent.
PROBE_ROWS = 1_000

Transform = Callable[[DataFrame], DataFrame]


def is_small(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is too small to benefit from block partitioning."""
    return (
        estimate_input_bytes(df) <= max_group_rows(df.sparkSession) * SMALL_INPUT_BYTES
    )


def apply_by_block(
    df: DataFrame,
    block_cols: Sequence[str],
    block_transform: Transform,
    fallback_transform: Transform,
    *,
    sized_as: DataFrame | None = None,
    load: int = 1,
) -> DataFrame:
    """Apply a transformation that never combines rows across blocks, scaling the task count with the row count.

    ``block_transform`` receives the rows partitioned by ``block_cols``. ``fallback_transform`` must give the same
    result for blocks of any size. It receives small tables, and blocks of more than ``load`` times ``max_group_rows``
    rows, without repartitioning.

    Block sizes are estimated first and affect only the choice of plan. If ``df`` is expensive to read twice, pass a
    cheaper DataFrame with at least as many rows per block as ``sized_as``.
    """
    spark = df.sparkSession
    sized_as = df if sized_as is None else sized_as
    row_limit = max_group_rows(spark)
    block_hash = xxhash64(*block_cols)
    if is_small(sized_as):
        return fallback_transform(df)
    fraction = min(1.0, PROBE_ROWS / row_limit)
    sample_counts = (
        sized_as.select(block_hash.alias("name"))
        .sample(fraction, seed=0)
        .groupBy("name")
        .count()
    )
    is_skewed = col("count") > fraction * row_limit * load
    n_sampled, skewed = sample_counts.agg(
        F.sum("count"), collect_list(when(is_skewed, col("name")))
    ).first()
    n_chunks = math.ceil((n_sampled or 0) / fraction / row_limit)
    parallelism = spark.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism,
        min(n_chunks, UNBUFFERED_PARTITIONS),
        math.ceil(n_chunks / MAX_TASK_LOAD),
    )
    if not skewed:
        return block_transform(df.repartition(n_partitions, *block_cols))
    partitioned = df.filter(~block_hash.isin(skewed)).repartition(
        n_partitions, *block_cols
    )
    return block_transform(partitioned).unionByName(
        fallback_transform(df.filter(block_hash.isin(skewed)))
    )


def apply_by_id(
    df: DataFrame, key: str, step: Callable[[DataFrame, list[str]], DataFrame]
) -> DataFrame:
    """Apply ``step`` per integer id using ``apply_by_block``. ``step`` must group by the columns passed to it.

    Sequential ids stay co-located. Other ids are distributed as evenly as when partitioning by the id itself.
    """

    def block_transform(partitioned: DataFrame) -> DataFrame:
        return step(partitioned, [key, ID_BLOCK]).drop(ID_BLOCK)

    with_block_id = df.withColumn(ID_BLOCK, shiftright(key, ID_BLOCK_BITS))
    return apply_by_block(
        with_block_id,
        [ID_BLOCK],
        block_transform,
        lambda rows: step(rows.drop(ID_BLOCK), [key]),
    )
