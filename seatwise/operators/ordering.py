"""Row numbers, running totals and lag values over ordered groups of any size.

A window function processes an entire group in one task, so these operators use a plain window only for groups known
to be small. They split each large group into *slices* of consecutive rows, process the slices in parallel, and
propagate just one summary row per slice. Both paths give the same result.

``order`` sorts ascending with nulls last, and ties are broken arbitrarily. The input is scanned more than once,
first to find the large groups, so materialize it if it is expensive to compute. ``size_bound`` is a known upper
bound on group size, which may allow that first scan to be skipped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from seatwise.operators.skew import flag_bloom_matches
from seatwise.workspace import materialize

MAX_GROUP_ROWS_SETTING = "spark.seatwise.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: Column,
    running: str,
    total: str,
    *,
    size_bound: int | None = None,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``weight`` as ``running``, and its group total as ``total``."""

    def with_sums(rows: DataFrame, window: WindowSpec, value: Column) -> DataFrame:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return rows.withColumns(
            {
                running: F.sum(value).over(running_window),
                total: F.sum(value).over(full_window),
            }
        )

    def sum_sliced(rows: DataFrame) -> DataFrame:
        slice_totals = rows.groupBy("_slice").agg(F.sum(weight).alias("_weight"))
        offsets = with_sums(slice_totals, _cross_slice_window(), col("_weight")).select(
            "_slice", (col(running) - col("_weight")).alias("_offset"), total
        )
        return (
            with_sums(rows, _window(["_slice"], order), weight)
            .drop(total)
            .join(offsets.hint("shuffle_hash"), "_slice")
            .withColumn(running, col(running) + col("_offset"))
            .drop("_slice", "_offset")
        )

    return _apply_by_group_size(
        df,
        keys,
        order,
        size_bound,
        lambda rows: with_sums(rows, _window(keys, order), weight),
        sum_sliced,
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    position: str = "position",
    size: str = "group_size",
    *,
    size_bound: int | None = None,
) -> DataFrame:
    """Add the 1-based row number within each group as ``position``, and the group's row count as ``size``."""
    return running_total(df, keys, order, lit(1), position, size, size_bound=size_bound)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    size_bound: int | None = None,
) -> DataFrame:
    """Add ``previous``: a struct of the preceding row's ``order`` columns, null for a group's first row."""
    order_struct = struct(*order)

    def lag_unsliced(rows: DataFrame) -> DataFrame:
        return rows.withColumn("previous", lag(order_struct).over(_window(keys, order)))

    def lag_sliced(rows: DataFrame) -> DataFrame:
        boundary_values = (
            rows.groupBy("_slice")
            .agg(max_by(order_struct, _nulls_last(order)).alias("_last"))
            .select(
                "_slice", lag("_last").over(_cross_slice_window()).alias("_handover")
            )
        )
        return (
            rows.withColumn(
                "previous", lag(order_struct).over(_window(["_slice"], order))
            )
            .join(boundary_values.hint("shuffle_hash"), "_slice")
            .withColumn("previous", coalesce("previous", "_handover"))
            .drop("_slice", "_handover")
        )

    return _apply_by_group_size(df, keys, order, size_bound, lag_unsliced, lag_sliced)


def carry_forward(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Forward-fill nulls in the column ``value`` within each group. Always uses slices, regardless of group size."""
    rows = _sliced(df, keys, order)
    sort_key = when(isnotnull(value), _nulls_last(order))
    preceding_slices = _cross_slice_window().rowsBetween(Window.unboundedPreceding, -1)
    boundary_values = (
        rows.groupBy("_slice")
        .agg(max_by(value, sort_key).alias("_last"))
        .select(
            "_slice",
            last("_last", ignorenulls=True).over(preceding_slices).alias("_handover"),
        )
    )
    running_window = _window(["_slice"], order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        rows.withColumn(value, last(value, ignorenulls=True).over(running_window))
        .join(boundary_values.hint("shuffle_hash"), "_slice")
        .withColumn(value, coalesce(value, "_handover"))
        .drop("_slice", "_handover")
    )


def _nulls_last(order: Sequence[str]) -> Column:
    return struct(*[field for name in order for field in (isnull(name), name)])


def _apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    size_bound: int | None,
    transform_unsliced: Callable[[DataFrame], DataFrame],
    transform_sliced: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    limit = max_group_rows(df.sparkSession)
    skewed_keys = (
        df.groupBy(*keys).agg(count("*").alias("_rows")).filter(col("_rows") > limit)
    )
    if (size_bound is not None and size_bound <= limit) or skewed_keys.isEmpty():
        return transform_unsliced(df)
    flagged = flag_bloom_matches(df, materialize(skewed_keys), keys, "_large")
    small_groups, large_groups = (
        flagged.filter(col("_large") == flag).drop("_large") for flag in (False, True)
    )
    return transform_unsliced(small_groups).unionByName(
        transform_sliced(_sliced(large_groups, keys, order))
    )


def _window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*[asc_nulls_last(name) for name in order])


def _cross_slice_window() -> WindowSpec:
    return _window(["_slice.group"], ["_slice.number"])


def _sliced(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``_slice`` as a single non-null struct, so the window and the subsequent join can share a shuffle."""
    sort_cols = [asc_nulls_last(name) for name in (*keys, *order)]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    # Range boundaries are sampled, so materialize the row ids to keep them stable for both downstream steps.
    df = materialize(sorted_df.withColumn("_slice", monotonically_increasing_id()))
    slice_number = expr(f"_slice DIV {max_group_rows(df.sparkSession)}").alias("number")
    return df.withColumn("_slice", struct(struct(*keys).alias("group"), slice_number))
