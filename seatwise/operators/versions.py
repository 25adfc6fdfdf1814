"""Deduplicate resubmitted records by selecting their latest version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, max_by, struct

from seatwise.operators.blocks import apply_by_id
from seatwise.operators.joins import join_on


def latest_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``.

    Spark optimizes a filter on a window's first row into a group limit: each task keeps one row per key before the
    shuffle, regardless of the number of versions or duplicates. This is faster than ``max_by`` on wide rows.
    """
    return _first_row(df, keys, [desc(name) for name in order_by])


def latest_by_id(df: DataFrame, id_col: str, order_by: Sequence[str]) -> DataFrame:
    """Apply ``latest_row`` to a stored table with an integer key, avoiding the pre-shuffle sort on large tables."""
    return apply_by_id(df, id_col, lambda rows, keys: latest_row(rows, keys, order_by))


def earliest_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key according to ``order_by``."""
    return _first_row(df, keys, [asc(name) for name in order_by])


def _first_row(
    df: DataFrame, keys: Sequence[str], sort_exprs: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_exprs))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_with_history(
    df: DataFrame, keys: Sequence[str], order_by: str, *history_aggs: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with ``history_aggs`` computed over all of the key's rows."""
    latest = max_by(
        struct(*[name for name in df.columns if name not in keys]), order_by
    )
    return (
        df.groupBy(*keys)
        .agg(latest.alias("_latest"), *history_aggs)
        .select("*", "_latest.*")
        .drop("_latest")
    )


def latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest rows per key according to ``order_by``, including ties. Nulls sort as earliest."""
    max_per_key = (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_by)).alias("_last"))
        .select(*keys, "_last.*")
    )
    return join_on(df, max_per_key, [*keys, *order_by], "left_semi")
