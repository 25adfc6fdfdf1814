"""Null-safe joins: a null key matches a null key, as it does throughout the trial's sheets.

Every table here grows with the trial, so none is broadcast without a size check. Spark broadcasts a side that it
finds to be small, and otherwise shuffles and splits skewed partitions. It can only split them when both join inputs
come directly from a shuffle. A null-safe join always reshuffles both sides, so ``join_on`` is also the way to
join an aggregate back to rows whose key may be skewed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, isnotnull, lit

from seatwise.operators.columns import quoted

JoinKeys = Sequence[str] | Mapping[str, str]

MAX_BROADCAST_KEYS = 500_000


def _normalize_join_keys(keys: JoinKeys) -> dict[str, str]:
    key_map = dict(keys) if isinstance(keys, Mapping) else {key: key for key in keys}
    if not key_map:
        raise ValueError("A join needs at least one key")
    return key_map


def join_on(
    left: DataFrame, right: DataFrame, keys: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Null-safe join on shared column names or a left-to-right mapping. Each key appears once, under its left name."""
    key_map = _normalize_join_keys(keys)
    right_aliases = {key: f"_right_key_{i}" for i, key in enumerate(key_map)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in right_aliases.items()
    )
    renamed = right.withColumnsRenamed(
        {key_map[key]: alias for key, alias in right_aliases.items()}
    )
    joined = left.join(renamed, expr(condition), how)
    if how.startswith(("full", "outer", "right")):
        joined = joined.withColumns(
            {key: coalesce(quoted(key), alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def lookup_join(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Left join ``columns`` from a deduplicated dimension. Conflicting rows for a key still cause fan-out."""
    return join_on(df, dimension.select(*keys, *columns).distinct(), keys, "left")


def natural_full_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join on all shared columns."""
    return join_on(
        left, right, [name for name in left.columns if name in right.columns], "full"
    )


def membership_flag(
    df: DataFrame, members: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether a row's keys occur in ``members``, without duplicating rows."""
    flagged = lookup_join(df, members.withColumn(flag_col, lit(True)), keys, [flag_col])
    return flagged.withColumn(flag_col, isnotnull(flag_col))


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Return the rows whose keys occur in ``keys_df``. The caller supplies its row count as ``key_count``.

    Small key sets are broadcast to avoid shuffling ``df`` only to discard most of its rows.
    """
    hinted_keys = (
        broadcast(keys_df)
        if key_count <= MAX_BROADCAST_KEYS
        else keys_df.distinct().hint("merge")
    )
    return join_on(df, hinted_keys, keys_df.columns, "left_semi")


def join_audit(
    left: DataFrame, right: DataFrame, keys: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Return one row of matched, unmatched and fan-out counts for a join, without running the join."""
    unmatched_sql = {
        "inner": "0",
        "left": "left_only",
        "right": "right_only",
        "full": "left_only + right_only",
    }[how]
    key_map = _normalize_join_keys(keys)
    key_cols = [f"key_{i}" for i in range(len(key_map))]
    tagged_keys = left.selectExpr(*map(quoted, key_map), "1", "0").union(
        right.selectExpr(*map(quoted, key_map.values()), "0", "1")
    )
    key_counts = (
        tagged_keys.toDF(*key_cols, "on_left", "on_right")
        .groupBy(*key_cols)
        .agg(F.sum("on_left").alias("on_left"), F.sum("on_right").alias("on_right"))
    )
    totals = key_counts.selectExpr(
        "coalesce(sum(on_left), 0) AS left_rows",
        "coalesce(sum(on_right), 0) AS right_rows",
        "coalesce(sum(on_left) FILTER (WHERE on_right = 0), 0) AS left_only",
        "coalesce(sum(on_right) FILTER (WHERE on_left = 0), 0) AS right_only",
        "coalesce(sum(on_left * on_right), 0) AS matched_pairs",
        "coalesce(max(on_right) FILTER (WHERE on_left > 0), 0) AS max_fanout",
    )
    return totals.selectExpr(
        "* EXCEPT (max_fanout)",
        f"matched_pairs + {unmatched_sql} AS output_rows",
        "max_fanout",
    )
