"""Skew-resistant joins with a bounded broadcast size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from seatwise.operators.columns import named
from seatwise.operators.joins import join_on
from seatwise.workspace import materialize_compact, materialize_table

MAX_BROADCAST_ROWS_SETTING = "spark.seatwise.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 100_000
BLOOM_WORDS_PER_BROADCAST_ROW = 10
# At this many keys per word, the Bloom filter's false positive rate is about 25%.
BLOOM_KEYS_PER_WORD = 20


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the configured row limit for broadcasting a narrow table."""
    return int(
        spark.conf.get(MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS))
    )


def join_summaries(
    df: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    size_col: str,
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's summary using a null-safe ``inner`` or ``left`` join.

    ``summaries`` has one row per key, with the group's row count in ``size_col``. It is broadcast if it fits the
    broadcast limit; otherwise the join is salted, as in ``join_high_cardinality_summaries``.
    """
    summaries = materialize_compact(summaries)
    if summaries.count() <= max_broadcast_rows(df.sparkSession):
        return join_on(df, broadcast(summaries), keys, how)
    return _salted_join(df, summaries, keys, size_col, salt_col, how)


def join_high_cardinality_summaries(
    df: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    size_col: str,
    salt_col: str,
) -> DataFrame:
    """Inner join like ``join_summaries``, for keys whose cardinality grows with the data. Uses one plan at any scale.

    With a broadcast limit of n, only the summaries of hot keys (those with more than 1/n of all rows) are broadcast,
    so there are fewer than n. Their rows are spread across shuffle partitions by ``salt_col``, which must vary within
    a group.
    """
    return _salted_join(
        df, materialize_compact(summaries), keys, size_col, salt_col, "inner"
    )


def _salted_join(
    df: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    size_col: str,
    salt_col: str,
    how: str,
) -> DataFrame:
    n_rows = summaries.agg(F.sum(size_col)).first()[0] or 0
    value_cols = [name for name in summaries.columns if name not in keys]
    is_hot = col(size_col) > n_rows // max_broadcast_rows(df.sparkSession)
    hot = summaries.filter(is_hot).select(*keys, struct(*value_cols).alias("_hot"))
    # The salt is always 0 here. A literal would be constant-folded out of the join keys, which would disable salting.
    cold = summaries.filter(~is_hot).select(
        *keys, is_hot.cast("long").alias("_salt"), struct(*value_cols).alias("_own")
    )
    candidates = df if how == "left" else apply_bloom_filter(df, summaries, keys)
    salted = join_on(candidates, broadcast(hot), keys, "left").withColumn(
        "_salt", when(isnull("_hot"), 0).otherwise(xxhash64(salt_col))
    )
    joined = join_on(salted, cold.hint("shuffle_hash"), [*keys, "_salt"], "left")
    summary = coalesce("_hot", "_own")
    result = joined if how == "left" else joined.filter(summary.isNotNull())
    return result.select(
        *map(named, df.columns), *[summary[name].alias(name) for name in value_cols]
    )


def exclude_keys(df: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti join ``df`` on all columns of ``excluded_keys``. Intended for wide rows with distinct keys.

    A small key set is broadcast, avoiding a shuffle. A larger one is loaded into a Bloom filter, so only possible
    matches are shuffled. If the keys would saturate the filter, all rows are shuffled. The result is the same in
    each case.
    """
    excluded_keys = materialize_table(excluded_keys)
    keys = excluded_keys.columns
    n_keys = excluded_keys.count()
    broadcast_limit = max_broadcast_rows(df.sparkSession)
    if n_keys <= broadcast_limit:
        return join_on(df, broadcast(excluded_keys), keys, "left_anti")
    if n_keys > broadcast_limit * BLOOM_WORDS_PER_BROADCAST_ROW * BLOOM_KEYS_PER_WORD:
        return join_on(df, excluded_keys.hint("shuffle_hash"), keys, "left_anti")
    flagged = flag_bloom_matches(df, excluded_keys, keys, "_possible")
    false_positives = join_on(
        flagged.filter("_possible"),
        excluded_keys.hint("shuffle_hash"),
        keys,
        "left_anti",
    )
    return flagged.filter("NOT _possible").union(false_positives).drop("_possible")


def flag_bloom_matches(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for rows whose keys occur in ``lookup`` and for false positives. ``df`` is not shuffled.

    The Bloom filter has a fixed number of 64-bit words, so its broadcast size is bounded regardless of the key count.
    More keys only raise the false positive rate. Rows with equal keys get the same flag.
    """
    n_words = BLOOM_WORDS_PER_BROADCAST_ROW * max_broadcast_rows(df.sparkSession)
    key_hash = xxhash64(*keys)
    word_index = shiftrightunsigned(key_hash, 18) % n_words
    bit_positions = [
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12)
    ]
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return joined.withColumn(
        flag_col, col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    ).drop("_word", "_bits")


def apply_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys occur in ``lookup``, plus any false positives; see ``flag_bloom_matches``."""
    return (
        flag_bloom_matches(df, lookup, keys, "_possible")
        .filter("_possible")
        .drop("_possible")
    )
