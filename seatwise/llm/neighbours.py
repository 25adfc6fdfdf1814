"""Compare each document's fingerprint with those of the next document and of an edited version.

A useful fingerprint must score an edited text as much more similar than an unrelated one. The document with the next
id serves as the unrelated baseline.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode_outer,
    get,
    lead,
    length,
    lit,
    pmod,
    sha2,
    spark_partition_id,
    split,
    struct,
    when,
)

from seatwise.llm.corpus import text_or_empty
from seatwise.llm.fingerprints import (
    fingerprint_to_hex,
    estimate_containment,
    estimate_jaccard,
    with_fingerprint,
)

LAST_POSITION = (1 << 63) - 1


def with_next_document(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text``, the fingerprint (``own``) and a ``next`` struct of these fields for the next id.

    The last row wraps around to the first. Null text is treated as empty, null ids sort last, and rows with duplicate
    ids are ordered by text. Long text is never truncated, and empty input produces no rows.

    Ids are split into one range per shuffle partition, using existing ids as boundaries. Each boundary row is also
    replicated to the end of the previous range, flagged as ``guest``, so one shuffle co-locates each row with the next.
    """
    docs = with_fingerprint(
        docs.select("doc_id", text_or_empty("text").alias("text")), output_col="own"
    )
    n_ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.withColumn(
        "place", coalesce(col("doc_id").cast("long"), lit(LAST_POSITION))
    )
    partitioned = rows.select("place").repartitionByRange(n_ranges, "place")
    bounds = sorted(
        row[1]
        for row in partitioned.groupBy(spark_partition_id())
        .agg(F.min("place"))
        .collect()
    ) or [0]
    starts = split(lit(",".join(map(str, bounds))), ",").cast("array<long>")
    strides = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])
    range_idx = aggregate(
        strides,
        lit(0),
        lambda lo, step: when(
            get(starts, lo + step) <= col("place"), lo + step
        ).otherwise(lo),
    )
    replica_flags = when(
        col("place") == starts[col("range")], lit([False, True])
    ).otherwise(lit([False]))
    range_window = Window.partitionBy("range").orderBy("guest", "place", "text")
    return (
        rows.withColumn("range", range_idx)
        .withColumn("guest", explode_outer(replica_flags))
        .withColumn(
            "range", pmod(col("range") - col("guest").cast("int"), lit(len(bounds)))
        )
        .repartitionById(len(bounds), "range")
        .withColumn(
            "next",
            struct(
                *[lead(name).over(range_window).alias(name) for name in docs.columns]
            ),
        )
        .filter("NOT guest")
        .select(*docs.columns, "next")
    )


def build_similarity_report(versions: DataFrame) -> DataFrame:
    """Return fingerprints and similarity scores for ``with_next_document`` rows that have an ``edited`` text column."""
    original_fp = col("own")
    edited_fp = col("of_edited")
    return with_fingerprint(versions, text_col="edited", output_col="of_edited").select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        fingerprint_to_hex(original_fp).alias("fingerprint"),
        fingerprint_to_hex(edited_fp).alias("edited_fingerprint"),
        estimate_jaccard(original_fp, edited_fp).alias("near_edited"),
        estimate_jaccard(original_fp, col("next.own")).alias("near_next"),
        estimate_containment(original_fp, edited_fp).alias("contained_in_edited"),
    )
