"""Mix sources to target weights using Poisson resampling.

A source's repetition rate is its target size divided by its actual size. Each document's copy count is sampled from a
Poisson distribution with that mean, by applying the inverse CDF to a hash of the seed and the document id. A rate below
one downsamples a source and a rate above one upsamples it. Sampling is independent of row order and partitioning, so
task retries are deterministic. Shares hold in expectation, within about ``1 / sqrt(n)`` for a source with n copies.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    create_map,
    explode,
    expr,
    floor,
    isnull,
    least,
    length,
    lit,
    md5,
    sequence,
    struct,
    substring,
    try_element_at,
    when,
)

from seatwise.functions.draws import seeded_draw
from seatwise.llm.corpus import text_or_empty
from seatwise.operators.columns import named
from seatwise.operators.skew import join_summaries
from seatwise.workspace import materialize_table

# 13 hexadecimal digits are 52 bits, which a double represents exactly.
UNIFORM_DIGITS = 13
# The Poisson mass more than TAIL_WIDTH * (stddev + 1) from the mean is negligible at double precision.
TAIL_WIDTH = 10
MAX_COPIES_PER_TASK = 1_000


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per ``source`` with its ``n_docs``, ``size``, target ``share`` and repetition ``rate``.

    A document's size is its character count plus one. The mix is ``epochs`` times as large as the input. Shares are
    ``weights`` normalized over the sources present, and a missing weight counts as zero. Without ``weights``, they are
    proportional to ``size ** (1 / temperature)``, which upweights small sources. Null is treated as its own source.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and epochs and weights finite and not negative"
        )
    sizes = materialize_table(
        docs.groupBy(named(source_col).cast("string").alias("source")).agg(
            count("*").alias("n_docs"),
            F.sum(length(text_or_empty(text_col)) + 1).alias("size"),
        )
    )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    total_weight, total_size = sizes.agg(F.sum(weight), F.sum("size")).first()
    share = weight / (total_weight or 1.0)
    return sizes.withColumns(
        {
            "share": share,
            "rate": share * float(epochs * (total_size or 0)) / col("size"),
        }
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    annotate: bool = True,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Resample documents at the rates from ``compute_repetition_rates`` and return them in a global random order.

    ``annotate`` adds ``copy``, a zero-based copy index per document, and ``shuffle_key``, the output sort key. Null
    text is treated as empty, and long text is never truncated. Rows with a null id are sampled by a hash of their
    text. Rows with duplicate ids get the same random draws; each is replicated separately, and their copies are
    adjacent, ordered by text. Empty input or all-zero weights produce no rows.
    """
    rates = compute_repetition_rates(
        docs,
        weights,
        temperature=temperature,
        epochs=epochs,
        source_col=source_col,
        text_col=text_col,
    )
    sample_key = coalesce(named(id_col).cast("string"), md5(text_or_empty(text_col)))
    extra_cols = ["copy", "shuffle_key"] if annotate else []
    rows = docs.drop(*extra_cols).select(
        named(source_col).cast("string").alias("source"),
        sample_key.alias("identity"),
        struct("*").alias("document"),
    )
    draw = _seeded_uniform(seed, "copies", "identity").alias("draw")
    copy_counts = (
        join_summaries(
            rows.select("*", draw),
            _with_copy_distribution(rates),
            ["source"],
            "n_docs",
            "identity",
        )
        .withColumn(
            "copies",
            expr(
                "fewest + size(filter(cumulative, probability -> probability <= draw))"
            ),
        )
        .select("identity", "document", "copies")
    )
    chunks = copy_counts.withColumn(
        "first", explode(_range_or_null(lit(0), col("copies"), MAX_COPIES_PER_TASK))
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not rates.filter(col("rate") > MAX_COPIES_PER_TASK).isEmpty():
        chunks = chunks.repartition(n_partitions, "identity", "first")
    copy_indices = _range_or_null(
        col("first"), least("copies", col("first") + MAX_COPIES_PER_TASK), 1
    )
    copies = chunks.select(
        "document", "identity", explode(copy_indices).alias("copy")
    ).select(
        "document",
        "copy",
        _seeded_uniform(seed, "order", "identity", "copy").alias("shuffle_key"),
    )
    # Keys are uniform, so equal-width ranges give balanced partitions without an extra sampling pass by Spark.
    shuffled = copies.repartitionById(
        n_partitions, floor(col("shuffle_key") * n_partitions).cast("int")
    )
    return shuffled.sortWithinPartitions(
        "shuffle_key", col("document")[text_col]
    ).select("document.*", *extra_cols)


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = create_map(
        *[lit(item) for pair in by_source.items() for item in pair]
    ).cast("map<string, double>")
    null_source_weight = when(isnull("source"), float(weights.get(None, 0)))
    return coalesce(null_source_weight, try_element_at(weight_map, "source"), lit(0.0))


def _with_copy_distribution(rates: DataFrame) -> DataFrame:
    """Add the truncated Poisson CDF (``cumulative``) and the minimum copy count at which it starts (``fewest``).

    Masses are computed relative to the first and normalized at the end, as ``exp(-rate)`` underflows for high rates.
    """
    half_width = f"{TAIL_WIDTH} * (sqrt(rate) + 1)"
    return rates.withColumn(
        "fewest", expr(f"greatest(0, floor(rate - {half_width}))")
    ).selectExpr(
        "source",
        "n_docs",
        "fewest",
        f"""aggregate(
            sequence(fewest + 1, ceil(rate + {half_width})),
            named_struct('mass', 1D, 'sums', array(1D)),
            (s, k) -> named_struct(
                'mass', s.mass * rate / k,
                'sums', array_append(s.sums, element_at(s.sums, -1) + s.mass * rate / k)
            ),
            s -> transform(s.sums, so_far -> so_far / element_at(s.sums, -1))
        ) AS cumulative""",
    )


def _seeded_uniform(seed: int, purpose: str, *keys: str) -> Column:
    hex_digits = substring(seeded_draw(seed, purpose, *keys), 1, UNIFORM_DIGITS)
    return conv(hex_digits, 16, 10).cast("long") / float(16**UNIFORM_DIGITS)


def _range_or_null(start: Column, stop: Column, step: int) -> Column:
    """Return the range from ``start`` (inclusive) to ``stop`` (exclusive) as an array, or null if it is empty."""
    return when(
        start < stop, sequence(start.cast("long"), stop - 1, lit(step).cast("long"))
    )
