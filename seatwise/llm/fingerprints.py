"""Document fingerprints as threshold-scaled sketches (Broder, 1997; Irber et al., 2022).

A sketch keeps every shingle hash in a fixed lowest fraction of the hash range. Sampling is therefore consistent across
texts, and sketch size grows with text length. The union of two sketches is the sketch of both texts, and the fraction
of a paragraph's sketch found in a book's sketch estimates the paragraph's containment in the book, which fixed-size
sketches cannot do.

A fingerprint is a struct of that ``sketch`` and a ``digest`` of all the words. Comparisons fall back to the digest when
texts are so short that no shingle was sampled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    concat,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from seatwise.llm.corpus import WHITESPACE_PATTERN, let, text_or_empty
from seatwise.operators.columns import named
from seatwise.operators.skew import join_summaries

MAX_HASH = (1 << 63) - 1


def with_fingerprint(
    docs: DataFrame,
    shingle_words: int = 5,
    scale: int = 8,
    *,
    text_col: str = "text",
    output_col: str = "fingerprint"
) -> DataFrame:
    """Add a fingerprint that samples one in ``scale`` of the text's shingles, in one pass without a shuffle.

    Text is lowercased and split on ASCII whitespace. A text shorter than ``shingle_words`` forms a single shingle.
    Null, empty and blank texts have empty sketches. Long texts are not truncated, so sketch size is proportional to
    text length. The fingerprint is deterministic and depends on no other column. Empty input returns no rows. Only
    fingerprints built with the same parameters can be compared.
    """
    if shingle_words < 1 or scale < 1:
        raise ValueError("The words in a shingle and the scale must be positive")

    def build_fingerprint(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(
                    *[get(words, start + offset) for offset in range(shingle_words)]
                ),
                1,
            )

        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        sampled = F.filter(
            transform(starts, hash_shingle), lambda value: value <= MAX_HASH // scale
        )
        sketch = when(size(words) > 0, sort_array(array_distinct(sampled))).otherwise(
            array()
        )
        return struct(xxhash64(words).alias("digest"), sketch.alias("sketch"))

    tokens = split(lower(text_or_empty(text_col)), WHITESPACE_PATTERN)
    return docs.withColumn(output_col, let(array_remove(tokens, ""), build_fingerprint))


def downsample_fingerprint(fingerprint: Column, scale: int) -> Column:
    """Downsample a fingerprint to the one the same text would produce at a larger ``scale``."""
    sampled = F.filter(fingerprint["sketch"], lambda value: value <= MAX_HASH // scale)
    return fingerprint.withField("sketch", sampled)


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity. If both sketches are empty, return 1 if the digests match and 0 otherwise."""
    total_size = size(left["sketch"]) + size(right["sketch"])
    estimate = let(
        _intersection_size(left, right),
        lambda overlap: try_divide(overlap, total_size - overlap),
    )
    return coalesce(estimate, _digest_match_score(left, right))


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query``'s shingles that occur in ``reference``.

    If the query sketch is empty, return 1 if the digests match and 0 otherwise.
    """
    return coalesce(
        try_divide(_intersection_size(query, reference), size(query["sketch"])),
        _digest_match_score(query, reference),
    )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format the fingerprint in hexadecimal as ``digest:hash,hash,...``."""
    hashes = array_join(
        transform(fingerprint["sketch"], lambda value: F.hex(value)), ","
    )
    return concat(F.hex(fingerprint["digest"]), lit(":"), hashes)


def merge_sketches(
    docs: DataFrame, keys: Sequence[str] = (), *, fingerprint_col: str = "fingerprint"
) -> DataFrame:
    """Union each group's sketches, returning one row per ``shingle_hash`` so groups can be arbitrarily large."""
    return docs.select(
        *map(named, keys),
        explode(named(fingerprint_col)["sketch"]).alias("shingle_hash")
    ).distinct()


def estimate_containment_in_sketch(
    docs: DataFrame,
    merged_sketch: DataFrame,
    *,
    id_col: str = "doc_id",
    fingerprint_col: str = "fingerprint"
) -> DataFrame:
    """Return the ``n_sampled`` shingle count and estimated ``containment`` in a merged sketch for each ``doc_id``.

    The estimate is null if no shingle was sampled. Rows with the same id, including null, are aggregated together.
    """
    sampled = docs.select(
        named(id_col).alias("doc_id"),
        explode_outer(named(fingerprint_col)["sketch"]).alias("shingle_hash"),
    )
    matched_counts = (
        sampled.groupBy("shingle_hash")
        .count()
        .join(merged_sketch.select("shingle_hash"), "shingle_hash", "left_semi")
    )
    joined = join_summaries(
        sampled, matched_counts, ["shingle_hash"], "count", "doc_id", "left"
    )
    return joined.groupBy("doc_id").agg(
        count("shingle_hash").alias("n_sampled"),
        try_divide(count("count"), count("shingle_hash")).alias("containment"),
    )


def _intersection_size(left: Column, right: Column) -> Column:
    return size(array_intersect(left["sketch"], right["sketch"]))


def _digest_match_score(left: Column, right: Column) -> Column:
    return (left["digest"] == right["digest"]).cast("double")
