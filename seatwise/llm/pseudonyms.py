"""Format-preserving pseudonymization of PII using a keyed Feistel network.

Card, bank account, social security and phone numbers, IP and MAC addresses, dates and email local parts are each
replaced with another valid value of the same format. The mapping is a permutation determined only by the key, so it is
consistent across documents and runs, has no collisions, and needs no lookup table to be stored or shuffled. Anyone with
the key can reverse it. The key appears in the query plan, so protect Spark's logs as carefully as the key itself.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from seatwise.llm.corpus import let
from seatwise.llm.pii_formats import FORMATS, PiiFormat
from seatwise.llm.pii_scanner import end_offset, find_pii_values, scan_left
from seatwise.operators.columns import named

PII_KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))
FEISTEL_ROUNDS = 10


def pseudonymize(
    docs: DataFrame,
    key: str,
    kinds: Collection[str] = PII_KINDS,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Pseudonymize PII and add a ``replacements`` column: each new ``value``, its ``kind`` and UTF-8 byte ``start``.

    Values keep their length unless they contain a month name. All other text is unchanged, including matches that fail
    check digit or range validation. Null text stays null, and null or empty text has no replacements. Each row is
    processed independently and in full, regardless of length and without a shuffle, so duplicate rows give identical
    output. Other columns pass through, and empty input gives empty output. See ``pii_scanner`` for overlap resolution.
    """
    return _apply_replacements(
        docs,
        find_pii_values(named(text_col), _select_formats(kinds)),
        key,
        text_col,
        direction=1,
    )


def restore(
    docs: DataFrame,
    key: str,
    kinds: Collection[str] = PII_KINDS,
    *,
    listed: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Reverse ``pseudonymize``, given the same key and kinds.

    By default the text is rescanned, so pseudonyms copied into other documents are restored too. A pseudonym next to
    other digits can happen to form a different valid value and be misread. Set ``listed`` to restore exactly the values
    in the ``replacements`` column instead.
    """
    matches = (
        col("replacements")
        if listed
        else find_pii_values(named(text_col), _select_formats(kinds))
    )
    return _apply_replacements(
        docs,
        F.filter(matches, lambda match: match["kind"].isin(*kinds)),
        key,
        text_col,
        direction=-1,
    )


def feistel_permute(
    digits: Column,
    radices: Column,
    *,
    key: str,
    tweak: Column | str,
    direction: int = 1,
) -> Column:
    """Apply a keyed permutation to a ``digits`` array with the given ``radices``; ``direction=-1`` inverts it.

    The two Feistel halves are the even and odd indices. Rounds alternate between them, shifting each digit of one half,
    modulo its radix, by a SHA-256 hash of the key and the other half.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        def shift_digit(other_half: Column, digit: Column, index: Column) -> Column:
            digest = sha2(
                concat_ws("|", lit(key), lit(tweak), round_index, index, other_half),
                256,
            )
            shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
            shifted = pmod(digit + direction * shift, radices[index]).cast("int")
            return when(index % 2 == round_index % 2, shifted).otherwise(digit)

        fixed_half = F.filter(state, lambda _, index: index % 2 != round_index % 2)
        return let(
            concat(radices, fixed_half).cast("string"),
            lambda other_half: transform(
                state, lambda digit, index: shift_digit(other_half, digit, index)
            ),
        )

    return aggregate(
        lit(list(range(FEISTEL_ROUNDS))[::direction]),
        digits.cast("array<int>"),
        apply_round,
    )


def _select_formats(kinds: Collection[str]) -> list[PiiFormat]:
    if not kinds or not set(kinds) <= set(PII_KINDS):
        raise ValueError(f"Give kinds out of {', '.join(PII_KINDS)}")
    return [fmt for fmt in FORMATS if fmt.kind in kinds]


def _apply_replacements(
    docs: DataFrame, matches: Column, key: str, text_col: str, direction: int
) -> DataFrame:
    if not key:
        raise ValueError("Give a key")

    def permute(kind: str, digits: Column, radices: Column, *context: Column) -> Column:
        tweak = concat_ws("|", lit(kind), *context)
        return let(
            radices,
            lambda bound: feistel_permute(
                digits, bound, key=key, tweak=tweak, direction=direction
            ),
        )

    def with_new_value(match: Column) -> Column:
        branches = [
            when(
                (match["kind"] == fmt.kind)
                & match["value"].rlike(f"^(?:{fmt.pattern})$"),
                fmt.rewrite(match["value"], partial(permute, fmt.kind)),
            )
            for fmt in FORMATS
        ]
        return match.withField("new", coalesce(*branches))

    def rewrite_text(text_bytes: Column) -> Column:
        """Splice in replacements by byte offset; character offsets would need a scan from the start for each value."""

        def build_segment(index: Column) -> Column:
            start = coalesce(end_offset(get(replacements, index - 1)), lit(0))
            replacement = get(replacements, index)
            length = coalesce(replacement["start"], F.length(text_bytes)) - start
            unchanged = substring(
                text_bytes, (start + 1).cast("int"), length.cast("int")
            )
            return concat_ws("", unchanged.cast("string"), replacement["new"])

        return array_join(
            transform(sequence(lit(0), size(replacements)), build_segment), ""
        )

    def length_delta(replacement: Column) -> Column:
        return octet_length(replacement["new"]) - octet_length(replacement["value"])

    def build_entry(replacement: Column, cumulative_delta: Column) -> Column:
        start = replacement["start"] + cumulative_delta - length_delta(replacement)
        return struct(
            replacement["kind"].alias("kind"),
            replacement["new"].alias("value"),
            start.alias("start"),
        )

    text = named(text_col).cast("string")
    replacements = col("replacements")
    return docs.withColumn(
        "replacements", transform(matches, with_new_value)
    ).withColumns(
        {
            text_col: when(
                size(replacements) > 0, let(text.cast("binary"), rewrite_text)
            ).otherwise(text),
            "replacements": zip_with(
                replacements,
                scan_left(replacements, lambda acc, x: acc + length_delta(x)),
                build_entry,
            ),
        }
    )
