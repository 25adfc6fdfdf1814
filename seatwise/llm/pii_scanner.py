"""PII detection in text using built-in Spark functions.

Candidates can overlap: in ``2024 4111 1111 1111 1111``, a card number could start at either of the first two groups.
A lookahead therefore finds every position where a format matches, and each candidate is validated independently before
overlaps are resolved. A valid candidate is dropped if one with higher certainty starts inside it. The rest are selected
greedily from left to right, skipping overlaps. As a result, every valid value is at least partly covered by a match.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_size,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from seatwise.llm.corpus import let
from seatwise.llm.pii_formats import PiiFormat

# A match cannot be part of a longer word or the tail of a dotted number or decimal. A time of day may follow it.
_LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?!(?<=\d\.)(?:\d+\.\d|\d{5}))"
_RIGHT_BOUNDARY = r"(?:(?=T\d\d:)|(?![0-9A-Za-z]))"
# Upper bounds on the length difference between matches at one position, and on the valid matches starting in a value.
_SPARE_CHARS = 48
_MAX_COMPETING_MATCHES = 8
_SCAN_BLOCK_SIZE = 128


def find_pii_values(text: Column, formats: Sequence[PiiFormat]) -> Column:
    """Return the ``kind``, ``value`` and ``start`` (UTF-8 byte offset) of each selected match, in text order."""
    any_format = f"(?:{'|'.join(fmt.pattern for fmt in formats)}){_RIGHT_BOUNDARY}"

    def match_snippet(snippet: Column, start: Column) -> Column:
        def try_format(fmt: PiiFormat) -> Column:
            def build_candidate(value: Column) -> Column:
                fields = {
                    "kind": fmt.kind,
                    "value": value,
                    "start": start,
                    "certainty": fmt.certainty,
                }
                candidate = struct(
                    *[lit(field).alias(name) for name, field in fields.items()]
                )
                return when(value != "", when(fmt.is_valid(value), candidate))

            return let(
                regexp_extract(snippet, f"^(?:{fmt.pattern}){_RIGHT_BOUNDARY}", 0),
                build_candidate,
            )

        return coalesce(*map(try_format, formats))

    def find_candidates(snippets: Column) -> Column:
        # Prepend a space, since a zero-width match never splits before the first character.
        segments = F.slice(
            split(concat(lit(" "), text), f"{_LEFT_BOUNDARY}(?={any_format})"),
            1,
            size(snippets),
        )
        ends = scan_left(segments, lambda acc, segment: acc + octet_length(segment))
        return when(
            size(snippets) > 0,
            zip_with(
                snippets, ends, lambda snippet, end: match_snippet(snippet, end - 1)
            ),
        )

    snippets = regexp_extract_all(
        text, lit(f"{_LEFT_BOUNDARY}(?=({any_format}.{{0,{_SPARE_CHARS}}}))"), 1
    )
    # Every format contains a digit or an @, and prefiltering on those is much faster than running the full pattern.
    matches = when(
        text.rlike("[0-9@]"),
        let(
            F.filter(let(snippets, find_candidates), lambda match: match.isNotNull()),
            _resolve_overlaps,
        ),
    )
    return coalesce(matches, F.array())


def end_offset(match: Column) -> Column:
    """Return the exclusive end offset of a match, in bytes."""
    return match["start"] + octet_length(match["value"])


def scan_left(items: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Fold ``items`` with ``merge``, starting from 0, and return the integer accumulator after each item.

    Appending copies the array, so results are collected in blocks to avoid about 10^12 copies for a million items.
    """

    def last(array: Column) -> Column:
        return try_element_at(array, lit(-1))

    def scan_blocks(bound_items: Column) -> Column:
        def append_block(blocks: Column, start: Column) -> Column:
            def append_state(states: Column, item: Column) -> Column:
                return array_append(
                    states,
                    merge(coalesce(last(states), last(last(blocks)), lit(0)), item),
                )

            block = F.slice(bound_items, start + 1, _SCAN_BLOCK_SIZE)
            return array_append(
                blocks, aggregate(block, F.array().cast("array<long>"), append_state)
            )

        block_starts = sequence(lit(0), array_size(bound_items), lit(_SCAN_BLOCK_SIZE))
        return flatten(
            aggregate(block_starts, F.array().cast("array<array<long>>"), append_block)
        )

    return let(items, scan_blocks)


def _resolve_overlaps(valid: Column) -> Column:
    def is_eligible(match: Column, index: Column) -> Column:
        following = F.slice(valid, index + 2, _MAX_COMPETING_MATCHES)
        return ~exists(
            following,
            lambda other: (other["start"] < end_offset(match))
            & (other["certainty"] > match["certainty"]),
        )

    def select_leftmost(eligible: Column) -> Column:
        running_ends = scan_left(
            eligible,
            lambda end, match: when(match["start"] >= end, end_offset(match)).otherwise(
                end
            ),
        )
        return let(
            running_ends,
            lambda ends: F.filter(
                eligible, lambda _, i: ~ends[i].eqNullSafe(get(ends, i - 1))
            ),
        )

    return transform(
        let(F.filter(valid, is_eligible), select_leftmost),
        lambda match: match.dropFields("certainty"),
    )
