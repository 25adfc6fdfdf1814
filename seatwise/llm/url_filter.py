"""URL filtering against a time-versioned blocklist.

The blocklist is a change log with columns ``pattern``, ``action``, ``listed_at`` and ``reason``. A pattern is a host,
which also matches its subdomains, with an optional path, which also matches its subpaths. A ``block`` or ``allow``
action is valid until the pattern's next entry; ``remove`` only closes the previous one. Each capture is evaluated
against the entries active at fetch time, so a domain that changed owners loses only pages from its blocked periods.

The as-of join sorts captures and intervals into one timeline per pattern, split into slices. Its cost scales with their
sum rather than their product, even for a skewed host that has most captures and was listed and delisted many times.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    greatest,
    isnotnull,
    lit,
    lower,
    max_by,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    translate,
    trim,
    unix_micros,
    url_decode,
    when,
    xxhash64,
)

from seatwise.llm.corpus import let
from seatwise.operators import ValidationResult
from seatwise.operators.columns import named
from seatwise.operators.ordering import carry_forward, with_previous
from seatwise.operators.skew import join_summaries, apply_bloom_filter
from seatwise.workspace import materialize_table, releasing_scratch

# In ascending priority, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
VERDICT_COLUMNS = ("blocked", "pattern", "reason", "valid_from", "valid_to")
END_OF_TIME = (1 << 63) - 1

# Optional scheme and user, then the host, an optional port, and the path up to any query or fragment.
_URL_PATTERN = r"^\s*(?:https?:/*+|[a-z][a-z0-9+.-]*+://|//)?+(?:[^/?#]*@)?(\[[0-9a-f:.]+\]|[^/?#:\s]*)(?::\d*)?(/[^?#\s]*)?"
# Hex codes of unreserved characters (letters, digits and "-._~"), which are safe to decode (RFC 3986, section 2.3).
_UNRESERVED_HEX_PATTERN = r"2[de]|3\d|[46][1-9a-f]|[57][0-9a]|5f|7e"


def validate_entries(entries: DataFrame) -> ValidationResult:
    """Split entries into normalized valid rows and unnormalized rejected rows with a rejection ``reason``.

    Entries with an unparseable date are rejected: treating the date as null would block the host's entire history.
    """
    pattern = let(
        _parse_url(col("pattern")),
        lambda parsed: _format_address(parsed["labels"], parsed["segments"]),
    )
    action = lower(trim("action"))
    listed_at = col("listed_at").try_cast("timestamp")
    rejection_reason = (
        when(~pattern.rlike("^[^/]"), "no_host")
        .when(~action.isin(*ACTIONS).eqNullSafe(True), "unknown_action")
        .when(isnotnull("listed_at") & listed_at.isNull(), "unreadable_date")
    )
    normalized = {
        "pattern": pattern,
        "action": action,
        "listed_at": listed_at,
        "reason": col("reason").cast("string"),
    }
    entries = entries.select(*normalized)
    return ValidationResult(
        accepted=entries.filter(rejection_reason.isNull()).withColumns(normalized),
        rejected=entries.withColumn("reason", rejection_reason).filter(
            isnotnull("reason")
        ),
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each ``pattern``, ``action`` and ``reason`` with its half-open interval [``valid_from``, ``valid_to``).

    A null bound is unbounded, so an undated entry applies from the beginning. Entries rejected by ``validate_entries``
    are ignored, and duplicates count once. Timestamp ties resolve as ``block`` over ``allow`` over ``remove``.
    """
    priority = array_position(lit(list(ACTIONS)), col("action")).cast("int")
    changes = materialize_table(
        validate_entries(entries)
        .accepted.withColumns({"valid_from": col("listed_at"), "strength": priority})
        .groupBy("pattern", "valid_from")
        .agg(F.max(struct("strength", "reason")).alias("entry"))
        .withColumn("newest_first", -unix_micros("valid_from"))
    )
    intervals = with_previous(
        changes, ["pattern"], ["newest_first", "valid_from"]
    ).select(
        "pattern",
        element_at(lit(list(ACTIONS)), col("entry.strength")).alias("action"),
        "entry.reason",
        "valid_from",
        col("previous.valid_from").alias("valid_to"),
    )
    return intervals.filter("action != 'remove'")


@releasing_scratch
def judge_captures(
    captures: DataFrame,
    entries: DataFrame,
    *,
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Add ``blocked``, and the ``pattern``, ``reason``, ``valid_from`` and ``valid_to`` of the best matching entry.

    Among active entries, the longest host takes precedence, then the longest path. Matching ignores case, scheme, user,
    port, query and fragment, decodes unreserved characters and resolves ``..`` segments. A capture is not blocked if no
    entry matches or its URL is null or has no host. Long URLs are parsed in full. A capture with a null or unparseable
    timestamp is evaluated against the blocklist's final state. Every input row, including duplicates, is returned once
    with its other columns. An empty blocklist blocks nothing.
    """
    intervals = materialize_table(build_validity_intervals(entries))
    parsed_patterns = intervals.select(_parse_url(col("pattern")).alias("at"))
    max_labels, max_segments = parsed_patterns.agg(
        F.max(size("at.labels")), F.max(size("at.segments"))
    ).first()

    def truncate_address(parsed: Column) -> Column:
        """Truncate the host and path to the maximum pattern depth, since deeper parts cannot affect matching."""
        labels = reverse(F.slice(reverse(parsed["labels"]), 1, max_labels or 0))
        return _format_address(
            labels, F.slice(parsed["segments"], 1, max_segments or 0)
        )

    keyed_captures = captures.drop(*VERDICT_COLUMNS).select(
        let(_parse_url(named(url_col)), truncate_address).alias("address"),
        coalesce(
            unix_micros(named(time_col).try_cast("timestamp")), lit(END_OF_TIME)
        ).alias("instant"),
        xxhash64(named(url_col)).alias("url_hash"),
        struct("*").alias("capture"),
    )
    join_keys = ["address", "instant"]
    verdicts = (
        _match_active_entries(keyed_captures.groupBy(*join_keys).count(), intervals)
        .groupBy(*join_keys, "count")
        .agg(max_by("entry", "specificity").alias("entry"))
    )
    return join_summaries(
        keyed_captures, verdicts, join_keys, "count", "url_hash", "left"
    ).select(
        "capture.*",
        col("entry.action").eqNullSafe("block").alias("blocked"),
        *[f"entry.{name}" for name in VERDICT_COLUMNS[1:]],
    )


def _match_active_entries(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each visit to every active ``entry`` matching its address, adding the match's ``specificity``."""
    labels = col("at.labels")
    segments = col("at.segments")
    domain = F.slice(labels, -col("n_labels"), col("n_labels"))
    path = F.slice(segments, 1, col("n_segments"))
    probes = (
        visits.withColumn("at", _parse_url(col("address")))
        .filter(size(labels) > 0)
        .withColumn("n_labels", explode(sequence(lit(1), size(labels))))
        .withColumn("n_segments", explode(sequence(lit(0), size(segments))))
        .select(
            *visits.columns,
            _format_address(domain, path).alias("pattern"),
            struct("n_labels", "n_segments").alias("specificity"),
            lit(True).alias("is_probe"),
        )
    )
    interval_starts = intervals.select(
        "pattern",
        coalesce(unix_micros("valid_from"), lit(-END_OF_TIME)).alias("instant"),
        struct("*").alias("entry"),
        lit(False).alias("is_probe"),
    )
    timeline = interval_starts.unionByName(
        apply_bloom_filter(probes, intervals, ["pattern"]), allowMissingColumns=True
    )
    latest = carry_forward(
        timeline, ["pattern"], ["instant", "is_probe", "address"], "entry"
    )
    return latest.filter(
        "is_probe AND entry IS NOT NULL AND coalesce(instant < unix_micros(entry.valid_to), true)"
    )


def _parse_url(url: Column) -> Column:
    """Parse a URL into host ``labels`` and path ``segments``. Backslashes are treated as slashes, as in browsers."""

    def extract_parts(normalized_url: Column) -> Column:
        host, path = (
            regexp_extract(normalized_url, _URL_PATTERN, group) for group in (1, 2)
        )
        labels = array_remove(split(host, r"\."), "")
        segments = array_remove(split(path, "/"), "")
        return struct(
            labels.alias("labels"),
            let(array_remove(segments, "."), _resolve_dot_segments).alias("segments"),
        )

    return let(
        _decode_unreserved(
            translate(lower(coalesce(url.cast("string"), lit(""))), "\\", "/")
        ),
        extract_parts,
    )


def _decode_unreserved(url: Column) -> Column:
    """Percent-decode unreserved characters. Plus signs and other percent signs are escaped first to preserve them."""
    escaped = replace(
        regexp_replace(url, f"%(?!{_UNRESERVED_HEX_PATTERN})", "%25"),
        lit("+"),
        lit("%2b"),
    )
    return when(url.contains("%"), lower(url_decode(escaped))).otherwise(url)


def _resolve_dot_segments(steps: Column) -> Column:
    """Remove each ``..`` path segment together with its parent segment."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    resolved = aggregate(steps, array().cast("array<string>"), apply_segment)
    return when(array_contains(steps, ".."), resolved).otherwise(steps)


def _format_address(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)
