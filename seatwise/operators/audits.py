"""Data quality audits for rows that preparation would drop or duplicate: unmatched codes, conflicts, missing hours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    trim,
    when,
)

from seatwise.design import FLAT, LINKED, WAVES
from seatwise.functions.aggregates import has_multiple_values
from seatwise.functions.clock import LAST_TYPED_HOUR, is_hour_of_day, window_hours
from seatwise.functions.text import normalize_code
from seatwise.operators.joins import join_on
from seatwise.operators.rosters import is_eligible, is_included, read_window
from seatwise.workspace import materialize

ROSTER_ONLY = "roster_only"
SURVEY_ONLY = "survey_only"

_ROUTE_KEYS = ["phase", "route_code"]


def find_unmatched_codes(
    route_roster: DataFrame, route_list: DataFrame, hourly_stats: DataFrame
) -> DataFrame:
    """Return eligible roster codes that have no statistics, and survey codes that are in neither roster."""
    flat_codes = route_roster.select(lit(FLAT), "route_code", is_eligible())
    linked_codes = route_list.select(
        lit(LINKED), normalize_code("route_code"), is_included()
    )
    survey_codes = hourly_stats.select(
        *_ROUTE_KEYS, lit(None).cast("boolean").alias("eligible")
    )
    side = when(expr("count(eligible) = 0"), SURVEY_ONLY).when(
        expr("count(eligible) = count(*) AND any(eligible)"), ROSTER_ONLY
    )
    return (
        survey_codes.union(flat_codes)
        .union(linked_codes)
        .filter(isnotnull("route_code"))
        .groupBy(*_ROUTE_KEYS)
        .agg(side.alias("side"), count("*").alias("n_rows"))
        .filter(isnotnull("side"))
    )


def suggest_codes(unmatched: DataFrame) -> DataFrame:
    """Return all pairs of roster-only and survey-only codes within edit distance 1 after normalization.

    Each code gets blocking keys for deleting a character, or inserting a gap, at each position. Two codes share a
    key only if they are at most one edit apart, so joining on these keys avoids a cross join.
    """
    codes = materialize(
        unmatched.withColumn("plain", normalize_code(trim("route_code")))
    )

    def build_blocking_keys(side: str, prefix: str) -> DataFrame:
        return (
            codes.filter(col("side") == side)
            .selectExpr("*", "explode(sequence(0, length(plain))) AS kept")
            .selectExpr(
                "*",
                "explode(IF(kept < length(plain), array(0, 1), array(0))) AS skipped",
            )
            .selectExpr(
                "phase",
                f"route_code AS {prefix}_code",
                "xxhash64(kept, left(plain, kept), substr(plain, kept + skipped + 1)) AS entry",
            )
        )

    distance = levenshtein(
        normalize_code(trim("roster_code")), normalize_code(trim("survey_code")), 1
    )
    pairs = materialize(
        build_blocking_keys(ROSTER_ONLY, "roster")
        .join(build_blocking_keys(SURVEY_ONLY, "survey"), ["phase", "entry"])
        .select("phase", "roster_code", "survey_code")
        .distinct()
        .withColumn("distance", distance)
        .filter("distance >= 0")
    )
    candidate_counts = pairs.groupBy("phase", "roster_code").agg(
        count("*").alias("n_candidates")
    )
    return join_on(pairs, candidate_counts, ["phase", "roster_code"])


def find_key_conflicts(
    df: DataFrame, subject: str, code_col: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return the codes duplicated within a phase, and which of ``compare_cols`` differ between their rows."""
    return (
        df.filter(isnotnull(code_col))
        .groupBy("phase", col(code_col).alias("code"), *compare_cols)
        .count()
        .groupBy("phase", lit(subject).alias("subject"), "code")
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_versions"),
            concat_ws(
                ",", *[when(has_multiple_values(name), name) for name in compare_cols]
            ).alias("differing"),
        )
        .filter("n_rows > 1")
    )


def _collect_surveyed_hours(stats: DataFrame) -> DataFrame:
    """Collect each route's hours with a row and hours with a headway, within the range a window can specify."""
    hour = when(col("start_hour").between(0, LAST_TYPED_HOUR), col("start_hour"))
    return (
        stats.filter(col("phase").isin(*WAVES))
        .groupBy(*_ROUTE_KEYS)
        .agg(
            collect_set(hour).alias("surveyed_hours"),
            collect_set(when(isnotnull("oaf"), hour)).alias("measured_hours"),
        )
    )


def eligibility_outcomes(
    route_roster: DataFrame, route_list: DataFrame, stages: DataFrame, stats: DataFrame
) -> DataFrame:
    """Count the raw roster rows that reach pricing and those dropped at each earlier step.

    Stages and statistics are pre-aggregated to one set of hours per key to avoid join fan-out.
    """
    flat_routes = route_roster.select(
        lit(FLAT).alias("phase"),
        "route_code",
        when(~is_eligible(), "ineligible").alias("outcome"),
        window_hours(*read_window("final_treatment_window", FLAT).values()).alias(
            "hours"
        ),
    )
    stage_hours = (
        stages.select(
            "branch_code", explode_outer(window_hours("tstart", "tend")).alias("hour")
        )
        .groupBy("branch_code")
        .agg(collect_set("hour").alias("hours"))
    )
    linked_routes = join_on(route_list, stage_hours, ["branch_code"], "left").select(
        lit(LINKED),
        normalize_code("route_code"),
        when(isnull("route_code"), "no_code")
        .when(~is_included(), "ineligible")
        .when(isnull("hours"), "no_stage"),
        "hours",
    )
    outcome = expr("""CASE WHEN outcome IS NOT NULL THEN outcome
                WHEN hours IS NULL OR size(hours) = 0 THEN 'no_window'
                WHEN surveyed_hours IS NULL THEN 'no_statistics'
                WHEN NOT arrays_overlap(hours, surveyed_hours) THEN 'no_hours'
                ELSE 'priced' END""")
    return (
        join_on(
            flat_routes.union(linked_routes),
            _collect_surveyed_hours(stats),
            _ROUTE_KEYS,
            "left",
        )
        .groupBy("phase", outcome.alias("outcome"))
        .agg(count("*").alias("n_rows"))
        # Each window partition holds only one row per outcome.
        .withColumn(
            "share", col("n_rows") / F.sum("n_rows").over(Window.partitionBy("phase"))
        )
    )


def coverage_gaps(routes: DataFrame, stats: DataFrame) -> DataFrame:
    """Return the hours in each eligible route's windows that have no headway in the statistics, with the reason."""
    required_hours = (
        routes.select(
            *_ROUTE_KEYS, explode(window_hours("tstart", "tend")).alias("start_hour")
        )
        .filter(isnotnull("route_code") & is_hour_of_day("start_hour"))
        .distinct()
    )
    reason = expr(
        """CASE WHEN surveyed_hours IS NULL THEN 'no_route'
                WHEN NOT array_contains(surveyed_hours, start_hour) THEN 'no_hour'
                WHEN NOT array_contains(measured_hours, start_hour) THEN 'no_value' END"""
    )
    return (
        required_hours.join(_collect_surveyed_hours(stats), _ROUTE_KEYS, "left")
        .select(*_ROUTE_KEYS, "start_hour", reason.alias("reason"))
        .filter(isnotnull("reason"))
    )
