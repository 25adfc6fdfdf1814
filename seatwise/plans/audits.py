"""Data quality jobs that check the rosters and statistics before pricing."""

from pyspark.sql import DataFrame, SparkSession

from seatwise.design import WAVES
from seatwise.operators import audits, links
from seatwise.operators.statistics import count_rule_violations
from seatwise.plans.trial import ROSTER_INPUTS, Trial, union_by_name, with_phase
from seatwise.sources.tables import read_table

# Columns that should be consistent across rows with the same route key or stage key.
ROUTE_ATTRIBUTES = (
    "branch_code",
    "route_fare",
    "route_name",
    "stage",
    "strata",
    "treatment_window",
)
STAGE_ATTRIBUTES = ("stage", "strata", "taxi_park")


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched, unmatched and fanned-out rows of each join in the preparation pipeline.

    Routes are always the left side. ``max_fanout`` is the maximum number of rows matched by a single route.
    """
    trial = Trial(spark, data_dir).require(
        "hourly_stats", "stage_exceptions", *ROSTER_INPUTS
    )
    return union_by_name(trial.join_counts(phase) for phase in WAVES)


def unmatched_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List eligible routes without statistics, and observed routes that are not in any roster.

    ``side`` identifies the table that contains the code, and ``n_rows`` is its row count there.
    """
    tables = [
        read_table(spark, data_dir, name)
        for name in ("route_roster", "route_list", "hourly_stats")
    ]
    return audits.find_unmatched_codes(*tables)


def route_code_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fuzzy matches among observed routes for mistyped roster codes, so they are not left unpriced.

    Matching codes differ by at most one character, ignoring case, hyphens and leading or trailing spaces. A suggestion
    is most reliable when ``n_candidates`` is 1.
    """
    return audits.suggest_codes(unmatched_routes(spark, data_dir))


def roster_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate route and stage keys after cleaning, and report their conflicting columns.

    ``differing`` lists the conflicting columns and is empty for exact duplicates.
    """
    trial = Trial(spark, data_dir)
    casts = [f"string({name}) AS {name}" for name in ROUTE_ATTRIBUTES]
    routes = union_by_name(
        with_phase(trial.roster(phase).selectExpr("route_code", *casts), phase)
        for phase in WAVES
    )
    return audits.find_key_conflicts(
        routes, "route", "route_code", ROUTE_ATTRIBUTES
    ).unionByName(
        audits.find_key_conflicts(
            trial.stages(), "stage", "branch_code", STAGE_ATTRIBUTES
        )
    )


def eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the roster rows that reach pricing and those dropped at each step.

    A row's ``outcome`` is the first of no_code, ineligible, no_stage, no_window, no_statistics, no_hours and priced
    that applies.
    """
    trial = Trial(spark, data_dir)
    return audits.eligibility_outcomes(
        trial.table("route_roster"),
        trial.table("route_list"),
        trial.active_stages(),
        trial.stats(),
    )


def window_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the subsidy hours for which an eligible route has no headway, for observers to follow up.

    ``reason`` indicates what is missing from the statistics: the whole route, that hour, or only the headway value.
    """
    trial = Trial(spark, data_dir)
    return audits.coverage_gaps(trial.routes(), trial.stats())


def stats_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the input hourly statistics for invalid values, missing values and duplicate keys.

    Returns one row per route, hour and violated ``rule``, with the number of violating rows.
    """
    return count_rule_violations(read_table(spark, data_dir, "hourly_stats"))


def merge_groups_from_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive from the decision notes which routes must be priced together, and check the roster against them.

    Links between routes are symmetric and transitive, so the groups are connected components. The roster is consistent
    with the notes where ``n_priced_codes`` is 1.
    """
    return links.merge_groups(read_table(spark, data_dir, "route_roster"))


def conditional_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that become ineligible because they must be pooled with an ineligible route.

    Ineligibility propagates transitively: ``fell_in_round`` is 1 for a route whose dependency was never eligible, 2 for
    one that depends on that route, and so on.
    """
    return links.propagate_ineligibility(read_table(spark, data_dir, "route_roster"))
