"""Jobs that ingest and summarize the observed departures and monitor fieldwork quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from seatwise.design import SEED
from seatwise.operators import ValidationResult, departures, summaries
from seatwise.operators.assignment import sample_stratified
from seatwise.operators.resampling import bootstrap_intervals
from seatwise.plans.trial import Trial
from seatwise.sources.outputs import OutputFolder
from seatwise.sources.tables import read_table
from seatwise.workspace import materialize

CLEAN_COLUMNS = (
    "obs_id",
    "form_id",
    "observer_id",
    "phase",
    "park_name",
    "stage",
    "route_code",
    "route_name",
    "departed_at",
    "survey_day",
    "hr",
    "headway",
)
BACKCHECK_ONE_IN = 10
# Departures are by far the largest stored table, and Spark's default codec compresses IDs and timestamps poorly.
DEPARTURES_CODEC = "zstd"


def departure_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each departure's latest version into the clean table, or into quarantine with a rejection reason.

    Both are partitions of one table and are committed in a single write, so each departure is in exactly one of them.
    """
    stored = store_departures(
        read_table(spark, data_dir, "departures"), OutputFolder(spark, out_dir)
    )
    return stored.accepted.select(*CLEAN_COLUMNS)


def store_departures(raw: DataFrame, out: OutputFolder) -> ValidationResult:
    """Write each departure's latest version, partitioned by status and phase, and read back both status partitions."""
    latest = departures.latest_versions(
        raw, "form_id", "observer_id", *summaries.ROUTE_LABELS
    )
    with_status = latest.withColumn(
        "status", when(isnull("reason"), "clean").otherwise("quarantine")
    )
    # An empty-string partition value is read back as null.
    stored = out.store(
        with_status, "departures", ["status", "phase"], compression=DEPARTURES_CODEC
    ).fillna({"phase": ""})
    return ValidationResult(
        *[
            stored.filter(col("status") == status).drop("status")
            for status in ("clean", "quarantine")
        ]
    )


def hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the accepted headways per route and hour of the day to produce the input table for pricing.

    Quartiles are exact and outliers are not removed. A route recorded under several park, stage or route names gets
    the lexicographically smallest of each.
    """
    raw = read_table(spark, data_dir, "departures")
    accepted = departures.accepted_departures(raw, *summaries.ROUTE_LABELS)
    return summaries.summarize_hours(
        accepted, summaries.estimate_distinct_headways(raw), sized_as=raw
    )


def hourly_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the headway quartiles per route and hour using bounded memory per group."""
    return summaries.approximate_hours(_read_accepted_departures(spark, data_dir))


def park_quartiles_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a compact headway sketch per park and day, and roll the sketches up by week, park and wave.

    Counts are exact; the median and upper quartile are estimates. Weeks start on Monday.
    """
    daily_sketches = summaries.daily_park_sketches(
        _read_accepted_departures(spark, data_dir, "park_name")
    )
    return summaries.roll_up_sketches(
        OutputFolder(spark, out_dir).store(daily_sketches, "daily_park_sketches")
    )


def survey_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative number of distinct stages, routes and route-hours observed as of each day."""
    return summaries.cumulative_coverage(
        _read_accepted_departures(spark, data_dir, "stage")
    )


def baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's newly observed headways with the baseline used to price its subsidy.

    Only hours present in both sources are compared. A ``ratio`` below 1 means that headways have shortened.
    """
    return summaries.drift_from_baseline(
        _read_accepted_departures(spark, data_dir), Trial(spark, data_dir).stats()
    )


def headway_bootstrap_interval(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Bootstrap a 90% confidence interval for each route's mean headway, to show which targets are uncertain."""
    return bootstrap_intervals(_read_accepted_departures(spark, data_dir), seed)


def headway_clock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headways that conflict with the departure timestamps, or are missing but can be derived from them.

    Each departure is compared with the previous one on the same form. The ``issue`` is ``missing`` if it has no
    headway, and ``mismatch`` if the headway differs from the elapsed time by more than a minute.
    """
    return departures.clock_issues(read_table(spark, data_dir, "departures"))


def observer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each observer on invalid, rounded, corrected and late entries.

    Many multiples of five minutes suggest guessing rather than timing. An entry is late if its first version arrived
    more than a day after the departure.
    """
    return departures.observer_scores(read_table(spark, data_dir, "departures"))


def backcheck_sample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sample exactly 10% of each observer's forms, rounded up, for a supervisor to check."""
    forms = materialize(
        departures.list_forms(read_table(spark, data_dir, "departures"))
    )
    return sample_stratified(
        forms, "form_id", "observer_id", BACKCHECK_ONE_IN, seed
    ).selectExpr(
        "form_id", "observer_id", "stratum_size AS n_forms", "quota", "sampled"
    )


def _read_accepted_departures(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return departures.accepted_departures(
        read_table(spark, data_dir, "departures"), *columns
    )
