"""Deduplication, validation and fieldwork quality metrics for observed departures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    try_divide,
    when,
)

from seatwise.functions.aggregates import has_multiple_values
from seatwise.functions.clock import is_hour_of_day, seconds_between
from seatwise.functions.numbers import TOLERANCE, finite_or_null
from seatwise.operators.blocks import is_small
from seatwise.operators.ordering import max_group_size, max_group_rows, with_previous
from seatwise.operators.versions import latest_by_id, latest_row, latest_with_history
from seatwise.workspace import materialize_table

LATE_AFTER_SECONDS = 24 * 60 * 60
CLOCK_SLACK_SECONDS = 60
# Observers who estimate a headway instead of timing it record multiples of this many minutes.
HEADWAY_ROUNDING_STEP = 5
VERSION_COLUMNS = (
    "obs_id",
    "submitted_at",
    "phase",
    "route_code",
    "departed_at",
    "hr",
    "headway",
)


def rejection_reason() -> Column:
    """Return the reason a version fails validation, or null if it is valid."""
    return (
        when(isnull("route_code"), "no_route_code")
        .when(isnull("departed_at"), "no_departure_time")
        .when(isnull("hr") | ~is_hour_of_day("hr"), "bad_hour")
        .when(isnull(finite_or_null("headway")), "no_headway")
        .when(col("headway") < 0, "negative_headway")
    )


def is_late(submitted_at_col: str = "submitted_at") -> Column:
    """Return whether a version was submitted more than a day after departure; null without a departure time."""
    return seconds_between("departed_at", submitted_at_col) > LATE_AFTER_SECONDS


def validate_versions(versions: DataFrame) -> DataFrame:
    """Add each version's ``survey_day`` and its rejection ``reason``, if any."""
    return versions.withColumns(
        {"survey_day": col("departed_at").cast("date"), "reason": rejection_reason()}
    )


def latest_versions(departures: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest submitted version of each departure with its validation result.

    Only ``extra_cols`` and the columns needed for validation are read and shuffled.
    """
    return validate_versions(
        latest_by_id(
            _select_version_columns(departures, *extra_cols), "obs_id", ["submitted_at"]
        )
    )


def accepted_departures(departures: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the valid rows of ``latest_versions``. An invalid latest version never falls back to an earlier one.

    Large tables are validated before deduplication, so columns used only for validation are pruned before the
    shuffle and sort.
    """
    if is_small(departures):
        return (
            latest_versions(departures, *extra_cols)
            .filter(isnull("reason"))
            .drop("reason")
        )
    validated = (
        validate_versions(_select_version_columns(departures, *extra_cols))
        .withColumn("_valid", isnull("reason"))
        .drop("reason")
    )
    return (
        latest_by_id(validated, "obs_id", ["submitted_at"])
        .filter("_valid")
        .drop("_valid")
    )


def _select_version_columns(departures: DataFrame, *extra_cols: str) -> DataFrame:
    return departures.select(*dict.fromkeys((*VERSION_COLUMNS, *extra_cols)))


def clock_issues(departures: DataFrame) -> DataFrame:
    """Find departures whose recorded headway is missing or disagrees with the time since the form's previous one."""
    versions = departures.select(
        "obs_id", "submitted_at", "form_id", "departed_at", "headway"
    )
    latest = (
        latest_row(versions, ["obs_id"], ["submitted_at"])
        .filter(isnotnull("departed_at"))
        .drop("submitted_at")
    )
    # A form's raw row count is an upper bound on its departures and avoids running the deduplication shuffle twice.
    size_bound = max_group_size(departures, ["form_id"])
    if size_bound > max_group_rows(departures.sparkSession):
        latest = materialize_table(latest)
    gap_seconds = seconds_between("previous.departed_at", "departed_at").cast("double")
    headway = finite_or_null("headway")
    issue = when(isnull(headway), "missing").when(
        F.abs(headway * 60 - gap_seconds) > CLOCK_SLACK_SECONDS + TOLERANCE, "mismatch"
    )
    return (
        with_previous(
            latest, ["form_id"], ["departed_at", "obs_id"], size_bound=size_bound
        )
        .filter(isnotnull("previous") & isnotnull(issue))
        .select(
            "obs_id",
            "form_id",
            col("previous.obs_id").alias("previous_obs_id"),
            headway.alias("headway"),
            (gap_seconds / 60).alias("clock_gap"),
            issue.alias("issue"),
        )
    )


def observer_scores(departures: DataFrame) -> DataFrame:
    """Summarize each observer's forms and departures, including those accepted, rounded, corrected or late."""
    versions = departures.select(
        "obs_id",
        "submitted_at",
        "observer_id",
        "form_id",
        "departed_at",
        "headway",
        isnull(rejection_reason()).alias("accepted"),
    )
    history_aggs = [
        has_multiple_values("headway").alias("corrected"),
        F.min("submitted_at").alias("first_submitted_at"),
    ]
    is_rounded = col("accepted") & (col("headway") % HEADWAY_ROUNDING_STEP == 0)
    return (
        latest_with_history(versions, ["obs_id"], "submitted_at", *history_aggs)
        .groupBy("observer_id")
        .agg(
            count_distinct("form_id").alias("n_forms"),
            count("*").alias("n_departures"),
            count_if("accepted").alias("n_accepted"),
            try_divide(count_if(is_rounded), count_if("accepted")).alias(
                "share_rounded"
            ),
            count_if("corrected").alias("n_corrected"),
            count_if(is_late("first_submitted_at")).alias("n_late"),
        )
    )


def list_forms(departures: DataFrame) -> DataFrame:
    """Return one row per form, using the minimum ``observer_id`` across its rows as its observer."""
    return departures.groupBy("form_id").agg(F.min("observer_id").alias("observer_id"))
