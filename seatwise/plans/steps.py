"""Intermediate pricing and randomization tables, exposed for tracing data lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr

from seatwise.design import (
    FLAT,
    LINKED,
    PILOT,
    SEED,
    TREATMENT,
    TRIAL_RULE,
    WAVES,
    PricingRule,
)
from seatwise.functions.aggregates import strict_max, strict_mean
from seatwise.functions.clock import in_window
from seatwise.functions.text import (
    extract_branch_code,
    normalize_code,
    strip_code_prefix,
    title_case,
)
from seatwise.operators import pricing
from seatwise.operators.assignment import assign_pilot, validate_pilot
from seatwise.operators.columns import move_to_front
from seatwise.operators.joins import (
    join_on,
    lookup_join,
    membership_flag,
    natural_full_join,
)
from seatwise.operators.rosters import DECISION_COLUMN, with_pricing_columns
from seatwise.plans.preparation import route_hourly_csv_reload
from seatwise.plans.trial import Trial, union_by_name, with_phase
from seatwise.sources import workbooks
from seatwise.sources.tables import read_table
from seatwise.workspace import materialize


def stage_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch code and display name parsed from each stage label in the statistics."""
    labels_df = (
        read_table(spark, data_dir, "hourly_stats")
        .groupBy("phase", "stage")
        .agg(count("*").alias("n_rows"))
    )
    return labels_df.withColumns(
        {
            "branch_code": extract_branch_code("stage"),
            "stage_name": strip_code_prefix("stage"),
        }
    )


def route_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw code and name in the route sheet with its normalized join key and title-cased name."""
    raw_df = (
        read_table(spark, data_dir, "route_list")
        .select("route_code", "routes")
        .toDF("typed_code", "typed_name")
    )
    return raw_df.distinct().withColumns(
        {
            "route_code": normalize_code("typed_code"),
            "route_name": title_case("typed_name"),
        }
    )


def route_stage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the status and stratum of each listed route's stage to diagnose routes with no active stage."""
    routes_df = read_table(spark, data_dir, "route_list").select(
        "route_code", "branch_code", DECISION_COLUMN
    )
    routes_df = routes_df.withColumnRenamed(DECISION_COLUMN, "decision")
    return lookup_join(
        routes_df,
        read_table(spark, data_dir, "stage_roster"),
        ["branch_code"],
        ["status", "strata"],
    )


def queue_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each row of the stage sheet: whether its queue is excluded and whether its stage has an included route."""
    trial = Trial(spark, data_dir)
    queues_df = membership_flag(
        trial.table("stage_roster"),
        trial.table("excluded_queues"),
        ["queue_code"],
        "excluded",
    )
    queues_df = membership_flag(
        queues_df, trial.included_routes(), ["branch_code"], "has_routes"
    )
    return move_to_front(queues_df, ["queue_code", "excluded", "has_routes"])


def uploaded_flat_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flat roster from the named sheet of each park's latest workbook."""
    is_flat_roster = (col("phase") == FLAT) & (col("kind") == workbooks.ROSTER)
    blocks = workbooks.unpack_latest_uploads(
        read_table(spark, data_dir, "workbooks"), is_flat_roster
    )
    return workbooks.input_tables(blocks, FLAT)["route_roster"]


def window_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean headway per eligible route and observed hour, flagging hours in the treatment window."""
    trial = Trial(spark, data_dir)
    route_keys = ["phase", "route_code"]
    windows_df = trial.routes().select(*route_keys, "tstart", "tend").distinct()
    hourly_df = (
        trial.stats().groupBy(*route_keys, "start_hour").agg(avg("oaf").alias("oaf"))
    )
    in_window_flag = in_window("start_hour", "tstart", "tend").cast("int")
    return join_on(windows_df, hourly_df, route_keys).withColumn(
        "in_treatment_window", in_window_flag
    )


def route_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both waves' in-window statistics in a common schema, with fares parsed as numbers."""
    trial = Trial(spark, data_dir)
    return union_by_name(
        with_phase(with_pricing_columns(trial.route_hours(phase), phase), phase)
        for phase in WAVES
    )


def missing_figure_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare null-propagating and null-skipping aggregates for each route."""
    return (
        Trial(spark, data_dir)
        .stats()
        .groupBy("phase", "route_code")
        .agg(
            strict_mean("oaf").alias("mean_if_complete"),
            avg("oaf").alias("mean_of_known"),
            strict_max("p75_oaf").alias("top_p75_if_complete"),
            F.max("p75_oaf").alias("top_p75_of_known"),
        )
    )


def pooled_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headways and fare per priced route and hour after aggregating merged routes."""
    return Trial(spark, data_dir).pooled_hours().drop("n_obs", "minutes")


def override_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the difference in minutes between each applied manual override and the computed target."""
    trial = Trial(spark, data_dir).only(LINKED)
    overridden_df = (
        pricing.target_headways(trial.pooled_hours(), trial.overrides())
        .filter("overridden")
        .drop("overridden")
    )
    return overridden_df.withColumn(
        "difference", expr("target_freq_route - computed_target")
    )


def paid_seats(
    spark: SparkSession, data_dir: str, rule: PricingRule = TRIAL_RULE
) -> DataFrame:
    """Return the fare, whole seats purchased per hour and their cost for each priced route code."""
    return pricing.paid_seats(Trial(spark, data_dir, rule=rule).merged_hours())


def price_derivation(
    spark: SparkSession, data_dir: str, rule: PricingRule = TRIAL_RULE
) -> DataFrame:
    """Return each priced route's mean headway, computed and applied targets, and price."""
    trial = Trial(spark, data_dir)
    pooled_df = materialize(trial.pooled_hours())
    overrides_df = trial.overrides()
    prices_df = pricing.paid_seats(pricing.merged_hours(pooled_df, overrides_df, rule))
    return natural_full_join(
        pricing.target_headways(pooled_df, overrides_df, rule), prices_df
    )


def payment_info(
    spark: SparkSession, data_dir: str, rule: PricingRule = TRIAL_RULE
) -> DataFrame:
    """Return both waves' payment sheets as one DataFrame without writing any files."""
    return Trial(spark, data_dir, rule=rule).payment_sheet()


def payment_from_published_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Price both waves from their published hourly files, as a downstream consumer would."""
    overrides_df = Trial(spark, data_dir).overrides()
    pooled_df = pricing.pool_route_hours(
        route_hourly_csv_reload(spark, data_dir, out_dir)
    )
    return pricing.payment_sheet(
        pricing.payments(pricing.merged_hours(pooled_df, overrides_df))
    )


def treatment_groups(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return assignments for all three phases. ``unit`` is the stage name in the pilot, otherwise the branch code."""
    trial = Trial(spark, data_dir)
    pilot_df = with_phase(
        assign_pilot(validate_pilot(trial.table("pilot_strata")).accepted, seed), PILOT
    )
    return pilot_df.selectExpr("phase", "stage AS unit", "stratum", "group").union(
        trial.assignment(seed).select("phase", "branch_code", "strata", "group")
    )


def stratum_sizes(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Count total and treated units per phase and stratum."""
    by_stratum = treatment_groups(spark, data_dir, seed).groupBy("phase", "stratum")
    return by_stratum.agg(
        count("*").alias("n_units"),
        count_if(col("group") == TREATMENT).alias("n_treated"),
    )
