"""Jobs that fit models for imputation, forecasting and the design of the next wave."""

from pyspark.sql import DataFrame, SparkSession

from seatwise.design import SEED, WAVES
from seatwise.models.clustering import stratify_by_profile
from seatwise.models.forecast import forecast_last_days
from seatwise.models.hour_effects import estimate_hours
from seatwise.models.routes import (
    describe_routes,
    predict_fares,
    predict_inclusion_probabilities,
)
from seatwise.operators.audits import coverage_gaps
from seatwise.operators.departures import accepted_departures
from seatwise.operators.statistics import day_profiles
from seatwise.plans.trial import Trial
from seatwise.sources.tables import read_table


def unobserved_hours_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute headways for unobserved subsidy hours from route and hour-of-day effects."""
    trial = Trial(spark, data_dir)
    stats = trial.stats()
    return estimate_hours(coverage_gaps(trial.routes(), stats), stats, WAVES)


def headway_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each route-hour's upper-quartile headway in the latest week from the preceding weeks.

    The latest week is held out, so the predictions can be evaluated against the observed values.
    """
    accepted = accepted_departures(read_table(spark, data_dir, "departures"))
    return forecast_last_days(accepted, days=7, quantile=0.75).withColumnRenamed(
        "predicted", "predicted_p75"
    )


def strata_from_profiles(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Cluster stages by their morning, midday and evening headways into seven strata for a new randomization.

    Each wave is clustered separately, and stratum 1 contains its most frequently served stages.
    """
    return stratify_by_profile(day_profiles(Trial(spark, data_dir).stats()), seed=seed)


def eligibility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a subsidy eligibility classifier on past decisions and score all routes, including unlabelled ones.

    ``label`` is 1 for an included route, 0 for an excluded one and null otherwise. No route is scored by a model
    trained on its own label.
    """
    routes = describe_routes(read_table(spark, data_dir, "route_list"))
    return predict_inclusion_probabilities(
        routes, read_table(spark, data_dir, "hourly_stats")
    )


def fare_from_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fare per kilometre to impute missing fares and detect overstated ones.

    ``fare_ratio`` is the stated fare divided by the fare predicted from the route's length.
    """
    return predict_fares(describe_routes(read_table(spark, data_dir, "route_list")))
