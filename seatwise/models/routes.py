"""Route-level models: expected fare by route length, and probability of inclusion."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    collect_set,
    exp,
    expr,
    get,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from seatwise.design import LINKED
from seatwise.functions.numbers import finite_or_null, highest_fare, to_number
from seatwise.functions.text import normalize_code
from seatwise.operators.rosters import DECISION_COLUMN, EXCLUDED, INCLUDED
from seatwise.workspace import materialize, run_concurrently

N_FOLDS = 5
RIDGE_PENALTY = 0.01


def describe_routes(route_list: DataFrame) -> DataFrame:
    """Return one row per route with its maximum length and fare, and a ``label`` of 1 or 0 if its decisions agree."""
    decision = when(col(DECISION_COLUMN) == INCLUDED, 1).when(
        col(DECISION_COLUMN) == EXCLUDED, 0
    )
    return (
        route_list.filter(isnotnull("route_code"))
        .groupBy(normalize_code("route_code").alias("route_code"))
        .agg(
            F.max(to_number("route_length")).alias("length_km"),
            F.max(highest_fare("fares")).alias("fare"),
            when(F.min(decision) == F.max(decision), F.min(decision)).alias("label"),
        )
    )


def predict_fares(routes: DataFrame) -> DataFrame:
    """Regress fare on length over ``describe_routes`` output; return expected fares and stated-to-expected ratios."""
    slope, intercept, lengths_differ = (
        routes.dropna(subset=["length_km", "fare"])
        .selectExpr(
            "regr_slope(fare, length_km)",
            "regr_intercept(fare, length_km)",
            "min(length_km) < max(length_km)",
        )
        .first()
    )
    expected_fare = (
        col("length_km") * slope + intercept
        if lengths_differ
        else lit(None).cast("double")
    )
    return routes.select(
        "route_code", "length_km", "fare", expected_fare.alias("expected_fare")
    ).withColumn(
        "fare_ratio", expr("IF(expected_fare > 0, fare / expected_fare, NULL)")
    )


def predict_inclusion_probabilities(
    routes: DataFrame, hourly_stats: DataFrame
) -> DataFrame:
    """Predict each observed route's inclusion ``probability`` by logistic regression on its mean headway.

    Routes are hashed into folds, and each fold is scored by a model trained on the other folds' labels. Fare and
    length are excluded: they did not improve the ranking of held-out routes, and degraded it when labels were scarce.
    """
    headways = (
        hourly_stats.filter(
            (col("phase") == LINKED) & isnotnull(finite_or_null("mean"))
        )
        .groupBy("route_code")
        .agg(avg("mean").alias("mean_headway"))
    )
    observed = materialize(
        routes.join(headways, "route_code").withColumn(
            "fold", pmod(xxhash64("route_code"), lit(N_FOLDS))
        )
    )
    # asinh behaves like a log transform but is also defined for zero and negative values.
    asinh_headway = asinh("mean_headway")
    examples = observed.dropna(subset="label").withColumn(
        "features", array_to_vector(array(asinh_headway))
    )
    labelled_folds = set(examples.agg(collect_set("fold")).first()[0])

    def predict_out_of_fold(fold: int) -> Column:
        if not labelled_folds - {fold}:
            return lit(0.0)
        model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4).fit(
            examples.filter(col("fold") != fold)
        )
        return asinh_headway * float(model.coefficients[0]) + model.intercept

    fold_log_odds = run_concurrently(
        routes.sparkSession,
        *[partial(predict_out_of_fold, fold) for fold in range(N_FOLDS)]
    )
    log_odds = get(array(*fold_log_odds), col("fold").cast("int"))
    return observed.select(
        "route_code",
        "mean_headway",
        "label",
        (1 / (1 + exp(-log_odds))).alias("probability"),
    )
