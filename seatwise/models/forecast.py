"""Forecasting the upper-quartile headway of each route and hour.

Log headway is modelled as the sum of a global mean, a per-wave hour effect, a route effect and a route-hour
interaction. Each effect is a mean residual, shrunk towards zero when it is based on few departures, so an unseen
route falls back on its wave's hour effects.
"""

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    expm1,
    expr,
    lit,
    log1p,
    try_divide,
    when,
)

from seatwise.operators.summaries import ROUTE_HOUR
from seatwise.workspace import materialize

# Prior weights, as pseudo-counts of departures, that shrink each effect towards zero.
HOUR_PRIOR = 5
ROUTE_PRIOR = 1
CELL_PRIOR = 20


def forecast_last_days(
    departures: DataFrame, days: int = 7, quantile: float = 0.75
) -> DataFrame:
    """Predict, from earlier departures only, the quantile for each route-hour seen in the last ``days`` days."""
    daily = materialize(
        departures.withColumn("y", log1p("headway"))
        .groupBy(*ROUTE_HOUR, "survey_day")
        .agg(
            count("*").alias("n"),
            F.sum("y").alias("total"),
            expr("sum(y * y)").alias("squares"),
        )
    )
    last_day = daily.agg(F.max("survey_day")).first()[0]
    cells = materialize(
        daily.withColumn(
            "earlier", col("survey_day") <= date_sub(lit(last_day).cast("date"), days)
        )
        .groupBy(*ROUTE_HOUR)
        .agg(
            expr("sum(IF(earlier, n, 0))").alias("n_train"),
            expr("sum(IF(earlier, 0, n))").alias("n_test"),
            expr("sum(IF(earlier, total, 0))").alias("total"),
            expr("sum(IF(earlier, squares, 0))").alias("squares"),
        )
    )
    global_mean, pooled_std = (
        cells.filter("n_train > 0")
        .selectExpr(
            "sum(total) / sum(n_train)",
            "sqrt(greatest(try_divide(sum(squares - total * total / n_train), sum(n_train - 1)), 0))",
        )
        .first()
    )
    fitted = _add_log_effects(
        cells.withColumn("expected", lit(global_mean).cast("double"))
    )
    predicted = expm1(col("expected") + NormalDist().inv_cdf(quantile) * pooled_std)
    return fitted.filter("n_test > 0").select(
        "phase",
        "route_code",
        "hr",
        "n_train",
        "n_test",
        F.round(when(predicted < 0, 0.0).otherwise(predicted), 4).alias("predicted"),
    )


def _add_log_effects(cells: DataFrame) -> DataFrame:
    """Add the hour, route and route-hour effects to ``expected``. A route has at most one cell per hour of the day."""
    route_window = Window.partitionBy("route_code", "phase")
    residual = expr("total - n_train * expected")
    route_mean = try_divide(
        F.sum("total").over(route_window), F.sum("n_train").over(route_window)
    )
    hour_effects = (
        cells.withColumn("expected", route_mean)
        .groupBy("phase", "hr")
        .agg((F.sum(residual) / (F.sum("n_train") + HOUR_PRIOR)).alias("hour_term"))
    )
    effects = (
        coalesce("hour_term", lit(0.0)),
        F.sum(residual).over(route_window)
        / (F.sum("n_train").over(route_window) + ROUTE_PRIOR),
        residual / (col("n_train") + CELL_PRIOR),
    )
    cells = cells.join(hour_effects, ["phase", "hr"])
    for effect in effects:
        cells = cells.withColumn("expected", col("expected") + effect)
    return cells
