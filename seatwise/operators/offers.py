"""Field team reports on priced routes: offer reviews, offer changes, stage visit lists and budgets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from seatwise.design import TREATMENT
from seatwise.functions.aggregates import sum_or_zero, has_multiple_values
from seatwise.operators.pricing import PRICE_COLUMNS, PRICED_CODE_KEYS

UNASSIGNED = "Unassigned"

_STAGE_KEYS = ["phase", "branch_code"]


def find_offers_to_review(sheet: DataFrame) -> DataFrame:
    """Return the offers in a payment sheet that need manual review, one row per priced code and issue."""
    checks = {
        "no_price": expr("count(payment_value) = 0"),
        "no_seats": expr("max(paid_seats) <= 0"),
        "no_target": expr("any(coalesce(target_freq_route, 0) <= 0)"),
        "several_windows": has_multiple_values(struct("tstart", "tend")),
        "several_labels": has_multiple_values(
            struct("park_name", "branch_code", "stage", "strata", "route_name")
        ),
    }
    issues_by_code = sheet.groupBy(*PRICED_CODE_KEYS).agg(
        array(*[when(condition, issue) for issue, condition in checks.items()]).alias(
            "issues"
        ),
        count("*").alias("n_rows"),
        F.max("paid_seats").alias("paid_seats"),
        F.max("payment_value").alias("payment_value"),
    )
    issue = explode(array_compact("issues")).alias("issue")
    return issues_by_code.select(
        *PRICED_CODE_KEYS, issue, "n_rows", "paid_seats", "payment_value"
    )


def changed_offers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the priced codes that were added or removed, or whose price, window or target changed."""
    offers = old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )
    versions = offers.groupBy(
        *PRICED_CODE_KEYS, "tstart", "tend", "target_freq_route", *PRICE_COLUMNS
    ).agg(expr("any(NOT is_new)").alias("old"), expr("any(is_new)").alias("new"))
    change_type = expr(
        "CASE WHEN NOT any(old) THEN 'added' WHEN NOT any(new) THEN 'removed' WHEN any(old != new) THEN 'changed' END"
    )
    price_aggs = [
        expr(f"max({column}) FILTER (WHERE {side})").alias(f"{side}_{column}")
        for column in PRICE_COLUMNS
        for side in ("old", "new")
    ]
    return (
        versions.groupBy(*PRICED_CODE_KEYS)
        .agg(change_type.alias("change"), *price_aggs)
        .filter(isnotnull("change"))
    )


def visit_list(assignment: DataFrame, priced: DataFrame) -> DataFrame:
    """List each treated stage with its offered route codes and their total seats and cost."""
    offers = priced.filter(isnotnull("route_code")).select(
        *_STAGE_KEYS, "route_code", "paid_seats", "payment_value"
    )
    # Deduplicate offers and join to treated stages first, so collect_list only buffers codes that appear in the output.
    return (
        assignment.filter(col("group") == TREATMENT)
        .select(*_STAGE_KEYS, "strata")
        .join(offers.distinct(), _STAGE_KEYS, "left")
        .groupBy(*_STAGE_KEYS, "strata")
        .agg(
            count("route_code").alias("n_routes"),
            (count("route_code") - count("payment_value")).alias("n_unpriced"),
            array_join(sort_array(collect_list("route_code")), ", ").alias(
                "route_codes"
            ),
            sum_or_zero(expr("IF(payment_value IS NULL, NULL, paid_seats)")).alias(
                "total_seats"
            ),
            sum_or_zero("payment_value").alias("total_payment"),
        )
    )


def budget(assignment: DataFrame, priced: DataFrame) -> DataFrame:
    """Roll up hourly and daily cost by phase, group and park, with subtotals at each level and a grand total."""
    rollup_keys = ["phase", "group", "park_name"]
    metrics = {
        "n_rows": "count(*)",
        "n_unpriced": "count(*) - count(payment_value)",
        "hourly_cost": "sum(payment_value)",
        "daily_cost": "sum(payment_value * (tend - tstart))",
    }
    park_totals = (
        priced.join(assignment.select(*_STAGE_KEYS, "group"), _STAGE_KEYS, "left")
        .fillna({"group": UNASSIGNED})
        .groupBy(*rollup_keys)
        .agg(*[expr(sql).alias(name) for name, sql in metrics.items()])
    )
    # A rollup of empty input has no grand total, so add a placeholder row and filter out its subtotals afterwards.
    placeholder = priced.sparkSession.range(1, numPartitions=1).toDF("n_rows")
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'park' WHEN 1 THEN 'group' WHEN 3 THEN 'phase' ELSE 'total' END"
    )
    return (
        park_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*rollup_keys)
        .agg(level.alias("level"), *[sum_or_zero(name).alias(name) for name in metrics])
        .filter("n_rows > 0 OR level = 'total'")
        .select("level", *rollup_keys, *metrics)
    )
