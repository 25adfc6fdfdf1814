"""Tests for the physical plan properties that scalability depends on."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from seatwise.catalog import discover_jobs
from seatwise.operators import ordering
from seatwise.operators.joins import MAX_BROADCAST_KEYS, join_on, filter_by_keys
from seatwise.operators.ordering import MAX_GROUP_ROWS_SETTING, number_rows
from seatwise.operators.pricing import window_join
from tests.support import (
    assert_same_rows,
    configured,
    run_crosscheck_query,
    write_inputs,
)

# Disable broadcast joins and lower the AQE thresholds so a few thousand rows trigger skew join handling.
LARGE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_of(spark, odd_data, monkeypatch):
    """Yield a helper that captures the physical plan of every DataFrame a job checkpoints, writes or returns."""
    plans = []

    def spy_on(cls: type, method: str, get_df) -> None:
        original = getattr(cls, method)

        def wrapper(instance, *args, **kwargs):
            plans.append(get_executed_plan(get_df(instance)))
            return original(instance, *args, **kwargs)

        monkeypatch.setattr(cls, method, wrapper)

    spy_on(type(spark.range(1)), "checkpoint", lambda df: df)
    for method in ("save", "parquet"):
        spy_on(DataFrameWriter, method, lambda writer: writer._df)
    with configured(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield lambda name: "\n".join(
            [get_executed_plan(discover_jobs()[name](spark, odd_data)), *plans]
        )


@pytest.mark.parametrize(
    "name", ["payment_from_departures", "stage_files_randomize", "stage_strata"]
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partition_exchanges(
    plans_of, name
):
    plans = plans_of(name)
    assert "Exchange hashpartitioning" in plans
    assert not re.findall(
        "Python|Pandas|InArrow|Cartesian|NestedLoop|SinglePartition", plans
    )


def test_departures_are_pruned_and_partially_deduplicated_before_first_shuffle(
    plans_of,
):
    plan = plans_of("hourly_quartiles_approx")
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    required_columns = {
        "obs_id",
        "submitted_at",
        "phase",
        "route_code",
        "departed_at",
        "hr",
        "headway",
    }
    assert set(re.findall(r"(\w+):", read_schema)) == required_columns
    assert re.search(
        r"Exchange hashpartitioning\(obs_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert plan.count("Exchange") == 2


def test_pricing_reads_and_deduplicates_raw_departures_once(plans_of):
    plans = plans_of("payment_from_departures")
    assert len(re.findall(r"FileScan parquet .*departures\.parquet", plans)) == 1
    assert plans.count("Exchange hashpartitioning(obs_id") == 1


def test_integer_headways_are_preaggregated_in_one_scan_without_materialization(
    plans_of,
):
    plans = plans_of("hourly_summary")
    assert plans.count("AdaptiveSparkPlan") == plans.count("FileScan") == 1
    assert plans.count("Exchange") == 3 and "Join" not in plans
    assert re.search(
        r"Exchange hashpartitioning\(route_code.*headway.*\n.*partial_count.*partial_min",
        plans,
    )


def test_statistics_are_scanned_once_and_small_strata_are_not_sliced(plans_of):
    assert (
        len(
            re.findall(
                r"FileScan parquet .*hourly_stats\.parquet", plans_of("stats_prepare")
            )
        )
        == 1
    )
    assert "_slice" not in plans_of("backcheck_sample")


def test_only_skewed_route_hour_is_sliced(spark, tmp_path, monkeypatch):
    # Synthetic departures with fractional headways, half of them in one route-hour.
    base_row = {"phase": "phase2", "departed_at": datetime(2025, 3, 3), "hr": 9}
    rows = [
        {**base_row, "obs_id": n, "route_code": f"r{n % 2 * n % 40}", "headway": n**0.5}
        for n in range(400)
    ]
    data_dir = write_inputs(tmp_path, departures=rows)
    sliced_row_counts = []
    original_sliced = ordering._sliced
    monkeypatch.setattr(
        ordering,
        "_sliced",
        lambda df, *args: sliced_row_counts.append(df.count())
        or original_sliced(df, *args),
    )
    with configured(spark, {MAX_GROUP_ROWS_SETTING: 30}):
        assert_same_rows(
            discover_jobs()["hourly_summary"](spark, data_dir),
            run_crosscheck_query("hourly_summary", data_dir),
        )
    assert sliced_row_counts == [200]


def test_filters_are_pushed_down_to_scans(plans_of):
    plans = plans_of("linked_route_hourly")
    assert "EqualTo(phase,phase3)" in plans and "EqualTo(status,Working with)" in plans


def test_window_join_splits_skewed_route_partition(spark):
    roster_df = spark.range(100).selectExpr(
        "string(id) AS route_code", "9 AS tstart", "13 AS tend"
    )
    stats_df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "string(IF(id < 100, id, 0)) AS route_code",
        "int(9 + id DIV 20000) AS start_hour",
        "sqrt(id) AS oaf",
    )
    with configured(spark, LARGE_JOIN_SETTINGS):
        joined_df = window_join(roster_df, stats_df)
        assert len(joined_df.collect()) == 20_000
        assert "skew=true" in get_executed_plan(joined_df)


def test_join_with_aggregate_splits_skewed_partition(spark):
    df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "IF(id < 100, id, NULL) AS key", "id"
    )
    with configured(spark, LARGE_JOIN_SETTINGS):
        joined_df = join_on(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 20_000
        assert "skew=true" in get_executed_plan(joined_df)


def test_number_rows_distributes_large_group_across_partitions(spark):
    df = spark.range(8000).selectExpr("'all' AS key", "id")
    with configured(
        spark,
        {
            MAX_GROUP_ROWS_SETTING: 100,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        result_pdf = (
            number_rows(df, ["key"], ["id"])
            .selectExpr("spark_partition_id() AS task", "position")
            .toPandas()
        )
    assert sorted(result_pdf["position"]) == list(range(1, 8001))
    assert result_pdf["task"].value_counts().max() < 2000


@pytest.mark.parametrize(
    ("counted", "join"),
    [(3, "BroadcastHashJoin"), (MAX_BROADCAST_KEYS + 1, "SortMergeJoin")],
)
def test_filter_by_keys_broadcasts_only_within_key_limit(spark, counted, join):
    filtered_df = filter_by_keys(spark.range(10), spark.range(3), counted)
    assert join in get_executed_plan(filtered_df) and filtered_df.count() == 3
