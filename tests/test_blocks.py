"""Block partitioning of large departure tables gives the same results with smaller tasks and fewer shuffles."""

import re
from collections.abc import Iterator
from datetime import datetime

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import lit

from seatwise.catalog import discover_jobs
from seatwise.operators import blocks, summaries
from seatwise.operators.ordering import MAX_GROUP_ROWS_SETTING
from seatwise.operators.versions import latest_by_id, latest_row
from seatwise.plans import waves
from seatwise.sources import batch_table
from seatwise.workspace import materialize_table
from tests.support import (
    assert_same_rows,
    configured,
    run_crosscheck_query,
    write_inputs,
)
from tests.test_plan_shapes import get_executed_plan


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch) -> Iterator[None]:
    """Lower the size thresholds so that a few thousand rows trigger the large-table code paths."""
    monkeypatch.setattr(blocks, "ID_BLOCK_BITS", 4)
    monkeypatch.setattr(blocks, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(batch_table, "MAX_BROADCAST_KEYS", 10)
    with configured(spark, {MAX_GROUP_ROWS_SETTING: 200}):
        yield


@pytest.fixture
def run(spark, odd_data, monkeypatch):
    """Provide a function that runs a job and returns its rows and the partition keys of each shuffle.

    Shuffles are collected from every DataFrame that the job checkpoints, writes or returns.
    """
    plans, dataframe_cls = [], type(spark.range(1))
    save = DataFrameWriter.save
    checkpoint = dataframe_cls.checkpoint

    def recording_save(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", recording_save)
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or checkpoint(df),
    )

    def run_job(name: str):
        result = discover_jobs()[name](spark, odd_data)
        keys = re.findall(
            r"Exchange hashpartitioning\((.*), \d+\), ",
            "\n".join([*plans, get_executed_plan(result)]),
        )
        return result.toArrow(), [re.sub(r"#\d+L?", "", key) for key in keys]

    return run_job


def filter_row_level_shuffles(shuffles: list[str], *columns: str) -> list[str]:
    return [
        keys
        for keys in shuffles
        if any(column in keys for column in ("obs_id", *columns))
    ]


@pytest.mark.parametrize(
    "key",
    [
        "id DIV 2 - 99",
        "xxhash64(id DIV 2)",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END",
    ],
)
def test_latest_by_id_handles_dense_sparse_skewed_and_null_ids(spark, key):
    df = materialize_table(spark.range(2000).selectExpr(f"{key} AS key", "id AS sent"))
    latest = latest_by_id(df, "key", ["sent"])
    partial_group_limit = re.search(
        r"Exchange hashpartitioning\(key.*\n.*WindowGroupLimit.*Partial",
        get_executed_plan(latest),
    )
    assert bool(partial_group_limit) == key.startswith("CASE")
    assert_same_rows(latest, latest_row(df, ["key"], ["sent"]))


def test_oversized_block_is_not_sent_to_single_task(spark):
    def tag_with(strategy: str):
        return lambda subset_df: subset_df.withColumn("way", lit(strategy))

    df = spark.range(1000).selectExpr("IF(id < 400, id DIV 10, NULL) AS block")
    tagged_df = blocks.apply_by_block(
        df, ["block"], tag_with("together"), tag_with("scattered")
    )
    assert_same_rows(
        tagged_df.groupBy("way").count(), [("together", 400), ("scattered", 600)]
    )


def test_pricing_shuffles_departures_once_by_id_block_and_once_by_route(run, odd_data):
    rows, shuffles = run("payment_from_departures")
    assert_same_rows(rows, run_crosscheck_query("payment_from_departures", odd_data))
    assert shuffles.count(blocks.ID_BLOCK) == 1 and not filter_row_level_shuffles(
        shuffles, "headway"
    )


def test_streaming_hourly_summary_avoids_row_level_shuffles(run, odd_data):
    rows, shuffles = run("stream_hourly_summary")
    assert_same_rows(rows, run_crosscheck_query("stream_hourly_summary", odd_data))
    assert shuffles.count(blocks.ID_BLOCK) == 3 and not filter_row_level_shuffles(
        shuffles, "headway"
    )


def test_upsert_shuffles_versions_once_per_batch_and_once_on_read(run, odd_data):
    rows, shuffles = run("stream_departure_upsert")
    assert_same_rows(rows, run_crosscheck_query("stream_departure_upsert", odd_data))
    assert shuffles.count(blocks.ID_BLOCK) == 3 + 1 and not filter_row_level_shuffles(
        shuffles
    )


def test_further_waves_share_one_block_partitioned_summary(run, odd_data):
    rows, shuffles = run("further_waves_run")
    assert_same_rows(rows, run_crosscheck_query("further_waves_run", odd_data))
    assert shuffles.count(blocks.ID_BLOCK) == 1 and not filter_row_level_shuffles(
        shuffles, "headway"
    )


def test_departure_ingest_shuffles_once_by_id_block(run, odd_data):
    rows, shuffles = run("departure_ingest")
    assert_same_rows(rows, run_crosscheck_query("departure_ingest", odd_data))
    assert shuffles == [blocks.ID_BLOCK]


def test_intake_counts_duplicates_files_and_versions_in_one_shuffle_per_batch(
    run, odd_data
):
    rows, shuffles = run("stream_survey_intake")
    assert_same_rows(rows, run_crosscheck_query("stream_survey_intake", odd_data))
    assert shuffles.count(blocks.ID_BLOCK) == 3 and not filter_row_level_shuffles(
        shuffles
    )


def test_hourly_summary_shuffles_once_by_id_block_and_once_by_route(run, odd_data):
    rows, shuffles = run("hourly_summary")
    assert_same_rows(rows, run_crosscheck_query("hourly_summary", odd_data))
    assert shuffles == ["route_code, phase", blocks.ID_BLOCK]


def test_skewed_route_is_pre_aggregated_before_shuffle(spark, tmp_path):
    # Synthetic departures, half of them on one route.
    base_row = {"phase": "phase2", "departed_at": datetime(2025, 3, 3), "hr": 9}
    rows = [
        {**base_row, "obs_id": n, "route_code": f"r{n % 2 * n % 40}", "headway": n % 7}
        for n in range(1000)
    ]
    data_dir = write_inputs(tmp_path, departures=rows)
    summary = discover_jobs()["hourly_summary"](spark, data_dir)
    assert re.search(
        r"(?s)Union.*Exchange hashpartitioning\(route_code[^\n]*headway",
        get_executed_plan(summary),
    )
    assert_same_rows(summary, run_crosscheck_query("hourly_summary", data_dir))


def test_target_compliance_avoids_shuffle_by_headway(run, odd_data):
    rows, shuffles = run("stream_target_compliance")
    assert_same_rows(rows, run_crosscheck_query("stream_target_compliance", odd_data))
    assert shuffles.count(blocks.ID_BLOCK) == 3 and not filter_row_level_shuffles(
        shuffles, "headway"
    )


def test_park_sketches_count_all_accepted_departures_across_blocks(run, odd_data):
    rows, shuffles = run("park_quartiles_rollup")
    totals = rows.group_by("level").aggregate([("n", "sum")])
    n_accepted = run_crosscheck_query("departure_ingest", odd_data).num_rows
    assert_same_rows(
        totals, [(level, n_accepted) for level in ("week", "park", "phase")]
    )
    assert shuffles.count(blocks.ID_BLOCK) == 1 and not filter_row_level_shuffles(
        shuffles
    )


@pytest.mark.parametrize("n_rows", [1000, 4000])
def test_coverage_avoids_pre_shuffle_sort_and_scales_tasks_with_input_size(
    spark, tmp_path, n_rows
):
    # Synthetic departures for a single route-hour.
    base_row = {
        "phase": "phase2",
        "route_code": "r",
        "departed_at": datetime(2025, 3, 3),
        "hr": 9,
        "headway": 5,
    }
    data_dir = write_inputs(
        tmp_path, departures=[{**base_row, "obs_id": n} for n in range(n_rows)]
    )
    coverage = discover_jobs()["survey_coverage_approx"](spark, data_dir)
    first_shuffle = get_executed_plan(coverage).rpartition("Exchange")[2]
    n_tasks = max(spark.sparkContext.defaultParallelism, n_rows // 200)
    assert f", {n_tasks})" in first_shuffle and "Sort" not in first_shuffle
    assert_same_rows(coverage.select("n_departures", "n_routes"), [(n_rows, 1)])


def test_further_wave_prunes_summary_partitions_and_columns(
    spark, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        waves, "run_wave", lambda *_, inputs, **__: inputs["hourly_stats"]
    )
    summary = waves.further_waves_run(
        spark, odd_data, str(tmp_path), waves=waves.FURTHER_WAVES[:1]
    )
    expected = run_crosscheck_query("hourly_summary", odd_data)
    assert_same_rows(
        summary,
        expected.filter([phase == "phase2" for phase in expected["phase"].to_pylist()]),
    )
    plan = get_executed_plan(summary.filter("phase = 'phase2'").select("p75"))
    assert (
        re.search(r"PartitionFilters: \[[^\]]*phase2", plan)
        and "ReadSchema: struct<p75:double>" in plan
    )
    assert not list(tmp_path.iterdir())


def test_stored_departures_compress_better_than_default_codec(
    spark, sample_data, tmp_path
):
    with configured(spark, {MAX_GROUP_ROWS_SETTING: 10_000}):
        discover_jobs()["departure_ingest"](spark, sample_data, str(tmp_path))
    spark.read.parquet(f"{tmp_path}/tables/departures").write.parquet(
        f"{tmp_path}/plain", None, ["status", "phase"]
    )
    stored_bytes, default_bytes = (
        sum(f.stat().st_size for f in (tmp_path / subdir).rglob("*.parquet"))
        for subdir in ("tables", "plain")
    )
    assert stored_bytes < 0.85 * default_bytes


def get_block_shuffle_columns(df: DataFrame) -> set[str]:
    """Return the columns that pass through the ID-block shuffle into the subsequent sort."""
    plan = df._jdf.queryExecution().sparkPlan()
    while not (
        plan.nodeName() == "Exchange"
        and blocks.ID_BLOCK in plan.outputPartitioning().toString()
    ):
        plan = plan.children().head()
    return {name for name in plan.schema().fieldNames() if not name.startswith("_")}


def test_hourly_summary_validates_departure_times_without_shuffling_them(
    spark, tmp_path
):
    # Two synthetic departures: a correction nulls the first one's timestamp and fills in the second one's.
    departure_time = datetime(2025, 3, 3)
    base_row = {"phase": "phase2", "route_code": "r", "hr": 9}
    submissions = [
        (1, 4, departure_time, 10),
        (1, 5, None, 20),
        (2, 4, None, 30),
        (2, 5, departure_time, 40),
    ]
    rows = [
        {
            **base_row,
            "obs_id": obs_id,
            "submitted_at": datetime(2025, 3, day),
            "departed_at": departed_at,
            "headway": headway,
        }
        for obs_id, day, departed_at, headway in submissions
    ]
    summary = discover_jobs()["hourly_summary"](
        spark, write_inputs(tmp_path, departures=rows)
    )
    assert get_block_shuffle_columns(summary).isdisjoint({"departed_at", "survey_day"})
    assert_same_rows(summary.select("n", "mean"), [(1, 40.0)])


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_rollup_scales_tasks_with_stored_sketch_size(spark, tasks_per_core):
    # Synthetic headways of 0 to 87 minutes over ten days, sized so that four parks fill one task.
    n_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    accepted = spark.range(n_tasks * 4 * 880).selectExpr(
        "'phase2' AS phase",
        "string(nullif(id DIV 880, 0)) AS park_name",
        "double(id % 88) AS headway",
        "date_add(DATE'2025-03-03', int(id DIV 88 % 10)) AS survey_day",
    )
    report = summaries.roll_up_sketches(
        materialize_table(summaries.daily_park_sketches(accepted))
    )
    first_shuffle = get_executed_plan(report).rpartition("Exchange")[2]
    assert f", {n_tasks})" in first_shuffle and "Expand" not in first_shuffle
    within_tolerance = (
        report.filter("abs(p50 - 43) <= 2 AND abs(p75 - 65) <= 2")
        .groupBy("level", "n")
        .count()
    )
    per_park = [
        (level, n, n_tasks * 4)
        for level, n in [("week", 7 * 88), ("week", 3 * 88), ("park", 880)]
    ]
    assert_same_rows(within_tolerance, [*per_park, ("phase", n_tasks * 4 * 880, 1)])


def test_coverage_sorts_only_required_columns(spark, odd_data):
    coverage = discover_jobs()["survey_coverage_approx"](spark, odd_data)
    assert get_block_shuffle_columns(coverage) == {
        "obs_id",
        "submitted_at",
        "phase",
        "survey_day",
        "stage",
        "route_code",
        "hr",
    }
