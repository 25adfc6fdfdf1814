"""Tests that live tables match their batch equivalents regardless of arrival order, batching or failures."""

import os
import random
from datetime import datetime
from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import avg, count, expr, lit, xxhash64

from seatwise.plans.trial import Trial
from seatwise.plans.uploads import workbook_stats_scan
from seatwise.sources.batch_table import BatchTable
from seatwise.sources.outputs import OutputFolder
from seatwise.sources.schemas import INPUT_SCHEMAS
from seatwise.sources.tables import read_table
from seatwise.streaming import departures
from seatwise.streaming.feeds import (
    MAX_BATCH_BYTES_SETTING,
    read_input_stream,
    backfill,
    build_stream_writer,
)
from seatwise.streaming.roster import LivePaymentSheet
from seatwise.streaming.workbooks import LiveStatistics, stream_workbook_arrivals
from seatwise.workspace import run_concurrently
from tests.support import (
    assert_same_rows,
    configured,
    get_file_mtimes,
    run_crosscheck_query,
    write_inputs,
)
from tests.test_worked_cases import hour, route
from tests.workbook_files import build_workbook, make_upload_row

LIVE_TABLES = {
    "stream_departure_upsert": lambda out, trial: departures.CurrentDepartures(out),
    "stream_hourly_summary": lambda out, trial: departures.HourlyHeadwayStats(out),
    "stream_survey_intake": lambda out, trial: departures.IngestionMetrics(out),
    "stream_target_compliance": departures.TargetCompliance,
    "stream_roster_reprice": LivePaymentSheet,
}


def write_to_inbox(table, inbox, name: str) -> None:
    inbox.mkdir(exist_ok=True)
    pq.write_table(table, inbox / f"{name}.parquet")


def process_available_files(live_table, inbox) -> None:
    stream_df = read_input_stream(live_table.out.spark, str(inbox), live_table.source)
    build_stream_writer(stream_df, live_table).trigger(
        availableNow=True
    ).start().awaitTermination()


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_stream_matches_batch_after_out_of_order_input_failure_and_snapshot(
    spark, other_odd_data, tmp_path, monkeypatch, name
):
    def open_live_table():
        live_table = LIVE_TABLES[name](
            OutputFolder(spark, str(tmp_path / "out")), Trial(spark, other_odd_data)
        )
        for table in vars(live_table).values():
            if isinstance(table, BatchTable):
                table.snapshot_every = 2
        return live_table

    live_table, inbox = open_live_table(), tmp_path / "inbox"
    rows = pq.read_table(f"{other_odd_data}/{live_table.source}.parquet")
    shuffled_indices = random.Random(7).sample(range(len(rows)), len(rows))
    write_to_inbox(rows.take(shuffled_indices[0::3]), inbox, "first")
    process_available_files(live_table, inbox)

    original_write = BatchTable.write

    def fail_on_result_write(table, changes, batch_id):
        if table.path.endswith(("current", "figures", "payment_info")):
            raise OSError("made-up failure")
        original_write(table, changes, batch_id)

    write_to_inbox(rows.take(shuffled_indices[1::3]), inbox, "second")
    rows_before_failure = live_table.read().toArrow()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchTable, "write", fail_on_result_write)
        process_available_files(live_table, inbox)
    assert_same_rows(live_table.read(), rows_before_failure)

    write_to_inbox(rows.take(shuffled_indices[2::3]), inbox, "third")
    live_table = open_live_table()
    process_available_files(live_table, inbox)
    assert_same_rows(live_table.read(), run_crosscheck_query(name, other_odd_data))


def test_invalid_correction_retracts_route_hour_stats(spark, odd_data, tmp_path):
    valid_row = (
        run_crosscheck_query("departure_ingest", odd_data)
        .drop_columns("survey_day")
        .to_pylist()[0]
    )
    base_time = valid_row["departed_at"]
    live_table = departures.HourlyHeadwayStats(
        OutputFolder(spark, str(tmp_path / "out"))
    )
    inbox = tmp_path / "inbox"
    updates = [
        (2026, 8.0, [(1, 8.0)]),
        (2028, None, []),
        (2027, 9.0, []),
        (2029, 4.0, [(1, 4.0)]),
    ]
    for year, headway, expected in updates:
        updated_row = {
            **valid_row,
            "headway": headway,
            "submitted_at": base_time.replace(year=year),
        }
        data_dir = write_inputs(tmp_path / str(year), departures=[updated_row])
        write_to_inbox(
            pq.read_table(f"{data_dir}/departures.parquet"), inbox, str(year)
        )
        process_available_files(live_table, inbox)
        assert_same_rows(live_table.read().select("n", "p75"), expected)


def test_uses_latest_upload_per_path_regardless_of_arrival_order(spark, tmp_path):
    def make_workbook(*codes):
        return build_workbook({"data": [["route_code"], *[[code] for code in codes]]})

    batches = [
        [
            make_upload_row(1, "a", make_workbook("old", "older")),
            make_upload_row(5, "b", make_workbook("kept"), day=5),
            make_upload_row(6, "c", make_workbook("lost")),
        ],
        [
            make_upload_row(2, "a", make_workbook("new"), day=2),
            make_upload_row(7, "b", make_workbook("late"), day=4),
            make_upload_row(8, "c", b"made-up junk"),
        ],
    ]
    live_table = LiveStatistics(OutputFolder(spark, str(tmp_path / "out")))
    inbox = tmp_path / "inbox"
    for batch_id, uploads in enumerate([*batches, batches[0]]):
        data_dir = write_inputs(tmp_path / str(batch_id), workbooks=uploads)
        write_to_inbox(
            pq.read_table(f"{data_dir}/workbooks.parquet"), inbox, str(batch_id)
        )
        process_available_files(live_table, inbox)
    assert_same_rows(
        live_table.read().select("file_path", "file_id", "route_code"),
        [("a", 2, "new"), ("b", 5, "kept")],
    )
    assert_same_rows(
        live_table.faults.read().filter("status = 'unreadable'").select("file_id"),
        [(8,)],
    )


def test_streamed_workbooks_match_batch_scan(spark, sample_data):
    expected_df = (
        workbook_stats_scan(spark, sample_data)
        .groupBy("route_code", "file_id")
        .agg(
            count("*").alias("n_rows"),
            expr("coalesce(sum(n), 0) AS n_obs"),
            avg("mean").alias("mean_headway"),
        )
    )
    assert_same_rows(
        stream_workbook_arrivals(spark, sample_data).drop("file_path"), expected_df
    )


def test_backfill_uses_multiple_batches_and_is_idempotent(spark, odd_data, tmp_path):
    for _ in range(2):
        live_table = departures.IngestionMetrics(OutputFolder(spark, str(tmp_path)))
        assert_same_rows(
            backfill(live_table, odd_data),
            run_crosscheck_query("stream_survey_intake", odd_data),
        )
        assert live_table.figures.last_batch() == 2


def test_multi_file_table_is_streamed_incrementally_without_staging(
    spark, odd_data, tmp_path
):
    rows = pq.read_table(f"{odd_data}/departures.parquet")
    live_table = departures.IngestionMetrics(OutputFolder(spark, str(tmp_path / "out")))
    for parts in ([0, 1], [2]):
        for part in parts:
            write_to_inbox(
                rows.take(list(range(part, len(rows), 3))),
                tmp_path / "departures.parquet",
                str(part),
            )
        metrics_df = backfill(live_table, str(tmp_path), batches=2)
    assert_same_rows(metrics_df, run_crosscheck_query("stream_survey_intake", odd_data))
    assert not (tmp_path / "out/deliveries").exists()


class BatchRecorder:
    """Live table test double that records each micro-batch it receives."""

    source = "departures"

    def __init__(self, spark, out_dir) -> None:
        self.out = OutputFolder(spark, str(out_dir))
        self.batches = {}

    def absorb(self, batch_df, batch_id) -> None:
        self.batches[batch_id] = batch_df.select(
            INPUT_SCHEMAS[self.source].names
        ).toArrow()

    def read(self):
        return pa.concat_tables(self.batches.values())


def test_backfill_delivers_rows_exactly_once_for_any_file_count(
    spark, odd_data, tmp_path
):
    rows = pq.read_table(f"{odd_data}/departures.parquet")

    def assert_exactly_once(n_files: int) -> None:
        (folder := tmp_path / str(n_files)).mkdir()
        for part in range(n_files):
            write_to_inbox(
                rows.take(list(range(part, len(rows), n_files))),
                folder / "departures.parquet",
                str(part),
            )
        recorder = BatchRecorder(spark, folder / "out")
        assert_same_rows(backfill(recorder, str(folder)), rows)
        assert len(recorder.batches) >= 3, n_files

    run_concurrently(
        spark, *[partial(assert_exactly_once, n_files) for n_files in (1, 2, 3, 30)]
    )


def test_backfill_preserves_partition_columns_and_respects_max_batch_bytes(
    spark, odd_data, tmp_path
):
    rows = pq.read_table(
        f"{odd_data}/departures.parquet",
        filters=[("phase", "in", ["phase2", "phase3"])],
    )
    pq.write_to_dataset(rows, tmp_path / "departures.parquet", partition_cols=["phase"])
    n_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("departures.parquet/*/*")
    )
    recorder = BatchRecorder(spark, tmp_path / "out")
    with configured(spark, {MAX_BATCH_BYTES_SETTING: n_bytes // 5}):
        assert_same_rows(backfill(recorder, str(tmp_path), batches=1), rows)
    assert len(recorder.batches) >= 5


def test_csv_stream_includes_late_file_with_old_mtime(spark, tmp_path):
    recorder = BatchRecorder(spark, tmp_path / "out")
    folder = tmp_path / "departures.csv"
    folder.mkdir()
    for obs_id, mtime in ((1, 1_700_000_000), (2, 1_600_000_000)):
        (folder / f"{obs_id}.csv").write_text(
            f"{','.join(INPUT_SCHEMAS['departures'].names).upper()}\n{obs_id}{',' * 12}\n"
        )
        os.utime(folder / f"{obs_id}.csv", (mtime, mtime))
        result = backfill(recorder, str(tmp_path))
    assert result["obs_id"].to_pylist() == [1, 2]


def test_backfill_ingests_only_rows_appended_to_existing_file(
    spark, odd_data, tmp_path
):
    def assert_incremental_load(name: str) -> None:
        (folder := tmp_path / name).mkdir()
        live_table = LIVE_TABLES[name](
            OutputFolder(spark, str(folder / "out")), Trial(spark, odd_data)
        )
        rows = pq.read_table(f"{odd_data}/{live_table.source}.parquet")
        for n_rows in (len(rows) // 3, len(rows)):
            pq.write_table(
                rows.slice(0, n_rows), folder / f"{live_table.source}.parquet"
            )
            result_df = backfill(live_table, str(folder), batches=1)
        assert_same_rows(result_df, run_crosscheck_query(name, odd_data))

    run_concurrently(
        spark, *[partial(assert_incremental_load, name) for name in LIVE_TABLES]
    )


def test_backfill_ingests_new_and_modified_workbooks(spark, tmp_path):
    folder = tmp_path / "workbooks/phase2/statistics/some park"
    folder.mkdir(parents=True)
    for codes_by_file in ({"a": "old", "b": "b"}, {"a": "newer", "c": "c", "d": "d"}):
        for file, code in codes_by_file.items():
            (folder / f"{file}.xlsx").write_bytes(
                build_workbook({"data": [["route_code"], [code]]})
            )
        result_df = backfill(
            LiveStatistics(OutputFolder(spark, str(tmp_path / "out"))),
            str(tmp_path),
            batches=1,
        )
    assert_same_rows(
        result_df.select("phase", "route_code"),
        [("phase2", code) for code in ("newer", "b", "c", "d")],
    )


def test_redelivered_edit_is_not_double_counted(spark, tmp_path):
    route_fields = {
        "route_code_2": "m",
        "treat_route": "Yes",
        "final_treatment_window": "9-1",
        "route_fare": "1000",
    }
    edit = {
        "route_code": "a",
        "edit_id": 1,
        "edit_kind": "upsert",
        "edited_at": datetime(2025, 3, 3),
    }
    data_dir = write_inputs(
        tmp_path / "in",
        route_roster=[{**route_fields, "route_code": code} for code in "ab"],
        roster_edits=[{**route_fields, **edit}],
        hourly_stats=[
            {
                "phase": "phase2",
                "stage": "1: X",
                "route_code": code,
                "hr": 9,
                "mean": mean,
                "p75": mean,
            }
            for code, mean in (("a", 20), ("b", 80))
        ],
    )
    live_table = LivePaymentSheet(
        OutputFolder(spark, str(tmp_path / "out")), Trial(spark, data_dir)
    )
    for batch_id in range(3):
        live_table.absorb(read_table(spark, data_dir, "roster_edits"), batch_id)
        assert_same_rows(live_table.read().select("target_freq_route"), [(25.0,)])
    assert_same_rows(
        live_table.roster.read().select("route_code", "edit_id"),
        [("a", 1), ("b", None)],
    )


def make_synthetic_departures(
    spark, start_id: int, end_id: int, delay: int = 0, step: int = 1
):
    """Generate synthetic departures. Each block of 4,096 IDs covers one day and 64 routes unique to that day."""
    return spark.range(start_id, end_id, step, 2).selectExpr(
        "id AS obs_id",
        "id DIV 16 AS form_id",
        "'phase2' AS phase",
        "string(id DIV 64) AS route_code",
        "timestamp_ntz'2025-03-03' + make_dt_interval(int(id DIV 4096), 0, 0, id % 4096) AS departed_at",
        f"departed_at + INTERVAL {delay} DAYS AS submitted_at",
        "int(9 + id % 4) AS hr",
        f"double(pmod(xxhash64(id, {delay}), 60)) AS headway",
        "'file' AS source_file",
        f"'{delay}' AS source_version",
    )


def test_bytes_scanned_per_batch_do_not_grow_with_history(spark, tmp_path, monkeypatch):
    scanned_paths = []
    original_scan = BatchTable._scan
    batch_size = 2 * departures.MIN_RANGE_ROWS
    monkeypatch.setattr(
        BatchTable,
        "_scan",
        lambda table, paths: scanned_paths.extend(map(Path, paths))
        or original_scan(table, paths),
    )
    route_codes = [str(i) for i in range(12 * batch_size // 64)]
    hourly_stats = [hour(code, hr) for code in route_codes for hr in range(9, 13)]
    trial = Trial(
        spark,
        write_inputs(
            tmp_path / "in",
            route_roster=map(route, route_codes),
            hourly_stats=hourly_stats,
        ),
    )

    def assert_bounded_scan(name: str) -> None:
        live_table = LIVE_TABLES[name](OutputFolder(spark, str(tmp_path / name)), trial)
        bytes_scanned = []
        for batch_id, (start_id, end_id) in enumerate(
            pairwise(i * batch_size for i in (0, 1, 2, 9, 10, 11))
        ):
            corrections_df = make_synthetic_departures(
                spark, max(start_id - batch_size, 0), start_id, delay=5, step=97
            )
            log_mtimes, n_scanned = get_file_mtimes(
                tmp_path / name / "tables/versions"
            ), len(scanned_paths)
            live_table.absorb(
                make_synthetic_departures(spark, start_id, end_id).union(
                    corrections_df
                ),
                batch_id,
            )
            partition_dirs = [
                path for path in scanned_paths[n_scanned:] if name in path.parts
            ]
            bytes_scanned.append(
                sum(
                    file.stat().st_size
                    for path in partition_dirs
                    for file in path.glob("*.parquet")
                )
            )
            assert (
                log_mtimes.items()
                < get_file_mtimes(tmp_path / name / "tables/versions").items()
            )
        assert 0 < bytes_scanned[4] < 1.1 * bytes_scanned[1], (name, bytes_scanned)

    run_concurrently(
        spark,
        *[
            partial(assert_bounded_scan, name)
            for name in LIVE_TABLES
            if name != "stream_roster_reprice"
        ],
    )


def test_late_correction_prunes_partitions_and_log_stays_append_only(
    spark, tmp_path, monkeypatch
):
    live_table = departures.HourlyHeadwayStats(OutputFolder(spark, str(tmp_path)))
    scanned_paths = set()
    original_scan = BatchTable._scan
    live_table.log.snapshot_every, n_rows = 1, 6 * departures.MIN_RANGE_ROWS
    monkeypatch.setattr(departures, "COHORT_ROUTES", 100)
    live_table.absorb(make_synthetic_departures(spark, 0, n_rows), 0)
    log_mtimes = get_file_mtimes(tmp_path / "tables/versions")
    with monkeypatch.context() as patch:
        patch.setattr(
            BatchTable,
            "_scan",
            lambda table, paths: scanned_paths.update(map(Path, paths))
            or original_scan(table, paths),
        )
        live_table.absorb(
            make_synthetic_departures(
                spark, 0, n_rows + 1, delay=30, step=n_rows
            ).withColumn("headway", lit(1e6)),
            1,
        )
    for table_name in ("versions", "tallies"):
        assert (
            1
            <= len(
                {
                    path.name
                    for path in scanned_paths
                    if path.parents[1].name == table_name
                }
            )
            <= 2
        )
    assert log_mtimes.items() < get_file_mtimes(tmp_path / "tables/versions").items()
    assert not list(tmp_path.glob("tables/versions/*/*snapshot"))
    assert_same_rows(
        live_table.read().filter("mean > 60").select("route_code", "n"),
        [("0", 16), (str(n_rows // 64), 1)],
    )


def test_sparse_ids_do_not_create_one_partition_per_id(spark, tmp_path):
    live_table = departures.CurrentDepartures(OutputFolder(spark, str(tmp_path)))
    for delay in range(2):
        live_table.absorb(
            make_synthetic_departures(spark, 0, 500, delay).withColumn(
                "obs_id", xxhash64("obs_id")
            ),
            delay,
        )
    assert len(list(tmp_path.glob("tables/versions/*/_layer=*"))) <= 2 * 3
    assert_same_rows(live_table.read().groupBy("n_versions").count(), [(2, 500)])
