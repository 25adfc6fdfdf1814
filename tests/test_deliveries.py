"""Tests for job output files and reports, failure recovery and reruns."""

import pyarrow.parquet as pq
import pytest

from seatwise.catalog import discover_jobs
from seatwise.design import FLAT, LINKED, PILOT
from seatwise.plans import fieldwork, randomization, revisions, runs
from seatwise.sources.outputs import OutputFolder
from tests.odd_data import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    read_csv_output,
    run_crosscheck_query,
    write_inputs,
)

HOUR = "Time (start hour)"
OAF = "Observed average frequency (oaf)"


def read_all_outputs(out_dir) -> dict:
    return {
        folder.relative_to(out_dir): sorted(
            tuple(row.items()) for row in read_csv_output(folder)
        )
        for folder in out_dir.glob("phase*/*")
    }


@pytest.fixture(scope="module")
def whole_run(spark, odd_data, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("run")
    manifest = runs.run_trial(spark, odd_data, str(out_dir)).collect()
    return out_dir, manifest


def test_manifest_lists_record_counts_for_all_outputs(whole_run):
    out_dir, manifest = whole_run
    assert len(manifest) == 11
    assert {
        (*path.parts, len(records))
        for path, records in read_all_outputs(out_dir).items()
    } == set(map(tuple, manifest))


def test_output_files_have_published_headers(whole_run):
    def read_header(phase, name):
        return ",".join(read_csv_output(whole_run[0] / phase / name)[0])

    stage_cols = "park_name,branch_code,stage"
    stat_cols = "iqr_oaf,p25_oaf,p50_oaf,p75_oaf"
    hourly_cols = f"strata,treat_route,treatment_window,{HOUR},in_treatment_window,Number of observations,{OAF},{stat_cols}"
    for phase, priced_route_cols in (
        (FLAT, "route_code_2,route_name_2"),
        (LINKED, "route_code,route_name"),
    ):
        route_cols = (
            f"route_code,route_name,{priced_route_cols}"
            if phase == FLAT
            else priced_route_cols
        )
        assert (
            read_header(phase, "route_hourly")
            == f"{stage_cols},{route_cols},{hourly_cols},route_fare"
        )
        assert read_header(phase, "merged_hourly") == (
            f"{stage_cols},strata,{priced_route_cols},{HOUR},{OAF},p75_oaf,max_route_fare,target_freq_route,calculated_payments"
        )
        assert read_header(phase, "payment_info") == (
            f"{stage_cols},strata,{priced_route_cols},tstart,tend,target_freq_route,max_route_fare,paid_seats,payment_value"
        )
        assert (
            read_header(phase, "stage_strata") == "taxi_park,stage,branch_code,strata"
        )
        assert (
            read_header(phase, "treatment_groups")
            == "taxi_park,stage,branch_code,strata,group"
        )
    assert read_header(PILOT, "treatment_groups") == "stage,stratum,group"


def test_stage_list_is_published_in_order(whole_run, odd_data):
    stages = (
        run_crosscheck_query("stage_strata", odd_data).sort_by("position").to_pylist()
    )
    expected = [
        "NA" if row["branch_code"] is None else row["branch_code"]
        for row in stages
        if row["phase"] == LINKED
    ]
    assert [
        row["branch_code"]
        for row in read_csv_output(whole_run[0] / LINKED / "stage_strata")
    ] == expected


def test_joins_and_rejected_stages_are_reported(spark, whole_run, odd_data):
    reports_dir = whole_run[0] / "reports"
    assert_same_rows(
        spark.read.parquet(f"{reports_dir}/*/joins"),
        run_crosscheck_query("join_audit", odd_data),
    )
    rejected = spark.read.parquet(f"{reports_dir}/phase[23]/rejected_stages")
    assert (
        rejected.count()
        == run_crosscheck_query("stage_strata", odd_data).num_rows
        - run_crosscheck_query("stage_units", odd_data).num_rows
    )
    reasons = pq.read_table(reports_dir / PILOT / "rejected_stages")[
        "reason"
    ].to_pylist()
    assert set(reasons) == {"no_key", "repeated_key"}


def test_failed_run_resumes_with_identical_output(
    spark, whole_run, odd_data, tmp_path, monkeypatch
):
    publish = OutputFolder.publish

    def fail_on_payment_write(out, df, phase, name, *order):
        if name != "payment_info":
            return publish(out, df, phase, name, *order)
        (tmp_path / phase / name).mkdir(parents=True)
        (tmp_path / phase / name / "part-0.csv").write_text("park_name\nhalf a rec")
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(OutputFolder, "publish", fail_on_payment_write)
        runs.run_trial(spark, odd_data, str(tmp_path))
    completed_mtimes = {
        marker.parent: get_file_mtimes(marker.parent)
        for marker in tmp_path.glob("phase*/*/_SUCCESS")
    }
    assert len(completed_mtimes) == 7
    runs.run_trial(spark, odd_data, str(tmp_path))
    assert {
        folder: get_file_mtimes(folder) for folder in completed_mtimes
    } == completed_mtimes
    assert read_all_outputs(tmp_path) == read_all_outputs(whole_run[0])


def test_resume_rejects_different_seed(spark, whole_run, odd_data):
    with pytest.raises(ValueError, match="cannot be resumed"):
        runs.run_trial(spark, odd_data, str(whole_run[0]), seed=1)


def test_inputs_are_validated_before_writing(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in")
    roster_path = f"{data_dir}/route_roster.parquet"
    pq.write_table(pq.read_table(roster_path).drop_columns("strata"), roster_path)
    with pytest.raises(ValueError, match="route_roster.strata"):
        runs.run_trial(spark, data_dir, str(tmp_path / "out"))
    with pytest.raises(ValueError, match="phases must be"):
        runs.run_trial(spark, data_dir, str(tmp_path / "out"), ["phase9"])
    assert not (tmp_path / "out").exists()
    assert_same_rows(
        runs.run_trial(spark, data_dir, str(tmp_path / "out"), [PILOT]),
        [(PILOT, "treatment_groups", 0)],
    )


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        ("flat_phase_prepare", "route_roster", "treat_route"),
        ("flat_phase_prepare", "hourly_stats", "p75"),
        ("linked_phase_from_workbooks", "target_overrides", "target_freq"),
        ("payment_from_departures", "route_list", "fares"),
        ("further_waves_run", "stage_roster", "status"),
        ("phase_randomize", "stage_roster", "status"),
        ("phase_store_replace", "route_list", "fares"),
        ("roster_edits_merge", "route_roster", "strata"),
        ("stream_roster_reprice", "roster_edits", "edit_kind"),
        ("stream_hourly_summary", "departures", "headway"),
    ],
)
def test_missing_column_fails_job_before_writing(spark, tmp_path, job, table, column):
    data_dir = write_inputs(tmp_path / "in")
    path = f"{data_dir}/{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(ValueError, match=f"{table}.{column}"):
        discover_jobs()[job](spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_prepare_rerun_overwrites_only_its_own_wave(spark, odd_data, tmp_path):
    out_dir = tmp_path / "out"
    runs.flat_phase_prepare(spark, odd_data, str(out_dir))
    runs.linked_phase_prepare(spark, odd_data, str(out_dir))
    linked_mtimes = get_file_mtimes(out_dir / LINKED)
    runs.flat_phase_prepare(spark, write_inputs(tmp_path / "empty"), str(out_dir))
    assert get_file_mtimes(out_dir / LINKED) == linked_mtimes
    assert [read_csv_output(folder) for folder in (out_dir / FLAT).iterdir()] == [
        []
    ] * 4


def test_departure_ingest_is_idempotent(spark, odd_data, tmp_path):
    for _ in range(2):
        clean = fieldwork.departure_ingest(spark, odd_data, str(tmp_path))
    assert_same_rows(clean, run_crosscheck_query("departure_ingest", odd_data))
    stored = spark.read.parquet(f"{tmp_path}/tables/departures")
    assert_same_rows(
        stored.select("obs_id"),
        run_crosscheck_query("latest_departures", odd_data).select(["obs_id"]),
    )
    reasons = [
        "no_route_code",
        "no_departure_time",
        "bad_hour",
        "no_headway",
        "negative_headway",
    ]
    assert_same_rows(
        stored.select("status", "reason").distinct(),
        [("clean", None), *[("quarantine", reason) for reason in reasons]],
    )


def test_roster_merge_is_order_independent_and_idempotent(spark, odd_data, tmp_path):
    tables = make_edge_case_tables(seed=1)
    newest_first = sorted(
        tables["roster_edits"], key=lambda edit: edit["edited_at"], reverse=True
    )
    for run_index, edits in enumerate(
        [newest_first[:15], newest_first[15:], newest_first]
    ):
        data_dir = write_inputs(
            tmp_path / str(run_index),
            route_roster=tables["route_roster"],
            roster_edits=edits,
        )
        roster = revisions.roster_edits_merge(spark, data_dir, str(tmp_path / "out"))
        if run_index > 0:
            assert_same_rows(
                roster, run_crosscheck_query("roster_edits_merge", odd_data)
            )
    assert (
        "unknown_kind"
        in pq.read_table(tmp_path / "out/reports/rejected_edits")["reason"].to_pylist()
    )


def test_existing_assignments_are_unchanged_on_rerun(spark, odd_data, tmp_path):
    expected = run_crosscheck_query("assignment_extend", odd_data)
    assert set(expected["batch"].to_pylist()) == {1, 2}
    revisions.assignment_extend(spark, odd_data, str(tmp_path / "out"))
    original_mtimes = get_file_mtimes(tmp_path / "out/tables")
    for data_dir in (odd_data, write_inputs(tmp_path / "empty")):
        assert_same_rows(
            revisions.assignment_extend(spark, data_dir, str(tmp_path / "out")),
            expected,
        )
    assert get_file_mtimes(tmp_path / "out/tables") == original_mtimes


def test_assignments_are_stored_with_their_seed(spark, odd_data, tmp_path):
    randomization.assignment_auditable(spark, odd_data, str(tmp_path), seed=11)
    assert set(pq.read_table(tmp_path / "tables/assignment")["seed"].to_pylist()) == {
        11
    }
    randomization.rerandomize_for_balance(spark, odd_data, str(tmp_path), seed=11)
    balanced_rows = pq.read_table(tmp_path / "tables/balanced_assignment").to_pylist()
    assert {row["seed"] - row["attempt"] for row in balanced_rows} == {10}


def test_run_can_stop_before_randomization(spark, odd_data, tmp_path):
    manifest = runs.run_trial(spark, odd_data, str(tmp_path), stop_after_preparing=FLAT)
    assert_same_rows(manifest.groupBy("phase").count(), [(PILOT, 1), (FLAT, 4)])
    assert not (tmp_path / FLAT / "treatment_groups").exists()
    with pytest.raises(ValueError, match="not a wave that this run prepares"):
        runs.run_trial(
            spark, odd_data, str(tmp_path), [PILOT], stop_after_preparing=FLAT
        )


def test_payment_from_departures_writes_stats_rejects_and_payment_sheets(
    spark, odd_data, tmp_path
):
    payments = runs.payment_from_departures(spark, odd_data, str(tmp_path))
    summary = run_crosscheck_query("hourly_summary", odd_data)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/tables/hourly_stats").select(
            *summary.column_names
        ),
        summary,
    )
    n_rejected = (
        run_crosscheck_query("latest_departures", odd_data).num_rows
        - run_crosscheck_query("departure_ingest", odd_data).num_rows
    )
    assert (
        pq.read_table(tmp_path / "reports/rejected_departures").num_rows == n_rejected
    )
    published_counts = [
        (phase, len(read_csv_output(tmp_path / phase / "payment_info")))
        for phase in (FLAT, LINKED)
    ]
    assert_same_rows(payments.groupBy("phase").count(), published_counts)


def test_stage_files_randomize_reports_malformed_and_rejected_records(
    spark, odd_data, tmp_path
):
    groups = randomization.stage_files_randomize(spark, odd_data, str(tmp_path))
    published = [
        (phase, row["branch_code"], row["group"])
        for phase in (FLAT, LINKED)
        for row in read_csv_output(tmp_path / phase / "treatment_groups")
    ]
    assert_same_rows(groups.select("phase", "branch_code", "group"), published)
    reasons = {
        report.name: set(pq.read_table(report)["reason"].to_pylist())
        for report in tmp_path.glob("reports/*")
    }
    assert reasons == {
        "malformed_records": {"too_few_fields", "too_many_fields"},
        "rejected_stages": {"no_key", "repeated_key"},
    }
