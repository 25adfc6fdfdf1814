"""Tests for custom waves: route mergers, interrupted runs and resuming. All test data is synthetic."""

from functools import partial

import pytest

from seatwise.cli import main
from seatwise.design import FLAT, LINKED, Wave
from seatwise.plans.waves import run_wave
from seatwise.sources.outputs import OutputFolder
from seatwise.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    read_csv_output,
    write_inputs,
)
from tests.test_deliveries import read_all_outputs
from tests.test_worked_cases import TAILS, hour, listed, route, stage
from tests.workbook_files import build_workbook, make_upload_row

AUTUMN_WAVE = Wave("phase4", FLAT, filed_under=FLAT)
WAVE_WITH_MERGERS = Wave("phase5", LINKED, filed_under=LINKED, mergers=True)


def sheet(rows: list[dict]) -> list[list]:
    return [list(rows[0]), *[list(row.values()) for row in rows]]


def test_linked_wave_merges_routes_from_workbook_and_resumes_after_stop(
    spark, tmp_path
):
    merger_fields = {"Route Code 2": "A-B", "Route Name 2": "a (JOINT)"}
    parks = [
        (
            [stage("1")],
            [
                listed("A", **merger_fields),
                listed("B", fares="1000-3000", **merger_fields),
            ],
        ),
        ([stage("02", TAILS)], [listed("C-1", "02", routes="own NAME")]),
    ]
    workbooks = [
        build_workbook(
            {"stage roster": sheet(park[0]), "phase 3 route list": sheet(park[1])}
        )
        for park in parks
    ]
    stats_sheet = sheet(
        [
            hour(code, 9, mean)
            for code, mean in (("a", 20.0), ("b", 80.0), ("c_1", 40.0))
        ]
    )
    uploads = [
        make_upload_row(file_id, str(file_id), content, "roster", LINKED)
        for file_id, content in enumerate([*workbooks, b"junk"])
    ]
    uploads.append(
        make_upload_row(9, "hours", build_workbook({"data": stats_sheet}), phase=LINKED)
    )
    data_dir = write_inputs(tmp_path / "in", workbooks=uploads)
    out_dir = tmp_path / "out"

    wave_args = f"--wave phase5 --layout linked --filed-under {LINKED} --mergers --from-workbooks --stop-before-draw"
    main(
        [
            "run",
            "run_wave",
            "--data",
            data_dir,
            "--out",
            str(out_dir),
            *wave_args.split(),
        ]
    )
    mtimes_before_resume = get_file_mtimes(out_dir)
    assert not (out_dir / "phase5/treatment_groups").exists()

    offers_df = run_wave(
        spark,
        data_dir,
        str(out_dir),
        wave=WAVE_WITH_MERGERS,
        from_workbooks=True,
        resume=True,
    )
    assert_same_rows(
        offers_df.select(
            "branch_code",
            "route_code",
            "route_name",
            "target_freq_route",
            "payment_value",
            "group",
        ),
        [
            ("1", "A-B", "A (Joint)", 25.0, 21000.0, "Treatment"),
            ("02", "c_1", "Own Name", 20.0, 7000.0, "Control"),
        ],
    )
    assert mtimes_before_resume.items() < get_file_mtimes(out_dir).items()
    route_mappings = {
        (row["route_code"], row["route_code_2"])
        for row in read_csv_output(out_dir / "phase5/route_hourly")
    }
    assert route_mappings == {("a", "A-B"), ("b", "A-B"), ("c_1", "c_1")}


def test_wave_resumed_after_failure_matches_uninterrupted_run(
    spark, odd_data, tmp_path, monkeypatch
):
    run = partial(run_wave, spark, odd_data, wave=AUTUMN_WAVE)
    original_publish = OutputFolder.publish
    expected = run(str(tmp_path / "unbroken")).toArrow()
    out_dir = tmp_path / "broken"

    def fail_during_payment_write(folder, df, phase, name, *sort_cols):
        if name != "payment_info":
            return original_publish(folder, df, phase, name, *sort_cols)
        (out_dir / phase / name).mkdir(parents=True)
        (out_dir / phase / name / "part-0.csv").write_text("park_name\nhalf a rec")
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(OutputFolder, "publish", fail_during_payment_write)
        run(str(out_dir))
    committed_mtimes = {
        marker.parent: get_file_mtimes(marker.parent)
        for marker in out_dir.glob("phase4/*/_SUCCESS")
    }
    for _ in range(2):
        assert_same_rows(run(str(out_dir), resume=True), expected)
    assert (
        len(committed_mtimes) == 3
        and {folder: get_file_mtimes(folder) for folder in committed_mtimes}
        == committed_mtimes
    )
    assert read_all_outputs(out_dir) == read_all_outputs(tmp_path / "unbroken")
    with pytest.raises(ValueError, match="cannot be resumed"):
        run(str(out_dir), seed=1, resume=True)


def test_resume_does_not_reuse_stale_treatment_groups(spark, tmp_path):
    run = partial(run_wave, spark, out_dir=str(tmp_path / "out"), wave=AUTUMN_WAVE)
    run(write_inputs(tmp_path / "in", route_roster=[route("a", "old")]))
    data_dir = write_inputs(tmp_path / "in", route_roster=[route("a", "new")])
    run(data_dir, stop_before_draw=True)
    run(data_dir, resume=True)
    assert [
        row["branch_code"]
        for row in read_csv_output(tmp_path / "out/phase4/treatment_groups")
    ] == ["new"]


@pytest.mark.parametrize("from_workbooks", [False, True])
def test_supplied_inputs_are_validated_before_writing(
    spark, odd_data, tmp_path, from_workbooks
):
    run = partial(
        run_wave, spark, odd_data, str(tmp_path / "out"), from_workbooks=from_workbooks
    )
    overrides_df, routes_df = (
        read_table(spark, odd_data, name) for name in ("target_overrides", "route_list")
    )
    with pytest.raises(ValueError, match="target_overrides.reason"):
        run(
            wave=Wave("phase5", LINKED),
            inputs={"target_overrides": overrides_df.drop("reason")},
        )
    with pytest.raises(ValueError, match="route_list.route_code_2"):
        run(wave=WAVE_WITH_MERGERS, inputs={"route_list": routes_df})
    with pytest.raises(ValueError, match="no input table overrides"):
        run(wave=AUTUMN_WAVE, inputs={"overrides": overrides_df})
    assert not (tmp_path / "out").exists()
