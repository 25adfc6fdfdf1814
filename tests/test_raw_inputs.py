"""Tests for jobs that run directly on a directory of synthetic workbooks and CSV files."""

import pytest
from pyspark.sql import DataFrameReader

from seatwise.design import FLAT, Wave
from seatwise.plans import randomization, runs, waves
from seatwise.sources.tables import MULTILINE_CSV_SETTING, read_table
from tests.support import assert_same_rows, configured, make_dataframe
from tests.workbook_files import RawCell, build_workbook

STATISTICS = [
    ["stage", "route_code", "hr", "mean", "p75"],
    ["4: Hill", "a", 9, 40, 40],
    ["4: Hill", "b", 9, 40, 40],
]
ROSTER = [
    ["Route Code", "Treat route?", "finalTreatmentWindow", "ROUTE FARE"],
    ["a", "Yes", "9-1", 2000],
    ["b", "Yes", "9-1", 2000],
]
STAGES = [["Branch code", "Strata"], ["4", "A"], ["5", "A"]]
FILES = {
    "workbooks/autumn/statistics/figures.xlsx": build_workbook({"Sheet 1": STATISTICS}),
    "workbooks/autumn/roster/roster.xlsx": build_workbook(
        {
            "scratch": [[RawCell("n", "<v>no number</v>")]],
            "Routes": [route + stage for route, stage in zip(ROSTER, STAGES)],
        }
    ),
    "workbooks/phase2/statistics/old park/figures.xlsx": build_workbook(
        {"Sheet 1": STATISTICS}
    ),
    "workbooks/phase2/roster/roster.xlsx": build_workbook(
        {"notes": [], "route roster_v2": ROSTER}
    ),
    "stage_exceptions.csv": b"Route code,Stage\na,4: Hill\n",
    "pilot_strata.csv": b"Stage,Stratum\nHill,A\nFerry,A\nGate,NA\n",
    "stage_files/phase3/north.csv": b"branch_code,strata\n07,A\n7,A\n",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    for relative_path, content in FILES.items():
        (raw_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (raw_dir / relative_path).write_bytes(content)
    return str(raw_dir)


def test_wave_is_priced_from_workbook_directories(spark, data_dir):
    payments_df = runs.flat_phase_from_workbooks(spark, data_dir).select(
        "stage", "route_code_2", "payment_value"
    )
    assert_same_rows(payments_df, [("Hill", "a", 14000.0)])


def test_stages_are_randomized_from_csv_files(spark, data_dir):
    assert_same_rows(
        runs.run_trial(spark, data_dir, phases=["phase1"]),
        [("phase1", "treatment_groups", 3)],
    )
    groups_df = randomization.stage_files_randomize(spark, data_dir).select(
        "phase", "group"
    )
    assert_same_rows(groups_df, [("phase3", "Treatment"), ("phase3", "Control")])


def test_missing_table_error_includes_table_name(spark, data_dir):
    with pytest.raises(FileNotFoundError, match="no table departures"):
        read_table(spark, data_dir, "departures")


def test_supports_custom_wave_and_sheet_names(spark, data_dir, tmp_path):
    wave = Wave("autumn", FLAT, sheets={"Routes": "route_roster"})
    stages = waves.trial_from_workbooks(
        spark, data_dir, str(tmp_path), waves=[wave]
    ).toArrow()
    costs = stages.select(["phase", "branch_code", "hourly_cost"])
    assert_same_rows(costs, [("autumn", "4", 14e3), ("autumn", "5", 0.0)])
    assert sorted(stages["group"].to_pylist()) == ["Control", "Treatment"]
    assert len(list(tmp_path.glob("autumn/*/_SUCCESS"))) == 5
    with pytest.raises(ValueError, match="cannot name"):
        Wave("../tables", FLAT)


def test_rejects_csv_files_with_reordered_or_missing_headers(spark, tmp_path):
    table_dir = tmp_path / "pilot_strata.csv"
    table_dir.mkdir()
    (table_dir / "a.csv").write_text("stage,stratum,\nHill,A,\n")
    assert_same_rows(read_table(spark, str(tmp_path), "pilot_strata"), [("Hill", "A")])
    (table_dir / "b.csv").write_text("stratum,stage,\nB,Gate,\n")
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_table(spark, str(tmp_path), "pilot_strata").collect()
    (tmp_path / "stage_exceptions.csv").write_text("stage\nHill\n")
    with pytest.raises(ValueError, match="missing.*route_code"):
        read_table(spark, str(tmp_path), "stage_exceptions")


def test_csv_is_split_across_partitions_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "pilot_strata.csv").write_text(
        "stage,stratum\n" + "".join(f'"s,{n}",A\n' for n in range(500))
    )
    with configured(
        spark, {MULTILINE_CSV_SETTING: False, "spark.sql.files.maxPartitionBytes": 1000}
    ):
        table = (
            read_table(spark, str(tmp_path), "pilot_strata")
            .selectExpr("stage", "spark_partition_id()")
            .toArrow()
        )
    assert (
        sorted(table[0].to_pylist()) == sorted(f"s,{n}" for n in range(500))
        and len(table[1].unique()) > 3
    )


@pytest.mark.parametrize(
    ("target", "n_listings"),
    [("target_freq double", 1), ("Target_Freq double", 2), ("target_freq float", 2)],
)
def test_parquet_files_are_listed_once_when_schema_matches(
    spark, tmp_path, monkeypatch, target, n_listings
):
    source_df = make_dataframe(
        spark,
        [(1, 7.5, "a", "asked")],
        f"spare int, {target}, route_code string, reason string",
    )
    source_df.write.parquet(
        f"{tmp_path}/target_overrides.parquet", partitionBy="reason"
    )
    listed_paths = []
    original_read = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, path: listed_paths.append(path) or original_read(reader, path),
    )
    expected_df = make_dataframe(
        spark,
        [("a", 7.5, "asked")],
        "route_code string, target_freq double, reason string",
    )
    assert_same_rows(read_table(spark, str(tmp_path), "target_overrides"), expected_df)
    assert len(listed_paths) == n_listings
