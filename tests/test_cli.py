"""Tests for the CLI and the job catalog."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seatwise.catalog import discover_jobs
from seatwise.cli import main
from tests.support import assert_same_rows, read_csv_output, run_crosscheck_query


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_writes_output_files_and_saves_result(spark, odd_data, tmp_path):
    main(
        [
            "run",
            "pilot_randomize",
            "--data",
            odd_data,
            "--out",
            f"{tmp_path}/a",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert_same_rows(
        pq.read_table(tmp_path / "result"),
        run_crosscheck_query("pilot_randomize", odd_data),
    )
    main(
        [
            "run",
            "pilot_randomize",
            "--data",
            odd_data,
            "--out",
            f"{tmp_path}/b",
            "--seed",
            "1",
        ]
    )
    first, second = (
        read_csv_output(tmp_path / run / "phase1/treatment_groups") for run in "ab"
    )
    assert {row["stage"]: row["group"] for row in first} != {
        row["stage"]: row["group"] for row in second
    }


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["no_such_job"], "there is no job"),
        (["window_parse", "--seed", "1"], "takes no seed"),
        (["pilot_randomize"], "say where with --out"),
        (["paid_seats", "--capacity", "0"], "must be positive"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", "anywhere"])
    assert complaint in capsys.readouterr().err


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"| `{name}` |" not in readme] == []
