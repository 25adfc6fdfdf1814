"""Tests for shared storage and table durability across failures, retries and partition overwrites."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit, raise_error

from seatwise import workspace
from seatwise.sources.batch_table import (
    BatchTable,
    appended,
    replaced,
    summed,
    upserted,
)
from seatwise.sources.folders import partition_folder, write_folder
from seatwise.sources.parquet import read_stored, replace_phase
from tests.support import assert_same_rows, get_file_mtimes, make_dataframe

ROW_SCHEMA = "key string, n long"


def make_stub_session(master: str, shared_folder: str | None = None) -> SimpleNamespace:
    """Return a SparkSession stub with only the attributes needed to resolve the shared folder."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={workspace.SHARED_FOLDER_SETTING: shared_folder}
    )


def test_cluster_requires_shared_folder_config():
    assert (
        workspace.get_shared_folder(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert Path(workspace.get_shared_folder(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_stub_session("yarn"))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


@pytest.mark.parametrize(
    ("fold", "expected"),
    [
        (
            appended,
            [("a", 0), ("a", 1), ("a", 2), ("a", 3), ("a", 4), (None, 7), (None, 8)],
        ),
        (upserted(["key"]), [("a", 4), (None, 8)]),
        (replaced(["key"]), [("a", 4), (None, 8)]),
        (summed(["key"], ["n"]), [("a", 10), (None, 15)]),
    ],
    ids=["appended", "upserted", "replaced", "summed"],
)
def test_batches_merge_consistently_across_snapshots(spark, tmp_path, fold, expected):
    table = BatchTable(spark, str(tmp_path), ROW_SCHEMA, fold, "key", snapshot_every=2)
    assert table.read().isEmpty()
    for batch_id in range(5):
        table.write(
            make_dataframe(
                spark,
                [("a", batch_id)] + [(None, 7 + batch_id)] * (batch_id < 2),
                ROW_SCHEMA,
            ),
            batch_id,
        )
    assert_same_rows(table.read(), expected)
    input_files = table.read(
        only=make_dataframe(spark, [("a",)], "key string")
    ).inputFiles()
    batch_ids = {
        int(Path(file).parents[1].name.partition("-")[0]) for file in input_files
    }
    assert (batch_ids, len(input_files)) == (
        ({0, 1, 2, 3, 4}, 5) if fold is appended else ({4}, 2)
    )
    assert_same_rows(
        table.read(before=1, only=make_dataframe(spark, [(None,)], "key string")),
        [(None, 7)],
    )
    required_dirs = {
        Path(file).parent.parts[-2:]
        for file in table.read().inputFiles() + table.read(before=4).inputFiles()
    }
    superseded_dirs = {Path(folder).parts[-2:] for folder in table.superseded()}
    assert not superseded_dirs & required_dirs and bool(superseded_dirs) == (
        fold is not appended
    )


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), ROW_SCHEMA)
    table.write(make_dataframe(spark, [("a", 1)], ROW_SCHEMA), 0)
    with pytest.raises(PySparkException):
        table.write(
            spark.range(4).select(
                raise_error("stop").cast("string").alias("key"), lit(1).alias("n")
            ),
            1,
        )
    table.write(make_dataframe(spark, [("again", 1)], ROW_SCHEMA), 0)
    table.write(make_dataframe(spark, [("unfinished", 1)], ROW_SCHEMA), 1)
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert_same_rows(table.read(), [("a", 1)])
    table.write(make_dataframe(spark, [("b", 2)], ROW_SCHEMA), 1)
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    with pytest.raises(ValueError, match="partitioned in another way"):
        BatchTable(spark, str(tmp_path), ROW_SCHEMA, range_by="n").write(
            make_dataframe(spark, [("c", 3)], ROW_SCHEMA), 2
        )


def test_replace_phase_leaves_other_partitions_unchanged(spark, tmp_path):
    rows = [("p", ""), ("p", None), ("p", " x "), ("p", " x "), ("q", "old")]
    df = make_dataframe(spark, rows, "phase string, text string")
    for phase in ("p", "q"):
        replace_phase(df, str(tmp_path), phase)
    mtimes_before = get_file_mtimes(tmp_path / "phase=p")
    replace_phase(df.limit(0), str(tmp_path), "q")
    assert get_file_mtimes(tmp_path / "phase=p") == mtimes_before
    assert_same_rows(read_stored(spark, str(tmp_path), df.schema), rows[:4])
    # Verify partition pruning: the read would fail if it opened this corrupt file in the other partition.
    (tmp_path / "phase=q" / "broken.parquet").write_text("not a table")
    assert (
        read_stored(spark, str(tmp_path), df.schema).filter("phase = 'p'").count() == 4
    )


@pytest.mark.parametrize("phase", ["2025:a", "a/b", "é 50%3A*"])
def test_empty_overwrite_clears_partition_with_escaped_name(spark, tmp_path, phase):
    df = make_dataframe(
        spark, [(phase, "old"), ("a", "kept")], "phase string, text string"
    )
    for name in (phase, "a"):
        replace_phase(df, str(tmp_path), name)
    assert_same_rows(read_stored(spark, str(tmp_path), df.schema), df)
    replace_phase(df.limit(0), str(tmp_path), phase)
    assert_same_rows(read_stored(spark, str(tmp_path), df.schema), [("a", "kept")])
    assert len(list(tmp_path.glob("phase=*"))) == 2


def test_partition_folder_matches_spark_escaping(spark, tmp_path):
    names = ["".join(map(chr, range(start, start + 20))) for start in range(1, 140, 20)]
    df = make_dataframe(spark, [(name, 1) for name in names], "phase string, n long")
    df.write.parquet(str(tmp_path / "table"), partitionBy="phase")
    assert {folder.name for folder in tmp_path.glob("table/phase*")} == {
        partition_folder("phase", n) for n in names
    }
    with pytest.raises(ValueError, match="cannot name a stored phase"):
        replace_phase(df, str(tmp_path / "table"), "")


def test_failed_overwrite_preserves_existing_partition(spark, tmp_path):
    df = make_dataframe(spark, [("p", "old")], "phase string, text string")
    replace_phase(df, str(tmp_path), "p")
    failing_df = spark.range(4).selectExpr(
        "'p' AS phase", "string(raise_error('stop')) AS text"
    )
    unwritable_df = df.withColumn("text", expr("make_interval(1)"))
    for replacement_df in (failing_df, unwritable_df):
        with pytest.raises(PySparkException):
            replace_phase(replacement_df, str(tmp_path), "p")
        assert_same_rows(read_stored(spark, str(tmp_path), df.schema), [("p", "old")])


def test_write_folder_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    notes_file = tmp_path / "notes.txt"
    notes_file.write_text("keep me")
    for path in (tmp_path, notes_file):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_folder(spark.range(3), str(path))
    assert notes_file.read_text() == "keep me"
