"""Ingestion jobs for the workbooks and CSV files uploaded by field offices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seatwise.sources import workbooks
from seatwise.sources.outputs import OutputFolder
from seatwise.sources.stage_lists import infer_column_types, scan_stage_lists
from seatwise.sources.tables import read_table
from seatwise.workspace import materialize

# Sheets that contain routes and their fares, lengths or headways; None selects each workbook's first sheet.
ROUTE_SHEETS = ("route roster", "phase 3 route list", None)
ROUTE_COLUMNS = "branch_code string, route_code string, route_fare double, route_length double, p75 double"


def workbook_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw header in each uploaded sheet to its unique snake_case column name."""
    return workbooks.header_cells(
        workbooks.unpack_uploads(
            read_table(spark, data_dir, "workbooks"), headers_only=True
        )
    )


def workbook_sheet_read(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheets: Sequence[str | None] = ROUTE_SHEETS,
    columns: str = ROUTE_COLUMNS,
) -> DataFrame:
    """Read the selected columns and sheets from every current workbook, and report files with a missing sheet.

    ``request`` holds the requested sheet name, or ``first``. Each workbook is opened once for all requests.
    """
    result = workbooks.read_sheets(
        read_table(spark, data_dir, "workbooks"), columns, sheets
    )
    rows_df, errors_df = (df.fillna({"request": "first"}) for df in result)
    OutputFolder(spark, out_dir).report(errors_df, "unread_sheets")
    return rows_df


def workbook_stats_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the first sheet of every current statistics workbook into one typed table, and report invalid files.

    Each row includes its source ``file_id`` and ``sheet_row``.
    """
    return workbooks.statistics_rows(
        _load_and_check_blocks(spark, data_dir, workbooks.STATISTICS, out_dir)
    ).drop("file_path")


def workbook_roster_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the roster sheets of every current workbook in long format, and report invalid files.

    Return one row per non-empty cell, with its string value and normalized column name.
    """
    return workbooks.roster_cells(
        _load_and_check_blocks(spark, data_dir, workbooks.ROSTER, out_dir)
    )


def _load_and_check_blocks(
    spark: SparkSession, data_dir: str, kind: str, out_dir: str | None
) -> DataFrame:
    blocks_df = materialize(
        workbooks.unpack_latest_uploads(
            read_table(spark, data_dir, "workbooks"), col("kind") == kind
        )
    )
    OutputFolder(spark, out_dir).report(
        workbooks.faulty_uploads(blocks_df), f"faulty_{kind}_workbooks"
    )
    return blocks_df


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's status, so field offices can see which are valid, superseded or need resubmitting.

    ``status`` is the first of superseded, unreadable, missing_sheet, missing_column and ok that applies, and
    ``missing`` lists the missing sheets or columns.
    """
    uploads_df = read_table(spark, data_dir, "workbooks")
    latest_ids_df = workbooks.latest_file_ids(uploads_df)
    superseded_df = uploads_df.join(latest_ids_df, "file_id", "left_anti").select(
        "file_id", "file_path", lit("superseded").alias("status")
    )
    checked_df = workbooks.check_uploads(
        workbooks.unpack_uploads(uploads_df, latest_ids_df, workbooks.required_sheets())
    )
    return checked_df.drop("problem").unionByName(
        superseded_df, allowMissingColumns=True
    )


def stage_csv_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read all hand-edited CSV stage lists into one table, and report their malformed records.

    All values are read as strings, so codes such as ``007`` keep their leading zeros.
    """
    stages_df, malformed_df = scan_stage_lists(
        read_table(spark, data_dir, "stage_files")
    )
    OutputFolder(spark, out_dir).report(malformed_df, "malformed_records")
    return stages_df


def stage_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each stage file, to expose codes that could be mistaken for numbers."""
    files_df = read_table(spark, data_dir, "stage_files")
    return infer_column_types(files_df, scan_stage_lists(files_df).accepted)
