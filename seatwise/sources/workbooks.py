"""Read uploaded XLSX workbooks into DataFrames.

Files are unpacked in parallel into *blocks*, each containing up to 1,000 rows of one sheet along with that sheet's
headers. Downstream steps are projections over the blocks, so matching cells to headers needs no shuffle. Only the
sheets that a job needs are parsed, so errors in other sheets are not detected.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from seatwise.design import ROSTER_SHEETS
from seatwise.functions import headers
from seatwise.functions.aggregates import sum_or_zero
from seatwise.functions.numbers import to_number
from seatwise.functions.text import MISSING
from seatwise.operators import ValidationResult
from seatwise.operators.skew import apply_bloom_filter
from seatwise.sources import xlsx
from seatwise.sources.folders import Reader
from seatwise.sources.schemas import (
    INPUT_SCHEMAS,
    STATISTICS_SHEET_SCHEMA,
    input_schema,
)
from seatwise.workspace import materialize, repartition_across_cores

# Pickle the parsing modules by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(headers)

STATISTICS = "statistics"
ROSTER = "roster"

UPLOAD_COLUMNS = ("file_id", "phase", "kind", "file_path")
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Maps phase -> roster sheet name -> input table name.
RosterSheets = Mapping[str, Mapping[str, str]]


def read_workbook_folder(
    spark: SparkSession,
    path: str,
    phase: str | Column = "",
    kind: str | Column = "",
    reader: Reader | None = None,
) -> DataFrame:
    """Read the XLSX files under a directory or glob into the ``workbooks`` schema."""
    reader = reader or spark.read
    files_df = reader.load(
        path,
        "binaryFile",
        BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter="*.xlsx",
    )
    return files_df.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        lit(phase).alias("phase"),
        lit(kind).alias("kind"),
        col("path").alias("file_path"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    )


def latest_file_ids(uploads_df: DataFrame) -> DataFrame:
    """Return the ``file_id`` of the latest upload for each path, using file metadata only."""
    latest_id = max_by("file_id", struct("modified_at", "file_id"))
    return (
        uploads_df.groupBy("file_path")
        .agg(latest_id.alias("file_id"))
        .select("file_id")
    )


def read_sheet(
    uploads_df: DataFrame, schema: StructType | str, sheet: str | None = None
) -> ValidationResult:
    """Read the named sheet (the first by default) from the latest workbook at each path into one DataFrame.

    Files that are unreadable or lack the sheet are rejected. Each non-empty row includes its ``file_id``, ``sheet`` and
    ``sheet_row``. Columns in ``schema`` are matched by normalized header, and missing columns are null. Numeric columns
    also accept plain numbers stored as text.
    """
    return ValidationResult(
        *[df.drop("request") for df in read_sheets(uploads_df, schema, [sheet])]
    )


def read_sheets(
    uploads_df: DataFrame, schema: StructType | str, sheets: Sequence[str | None]
) -> ValidationResult:
    """Read multiple sheets in one pass, following the same rules as ``read_sheet``.

    Both outputs start with a ``request`` column: the requested sheet name, or null for the first sheet. Each workbook
    is shuffled and opened once, and a sheet that matches two requests is parsed once. A corrupt sheet fails only the
    requests that match it. Repeated requests are deduplicated.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    requests = lit(list(dict.fromkeys(sheets))).cast("array<string>")
    unpacked_df = materialize(
        unpack_uploads(
            uploads_df, latest_file_ids(uploads_df), requests, faults_by_sheet=True
        )
    )
    blocks_df = unpacked_df.withColumn("request", explode(requests))
    is_match = expr("IF(request IS NULL, sheet_no <=> 1, sheet <=> request)")
    # An error with a null sheet applies to the whole file.
    error = F.max(when(is_match | isnull("sheet"), col("problem"))).alias("problem")
    status_df = blocks_df.groupBy("request", "file_id", "file_path").agg(
        bool_or(is_match).alias("found"), error
    )
    reason = (
        when(isnotnull("problem"), "unreadable")
        .when(~col("found"), "missing_sheet")
        .alias("reason")
    )
    lineage_cols = ("request", "file_id", "sheet", "sheet_row")
    return ValidationResult(
        accepted=sheet_table(
            blocks_df.where(is_match), schema, origin=lineage_cols, numbers_in_text=True
        ),
        rejected=status_df.select(
            "request", "file_id", "file_path", reason, "problem"
        ).where(isnotnull("reason")),
    )


def unpack_latest_uploads(
    uploads_df: DataFrame, condition: Column, rosters: RosterSheets = ROSTER_SHEETS
) -> DataFrame:
    """Unpack the required sheets of each path's latest upload if it matches ``condition``.

    There is no fallback to older uploads.
    """
    return unpack_uploads(
        uploads_df.where(condition),
        latest_file_ids(uploads_df),
        required_sheets(rosters),
    )


def required_sheets(rosters: RosterSheets = ROSTER_SHEETS) -> Column:
    """Return the sheets to read from an upload: the first sheet for statistics, or the phase's sheets for a roster."""
    return when(col("kind") == STATISTICS, array(lit(None))).otherwise(
        _roster_sheets(rosters)
    )


def unpack_uploads(
    uploads_df: DataFrame,
    file_ids_df: DataFrame | None = None,
    sheets: Column | None = None,
    *,
    headers_only: bool = False,
    faults_by_sheet: bool = False,
) -> DataFrame:
    """Unpack uploads into blocks, optionally restricted to ``file_ids_df``, which must be unique on ``file_id``.

    ``sheets`` is an array of sheet names to parse (all by default), where null means the first sheet. An unreadable
    file produces a single block with the error in ``problem``. With ``faults_by_sheet``, so does an unreadable sheet.
    """
    # The Bloom filter drops most unneeded files at scan time. A single shuffle of the rest then covers
    # load balancing, deduplication and the join.
    files_df = (
        uploads_df
        if file_ids_df is None
        else apply_bloom_filter(uploads_df, file_ids_df, ["file_id"])
    )
    files_df = repartition_across_cores(files_df, "file_id").dropDuplicates(["file_id"])
    if file_ids_df is not None:
        files_df = files_df.join(file_ids_df, "file_id")
    schema = StructType(
        files_df.select(*UPLOAD_COLUMNS).schema.fields
        + StructType.fromDDL(xlsx.BLOCK_SCHEMA).fields
    )
    arrow_schema = to_arrow_schema(schema)
    unpack = xlsx.unpack

    def unpack_file(upload: dict, content: bytes) -> list[pa.RecordBatch]:
        def to_record_batch(block: dict) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([upload | block], arrow_schema)

        return unpack(
            content, upload["sheets"], headers_only, to_record_batch, faults_by_sheet
        )

    def unpack_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for upload, content in zip(
                batch.drop_columns("content").to_pylist(), batch["content"]
            ):
                yield from unpack_file(upload, content.as_py())

    requested_sheets = lit(sheets).cast("array<string>").alias("sheets")
    return files_df.select(*UPLOAD_COLUMNS, requested_sheets, "content").mapInArrow(
        unpack_files, schema
    )


def sheet_table(
    blocks_df: DataFrame,
    schema: StructType,
    *,
    origin: Sequence[str] = ("file_path", "file_id", "sheet_row", "phase"),
    exact_headers: bool = False,
    numbers_in_text: bool = False,
) -> DataFrame:
    """Explode blocks into non-empty rows, with the ``origin`` lineage columns followed by the ``schema`` columns.

    Columns are matched by normalized name, or by raw header with ``exact_headers``. Missing columns are null, as are
    cells in a numeric column that do not contain a valid number of that type.
    """
    header_col = "headers" if exact_headers else "names"
    positions = transform(
        lit(schema.names),
        lambda name: (array_position(header_col, name) - 1).cast("int"),
    )
    block_cols = [name for name in origin if name != "sheet_row"]
    rows_df = blocks_df.select(
        *block_cols, "rows", positions.alias("positions")
    ).select(*block_cols, "positions", inline(_non_empty_rows()))

    def extract_column(index: int, field: StructField) -> Column:
        position = get("positions", index)
        cell = get("cells", position)
        is_number = get("is_number", position)
        if isinstance(field.dataType, StringType):
            return when(cell != MISSING, cell).alias(field.name)
        if numbers_in_text:
            is_number |= to_number(cell).isNotNull()
        return when(is_number, cell.try_cast(field.dataType)).alias(field.name)

    return rows_df.select(
        *origin, *[extract_column(index, field) for index, field in enumerate(schema)]
    )


def statistics_rows(blocks_df: DataFrame) -> DataFrame:
    """Extract the first sheet of each statistics workbook, using the ``hourly_stats`` column types."""
    return sheet_table(
        blocks_df.where(_is_statistics_sheet()),
        STATISTICS_SHEET_SCHEMA,
        exact_headers=True,
    )


def input_tables(
    blocks_df: DataFrame,
    phase: str,
    rosters: RosterSheets = ROSTER_SHEETS,
    linked_mergers: bool = False,
    origin: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Extract the input tables from one wave's workbooks, keyed by table name, with any ``origin`` lineage columns.

    With ``linked_mergers``, the route list includes the merged route code and name, which are null if a sheet has none.
    """
    blocks_df = blocks_df.where(col("phase") == phase)
    tables = {
        "hourly_stats": statistics_rows(blocks_df).select(
            *origin, *INPUT_SCHEMAS["hourly_stats"].names
        )
    }
    for sheet, table_name in rosters[phase].items():
        schema = input_schema(table_name, linked_mergers)
        tables[table_name] = sheet_table(
            blocks_df.where(_is_roster_sheet(phase, sheet)), schema, origin=origin
        )
    return tables


def header_cells(blocks_df: DataFrame) -> DataFrame:
    """Return one row per header cell, with its position and normalized column name."""
    cells = posexplode(arrays_zip("headers", "names")).alias("position", "cell")
    return (
        blocks_df.where("block_no = 0")
        .select("file_id", "sheet", cells)
        .where("cell.headers IS NOT NULL")
        .selectExpr(
            "file_id",
            "sheet",
            "position + 1 AS column_no",
            "cell.headers AS header",
            "cell.names AS column_name",
        )
    )


def roster_cells(blocks_df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell in the roster sheets, skipping columns without a header."""
    return (
        blocks_df.where(array_contains(_roster_sheets(ROSTER_SHEETS), col("sheet")))
        .select("file_id", "sheet", "names", inline("rows"))
        .selectExpr(
            "file_id",
            "sheet",
            "sheet_row",
            "inline(arrays_zip(names, cells)) AS (column_name, cell_text)",
        )
        .where(isnotnull("column_name") & (col("cell_text") != MISSING))
    )


def check_uploads(
    blocks_df: DataFrame, rosters: RosterSheets = ROSTER_SHEETS
) -> DataFrame:
    """Validate each unpacked file and report its status, missing sheets or columns, row count and any read error."""
    missing_cols = when(
        _is_statistics_sheet(),
        array_except(lit(STATISTICS_SHEET_SCHEMA.names), "headers"),
    )
    for phase, sheets in rosters.items():
        for sheet, table_name in sheets.items():
            missing_names = array_except(lit(INPUT_SCHEMAS[table_name].names), "names")
            missing_cols = missing_cols.when(
                _is_roster_sheet(phase, sheet), missing_names
            )
    is_required = isnotnull("absent_columns")
    status_df = (
        blocks_df.withColumn("absent_columns", missing_cols)
        .groupBy(*UPLOAD_COLUMNS)
        .agg(
            F.max("problem").alias("problem"),
            collect_set(when(is_required, col("sheet"))).alias("sheets"),
            array_distinct(flatten(collect_set("absent_columns"))).alias(
                "absent_columns"
            ),
            sum_or_zero(when(is_required, size(_non_empty_rows()))).alias("n_rows"),
        )
        .withColumn("absent_sheets", array_except(_roster_sheets(rosters), "sheets"))
        .withColumn(
            "status",
            when(isnotnull("problem"), "unreadable")
            .when(size("absent_sheets") > 0, "missing_sheet")
            .when(size("absent_columns") > 0, "missing_column")
            .otherwise("ok"),
        )
    )
    status = col("status")
    missing_names = when(status == "missing_sheet", col("absent_sheets")).when(
        status == "missing_column", col("absent_columns")
    )
    return status_df.select(
        "file_id",
        "file_path",
        "status",
        array_join(sort_array(missing_names), ",").alias("missing"),
        when(status.isin("missing_column", "ok"), col("n_rows")).alias("n_rows"),
        "problem",
    )


def faulty_uploads(
    blocks_df: DataFrame, rosters: RosterSheets = ROSTER_SHEETS
) -> DataFrame:
    """Return the ``check_uploads`` rows for files that failed validation and should be re-uploaded."""
    return check_uploads(blocks_df, rosters).where("status != 'ok'")


def _non_empty_rows() -> Column:
    return F.filter(
        "rows", lambda row: exists(row["cells"], lambda cell: cell != MISSING)
    )


def _is_statistics_sheet() -> Column:
    return (col("kind") == STATISTICS) & (col("sheet_no") == 1)


def _is_roster_sheet(phase: str, sheet: str) -> Column:
    return (col("kind") == ROSTER) & (col("phase") == phase) & (col("sheet") == sheet)


def _roster_sheets(rosters: RosterSheets) -> Column:
    """Return an upload's required sheet names. Statistics workbooks have none, as their sheet is read by position."""
    phase_cases = [
        when((col("kind") == ROSTER) & (col("phase") == phase), lit(list(sheets)))
        for phase, sheets in rosters.items()
    ]
    return coalesce(*phase_cases, array())
