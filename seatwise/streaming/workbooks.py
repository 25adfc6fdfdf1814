"""Incremental updates to the statistics table from the stream of uploaded workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull, lit
from pyspark.sql.types import StructType

from seatwise.functions.aggregates import sum_or_zero
from seatwise.operators.versions import latest_row
from seatwise.sources import workbooks
from seatwise.sources.batch_table import BatchTable, replaced, upserted
from seatwise.sources.outputs import OutputFolder
from seatwise.sources.schemas import STATISTICS_SHEET_SCHEMA
from seatwise.streaming.feeds import backfill
from seatwise.workspace import materialize, run_concurrently

LATEST_UPLOADS_SCHEMA = "file_path string, file_id long, modified_at timestamp_ntz"
UPLOAD_ERRORS_SCHEMA = "file_id long, file_path string, status string, missing string, n_rows long, problem string"
ROW_LINEAGE_SCHEMA = "file_path string, file_id long, sheet_row int, phase string"


class LiveStatistics:
    """Rows from the latest statistics workbook for each path. Uploads that are stale on arrival are never parsed."""

    source = "workbooks"

    def __init__(self, out: OutputFolder) -> None:
        self.out = out
        schema = StructType(
            StructType.fromDDL(ROW_LINEAGE_SCHEMA).fields
            + STATISTICS_SHEET_SCHEMA.fields
        )
        key = "file_path"
        self.rows = BatchTable(
            out.spark, out.table_path("hourly_stats"), schema, replaced([key]), key
        )
        self.uploads = BatchTable(
            out.spark,
            out.table_path("uploads"),
            LATEST_UPLOADS_SCHEMA,
            upserted([key]),
            key,
        )
        self.faults = BatchTable(
            out.spark, out.path("reports", "faulty_workbooks"), UPLOAD_ERRORS_SCHEMA
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Overwrite each path's rows with those of its latest upload, and report invalid files."""
        existing = self.uploads.read(before=batch_id, only=batch.select("file_path"))
        candidates = existing.withColumn("is_known", lit(True)).union(
            batch.select(*existing.columns, lit(False))
        )
        latest = latest_row(
            candidates, ["file_path"], ["modified_at", "file_id", "is_known"]
        )
        self.uploads.write(latest.filter("NOT is_known"), batch_id)
        new_uploads = self.uploads.written_by(batch_id)
        statistics = batch.filter(col("kind") == workbooks.STATISTICS)
        first_sheets = workbooks.unpack_uploads(
            statistics, new_uploads.select("file_id"), workbooks.required_sheets()
        )
        blocks = materialize(first_sheets)
        # Add a tombstone (null sheet_row) per new upload, so that even an unreadable file replaces the previous rows.
        rows = workbooks.statistics_rows(blocks).unionByName(
            new_uploads, allowMissingColumns=True
        )
        run_concurrently(
            self.out.spark,
            lambda: self.rows.write(rows, batch_id),
            lambda: self.faults.write(workbooks.faulty_uploads(blocks), batch_id),
        )

    def read(self) -> DataFrame:
        """Return the current statistics, with the source file and sheet row of each record."""
        return self.rows.read().filter(isnotnull("sheet_row"))


def stream_workbook_arrivals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load statistics workbooks as they are uploaded, and summarize the resulting table by file and route.

    A newer upload replaces all rows for its path, even if it is unreadable and yields no rows.
    """
    rows = backfill(
        LiveStatistics(OutputFolder(spark, out_dir).stream("workbook_statistics")),
        data_dir,
    )
    return rows.groupBy("file_path", "route_code", "file_id").agg(
        count("*").alias("n_rows"),
        sum_or_zero("n").alias("n_obs"),
        avg("mean").alias("mean_headway"),
    )
