"""Layout of a job's output folder.

<root>/<phase>/<name>/   published CSV files
<root>/tables/<name>/    Parquet tables
<root>/reports/<name>/   rejected rows and audits, as Parquet
<root>/streams/<name>/   checkpoints and tables of a streaming job
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seatwise.sources.csv_files import write_csv
from seatwise.sources.folders import list_committed_folders, write_folder
from seatwise.sources.parquet import write_table
from seatwise.workspace import new_folder

# Display headers for three columns in the published hourly files.
DISPLAY_HEADERS = {
    "start_hour": "Time (start hour)",
    "n_obs": "Number of observations",
    "oaf": "Observed average frequency (oaf)",
}


class OutputFolder:
    """Builds paths for and writes the outputs of one run. ``root`` defaults to a new folder in shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_folder(spark)

    def path(self, *parts: str) -> str:
        """Build a path under the root."""
        return "/".join((self.root, *parts))

    def table_path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return self.path("tables", name)

    def stream(self, name: str) -> "OutputFolder":
        """Return the subfolder for a streaming job's checkpoints and tables."""
        return OutputFolder(self.spark, self.path("streams", name))

    def finished(self, *parts: str) -> list[str]:
        """List the names of the committed outputs in a subfolder."""
        return list_committed_folders(self.spark, self.path(*parts))

    def publish(
        self, df: DataFrame, phase: str, name: str, order_by: Sequence[str] = ()
    ) -> None:
        """Write a CSV output for a phase, overwriting any previous version."""
        write_csv(
            df.withColumnsRenamed(DISPLAY_HEADERS), self.path(phase, name), order_by
        )

    def store(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = (), **options
    ) -> DataFrame:
        """Overwrite a table and read it back. ``options`` are passed to Spark's Parquet writer."""
        return write_table(df, self.table_path(name), partition_by, **options)

    def report(self, df: DataFrame, *parts: str) -> None:
        """Write a report, overwriting any previous version."""
        write_folder(df, self.path("reports", *parts))
