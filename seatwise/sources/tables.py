"""Read input tables from a data directory.

Each table is read from the Parquet file or directory ``<name>.parquet``. If that does not exist, the raw files
maintained by the field offices are read instead::

    <name>.csv                          any flat table, with headers in any style and order
    workbooks/<phase>/<kind>/**.xlsx    where the kind is roster or statistics
    stage_files/<phase>/**.csv
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import split, substring_index
from pyspark.sql.types import StructType

from seatwise.sources.csv_files import read_csv
from seatwise.sources.folders import Reader, to_source_path, exists
from seatwise.sources.schemas import INPUT_SCHEMAS
from seatwise.sources.stage_lists import read_stage_folder
from seatwise.sources.workbooks import ROSTER, STATISTICS, read_workbook_folder

# Set to false if no field contains a line break, so Spark can split a large CSV file across tasks.
MULTILINE_CSV_SETTING = "spark.seatwise.csv.multiLine"
UPLOADED_TABLES = ("workbooks", "stage_files")


def table_path(data_dir: str, name: str, suffix: str = ".parquet") -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}{suffix}"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | None = None,
    reader: Reader | None = None,
) -> DataFrame:
    """Read an input table with its declared schema, as a stream if ``reader`` is ``spark.readStream``.

    Raises if a declared column is missing. Spark would otherwise fill it with nulls, causing a job to overwrite valid
    outputs with empty ones.
    """
    schema = schema or INPUT_SCHEMAS[name]
    reader = reader or spark.read
    path = _resolve_table_path(spark, data_dir, name)
    if path.endswith(".parquet"):
        if (stored_df := _read_with_stored_schema(spark, path)) is not None:
            require_columns(name, stored_df.columns, schema)
            # Reuse the DataFrame to avoid listing the table's files a second time.
            if isinstance(reader, DataFrameReader) and _field_signatures(
                schema
            ) <= _field_signatures(stored_df.schema):
                return stored_df.select(*schema.names)
        return (
            reader.schema(schema)
            .parquet(to_source_path(spark, path))
            .select(*schema.names)
        )
    if path.endswith(".csv"):
        multiline = spark.conf.get(MULTILINE_CSV_SETTING, "true").lower() != "false"
        return read_csv(
            spark, path, schema, complete=True, multiline=multiline, reader=reader
        )
    path_parts = split(substring_index("_metadata.file_path", f"/{name}/", -1), "/")
    if name == "stage_files":
        return read_stage_folder(spark, f"{path}/*/*", path_parts[0], reader)
    return read_workbook_folder(
        spark,
        f"{path}/*/{{{ROSTER},{STATISTICS}}}",
        path_parts[0],
        path_parts[1],
        reader,
    )


def require_columns(name: str, columns: list[str], schema: StructType) -> None:
    """Raise ``ValueError`` if any column in ``schema`` is missing from ``columns``."""
    if missing_cols := [
        f"{name}.{column}"
        for column in schema.names
        if column not in map(str.lower, columns)
    ]:
        raise ValueError(f"Input columns are missing: {', '.join(missing_cols)}")


def table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List a table's current data files, one row per file."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(_resolve_table_path(spark, data_dir, name))
    )


def _resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    for suffix in (".parquet", "" if name in UPLOADED_TABLES else ".csv"):
        if exists(spark, path := table_path(data_dir, name, suffix)):
            return path
    raise FileNotFoundError(f"{data_dir} holds no table {name}")


def _read_with_stored_schema(spark: SparkSession, path: str) -> DataFrame | None:
    """Read Parquet with its stored schema, including partition columns. Return None if there are no data files."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def _field_signatures(schema: StructType) -> set[str]:
    return {field.simpleString() for field in schema}
