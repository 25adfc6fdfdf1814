"""Read and write the field team's CSV dialect: a header row, ``NA`` for null and minimal quoting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from seatwise.functions.numbers import format_plain_decimal
from seatwise.functions.text import MISSING, clean_cell
from seatwise.operators.columns import clean_names, named
from seatwise.sources.folders import Reader, to_source_path, write_folder

# Records may contain line breaks, so files are not splittable. Cap the file size to keep each read task small.
MAX_RECORDS_PER_FILE = 100_000

# The quantifiers are possessive: matching takes linear time and constant stack on cells of any length.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = r"^\x{FEFF}"


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with CSV part files that have headers, optionally sorted ascending with nulls last.

    Whole numbers are written without a trailing ``.0``. The string ``NA`` is quoted to distinguish it from null.
    """
    if order_by:
        df = df.orderBy(*[named(name).asc_nulls_last() for name in order_by])
    write_folder(
        df.select(*[_encode_cell(field) for field in df.schema]),
        path,
        "csv",
        header=True,
        escape='"',
        lineSep="\n",
        nullValue="",
        emptyValue=f'"{MISSING}"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        # The writer quotes a first field that starts with the comment character. Use a comma, which is quoted anyway.
        comment=",",
        maxRecordsPerFile=MAX_RECORDS_PER_FILE,
    )


def _encode_cell(field: StructField) -> Column:
    """Encode a column for Spark's CSV writer, which can force quotes only on its ``emptyValue``.

    As a workaround, three special values are remapped: null to the string ``NA``, the string ``NA`` to the
    empty string, and the empty string to null.
    """
    value = named(field.name)
    if isinstance(field.dataType, StringType):
        encoded = (
            when(value.isNull(), MISSING)
            .when(value == MISSING, "")
            .when(value != "", value)
        )
    else:
        text = (
            format_plain_decimal(value)
            if isinstance(field.dataType, DoubleType)
            else value.cast("string")
        )
        encoded = coalesce(text, lit(MISSING))
    return encoded.alias(field.name)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    headers: Mapping[str, str] | None = None,
    *,
    complete: bool = False,
    multiline: bool = True,
    reader: Reader | None = None,
) -> DataFrame:
    """Read CSV files that share a header. Values are trimmed; empty values and ``NA`` become null.

    Columns in ``schema`` are matched by normalized header, or through the name-to-header mapping in ``headers``.
    Missing columns are null, or raise an error if ``complete`` is set. Values that fail to cast become null. Without
    a schema, types are inferred from all rows. The read fails if headers differ between files.

    With ``multiline``, quoted values may contain line breaks, but each file is read by one task. Otherwise files are split.
    """
    if schema is None:
        trim_options = {
            "ignoreLeadingWhiteSpace": True,
            "ignoreTrailingWhiteSpace": True,
        }
        df = _read_with_header_check(
            spark,
            path,
            reader,
            multiLine=multiline,
            inferSchema=True,
            nullValue=MISSING,
            **trim_options,
        )
        return df.withColumns(
            {
                name: clean_cell(named(name))
                for name, dtype in df.dtypes
                if dtype == "string"
            }
        )
    renames = {header: name for name, header in (headers or {}).items()}
    raw_df = clean_names(
        _read_with_header_check(
            spark, path, reader, multiLine=multiline
        ).withColumnsRenamed(renames)
    )
    if complete and (
        missing_columns := [name for name in schema.names if name not in raw_df.columns]
    ):
        raise ValueError(
            f"Input columns are missing from {path}: {', '.join(missing_columns)}"
        )

    def parse_column(field: StructField) -> Column:
        text = clean_cell(field.name) if field.name in raw_df.columns else lit(None)
        return text.try_cast(field.dataType).alias(field.name)

    return raw_df.select(*[parse_column(field) for field in schema])


def _read_with_header_check(
    spark: SparkSession, path: str, reader: Reader | None, **options
) -> DataFrame:
    """Read CSV files and validate that their headers match. By default, Spark matches columns by position only."""
    options |= {"header": True, "escape": '"'}
    source_path = to_source_path(spark, path)
    inferred = spark.read.csv(path, **options).schema
    # Spark generates a name for an unnamed last column, which would not match any file's header.
    default_name = f"_c{len(inferred) - 1}"
    expected = StructType(
        [
            StructField(
                "" if field.name == default_name else field.name, field.dataType
            )
            for field in inferred
        ]
    )
    is_single_file = source_path != path
    return (
        (reader or spark.read)
        .csv(source_path, expected, enforceSchema=is_single_file, **options)
        .toDF(*inferred.names)
    )


def split_records(files_df: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one row per data ``record``, with the file's ``header`` fields.

    Unlike Spark's CSV source, this supports a different header in each file and preserves the raw text.
    """
    records = regexp_extract_all(
        regexp_replace("content", _BYTE_ORDER_MARK, ""), lit(_RECORD), 0
    )
    return (
        files_df.withColumn("records", records)
        .withColumn("header", transform(split_fields(get("records", 0)), unquote))
        .withColumn("record", explode(F.slice("records", 2, array_size("records"))))
        .drop("content", "records")
    )


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = regexp_replace(field, r'^"((?:[^"]++|"")*+)"', "$1")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw text of every data ``record`` written by ``write_csv``."""
    return split_records(spark.read.text(path, wholetext=True).toDF("content")).select(
        "record"
    )


def count_records(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Count the data records, as ``n_rows``, in each ``folder`` written by ``write_csv``."""
    files_df = spark.read.text(list(folders), wholetext=True)
    folder = regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
    record_count = (regexp_count("value", lit(_RECORD)) - 1).alias("records")
    return (
        files_df.select(folder, record_count)
        .groupBy("folder")
        .agg(F.sum("records").alias("n_rows"))
    )


def read_verbatim(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output losslessly, preserving whitespace, empty strings and the string ``NA``."""

    def parse_column(position: int, field: StructField) -> Column:
        cell = get("fields", position)
        return (
            when(cell != MISSING, unquote(cell)).cast(field.dataType).alias(field.name)
        )

    fields_df = read_records(spark, path).select(
        split_fields(col("record")).alias("fields")
    )
    return fields_df.select(
        *[parse_column(position, field) for position, field in enumerate(schema)]
    )
