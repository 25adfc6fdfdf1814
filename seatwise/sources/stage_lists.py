"""Read manually edited CSV stage lists, whose headers vary from file to file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    size,
    try_element_at,
    when,
    xxhash64,
)

from seatwise.functions.text import clean_cell
from seatwise.operators import ValidationResult
from seatwise.operators.joins import join_on
from seatwise.sources.csv_files import split_fields, split_records, unquote
from seatwise.sources.folders import Reader
from seatwise.workspace import materialize, repartition_across_cores

# Accepted header names for each column, in order of precedence.
HEADER_ALIASES = {
    "taxi_park": ("taxi_park", "park_name"),
    "stage": ("stage",),
    "branch_code": ("branch_code",),
    "strata": ("strata", "stratum"),
}

# Matches values that are safe to parse as numbers. Excludes values like "007", which would lose leading zeros.
_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"


def read_stage_folder(
    spark: SparkSession, path: str, phase: str | Column, reader: Reader | None = None
) -> DataFrame:
    """Read the CSV files under a directory or glob into the ``stage_files`` schema."""
    return (
        (reader or spark.read)
        .text(path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv")
        .select(
            xxhash64("_metadata.file_path").alias("file_id"),
            lit(phase).alias("phase"),
            "_metadata.file_path",
            col("value").alias("content"),
        )
    )


def scan_stage_lists(files_df: DataFrame) -> ValidationResult:
    """Parse stage lists into string columns, rejecting records whose field count differs from the header's."""
    # Repartition when there are fewer input files than cores, so the file count does not limit parallelism.
    if (
        len(files_df.inputFiles())
        < files_df.sparkSession.sparkContext.defaultParallelism
    ):
        files_df = repartition_across_cores(files_df, "file_id")
    records_df = split_records(files_df).withColumn(
        "fields", split_fields(col("record"))
    )
    field_count_diff = size("fields") - size("header")

    def extract_field(aliases: tuple[str, ...]) -> Column:
        positions = [nullifzero(array_position("header", alias)) for alias in aliases]
        return clean_cell(
            unquote(try_element_at("fields", coalesce(*positions).cast("int")))
        )

    value_cols = [
        extract_field(aliases).alias(name) for name, aliases in HEADER_ALIASES.items()
    ]
    reason = (
        when(field_count_diff > 0, "too_many_fields")
        .when(field_count_diff < 0, "too_few_fields")
        .alias("reason")
    )
    diagnostic_cols = [
        when(field_count_diff != 0, col(name)).alias(name)
        for name in ("file_path", "record")
    ]
    parsed_df = materialize(
        records_df.select("file_id", "phase", *value_cols, *diagnostic_cols, reason)
    )
    return ValidationResult(
        accepted=parsed_df.filter(isnull("reason")).select(
            "file_id", "phase", *HEADER_ALIASES
        ),
        rejected=parsed_df.filter(isnotnull("reason")).select(
            "file_id", "file_path", "record", "reason"
        ),
    )


def infer_column_types(files_df: DataFrame, stages_df: DataFrame) -> DataFrame:
    """Infer each column's type per file, alongside the type inferred across the whole phase."""

    def infer_type(n_values: Column, n_numbers: Column) -> Column:
        return (
            when(n_values == 0, "empty")
            .when(n_values == n_numbers, "number")
            .otherwise("text")
        )

    # Add one placeholder row per file so that files without records still appear in the result.
    rows_df = stages_df.withColumn("is_record", lit(True)).unionByName(
        files_df.select("file_id", "phase", lit(False).alias("is_record")),
        allowMissingColumns=True,
    )
    file_stats_df = materialize(
        rows_df.unpivot(
            ["file_id", "phase", "is_record"],
            list(HEADER_ALIASES),
            "column_name",
            "cell",
        )
        .groupBy("phase", "file_id", "column_name")
        .agg(
            count("cell").alias("n_values"),
            count_if(col("is_record") & isnull("cell")).alias("n_missing"),
            count_if(col("cell").rlike(_NUMBER)).alias("n_numbers"),
        )
    )
    phase_types_df = file_stats_df.groupBy("phase", "column_name").agg(
        infer_type(F.sum("n_values"), F.sum("n_numbers")).alias("phase_type")
    )
    file_type = infer_type(col("n_values"), col("n_numbers")).alias("file_type")
    return join_on(file_stats_df, phase_types_df, ["phase", "column_name"]).select(
        "file_id", "column_name", "n_values", "n_missing", file_type, "phase_type"
    )
