"""Read and write Parquet tables, in full or by phase partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from seatwise.sources.folders import (
    partition_folder,
    require_safe_overwrite,
    write_folder,
)
from seatwise.workspace import materialize

# Spark writes both values to the null partition, so neither would round-trip.
UNSTORABLE_PHASES = ("", "__HIVE_DEFAULT_PARTITION__")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back. ``options`` are passed to Spark's Parquet writer."""
    write_folder(df, path, partition_by=partition_by, **options)
    return read_stored(df.sparkSession, path, df.schema)


def replace_phase(df: DataFrame, path: str, phase: str) -> None:
    """Overwrite one phase partition with the matching rows of ``df``, leaving other partitions unchanged.

    Dynamic partition overwrite stages the new rows before deleting the old ones, so a failed write leaves the partition
    intact. It would keep the old rows if there are no new ones, so in that case the folder is overwritten directly.
    Any phase name not in ``UNSTORABLE_PHASES`` is allowed, including ``2025:a`` and ``a/b``.
    """
    if phase in (None, *UNSTORABLE_PHASES):
        raise ValueError(f"{phase!r} cannot name a stored phase")
    phase_df = materialize(df.filter(col("phase") == phase))
    folder = f"{path}/{partition_folder('phase', phase)}"
    if phase_df.isEmpty():
        write_folder(phase_df.drop("phase"), folder)
    else:
        require_safe_overwrite(df.sparkSession, folder)
        phase_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            path, "overwrite", "phase"
        )


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with its columns in schema order. Filters on partition columns use partition pruning."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)
