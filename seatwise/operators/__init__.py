"""DataFrame-to-DataFrame transformations that neither read sources nor write outputs.

Most are lazy. Those that reuse a DataFrame checkpoint it, and those that need a group's size trigger a count.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import StructType


class ValidationResult(NamedTuple):
    """Valid rows, and rejected rows with a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def create_phase_placeholders(spark: SparkSession, phases: Sequence[str]) -> DataFrame:
    """Create one row per ``phase``. Union these before aggregating so that phases without data stay in the report."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(phases))).alias("phase")
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    nulls = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*nulls).filter(lit(False))
