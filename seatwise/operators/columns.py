"""Column utilities for tables with manually entered headers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from seatwise.functions.headers import make_unique_names


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with exactly this name."""
    return col(quoted(name))


def clean_names(df: DataFrame) -> DataFrame:
    """Give all columns unique snake_case names."""
    return df.toDF(*make_unique_names(df.columns))


def move_to_front(df: DataFrame, leading_cols: Sequence[str]) -> DataFrame:
    """Move ``leading_cols`` to the front, preserving the order of the remaining columns."""
    return df.select(
        *map(
            quoted,
            [*leading_cols, *[name for name in df.columns if name not in leading_cols]],
        )
    )
