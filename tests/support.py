"""Helpers for building small inputs and comparing tables."""

import csv
import io
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seatwise import crosscheck
from seatwise.sources.schemas import INPUT_SCHEMAS


def make_dataframe(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, using Arrow so that reading it needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the input tables as Parquet and return the directory. Omitted columns are null; omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    assert set(tables) <= set(INPUT_SCHEMAS)
    for name, schema in INPUT_SCHEMAS.items():
        rows = list(tables.get(name, ()))
        assert all(set(row) <= set(schema.names) for row in rows)
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_csv_output(output_dir: Path) -> list[dict[str, str]]:
    """Read the records from CSV part files in stored order, using Python's `csv` module."""
    contents = [part.read_bytes().decode() for part in sorted(output_dir.glob("*.csv"))]
    return [
        row
        for text in contents
        for row in csv.DictReader(io.StringIO(text, newline=""))
    ]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def run_crosscheck_query(name: str, data_dir: str) -> pa.Table:
    """Run the named cross-check query in DuckDB."""
    return run_sql(crosscheck.build_statement(name), data_dir)


def collect_sorted_rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect all rows as sorted tuples, rounding floats in the sort key so precision errors do not affect the order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*[column.to_pylist() for column in table.columns])

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            repr(value) if not isinstance(value, float) else "" for value in row
        ]
        return non_float_key, [
            f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
        ]

    return sorted(table, key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates. Two tables must also share column names, order and types."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    if isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names, (
            actual.schema.names,
            expected.schema.names,
        )
        assert actual.schema.types == expected.schema.types, (
            actual.schema.types,
            expected.schema.types,
        )
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
