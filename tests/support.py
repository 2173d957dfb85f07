"""Helpers for building small tables and comparing results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farecraft.schemas import TableSpec


def to_arrow_table(table_spec: TableSpec, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the spec's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(table_spec.ddl))
    )


def create_df(
    spark: SparkSession, table_spec: TableSpec, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table_spec, rows), table_spec.ddl)


def write_table(data_dir: Path, table_spec: TableSpec, rows: list[dict]) -> None:
    pq.write_table(
        to_arrow_table(table_spec, rows), data_dir / f"{table_spec.name}.parquet"
    )


def read_rows(data_dir: str | Path, table_spec: TableSpec) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_spec.name}.parquet").to_pylist()


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in the directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{pattern}'")
        return pa.table(connection.sql(query))


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot misalign rows."""
    exact_values = [None if isinstance(value, float) else value for value in row]
    return repr(exact_values), [
        f"{value + 0.0:.8e}" for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def to_sorted_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Convert a result to a list of tuples in deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(_normalize_value, result), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, and that column names match if both sides have them."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
