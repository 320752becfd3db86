"""Helpers for comparing Spark results with expected rows or DuckDB, and inspecting query plans."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.sources.tables import SCHEMAS


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def assert_same_rows(actual: DataFrame, expected) -> None:
    """Assert that a DataFrame matches a DuckDB relation's schema and rows, ignoring row order."""
    actual_table = actual.toArrow()
    expected_table = pa.table(expected)
    assert _column_types(actual_table) == _column_types(
        expected_table
    ), f"{_column_types(actual_table)} != {_column_types(expected_table)}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, expected {expected_table.num_rows}"
    for got, wanted in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table), strict=True
    ):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, with nulls first."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values: dict[str, str]):
    """Set Spark session config values within the context and unset them on exit."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
