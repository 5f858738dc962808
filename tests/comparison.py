"""Helpers for comparing Spark results against DuckDB."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from kerbside.sql_forms import complete, get_equivalent_sql


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
    return connection


def run_sql(data_dir, statement: str):
    """Run a statement, which may reference the library's SQL files, and return a pandas DataFrame."""
    return connect(data_dir).sql(complete(statement)).df()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as naive UTC datetimes."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return _sort_rows(zip(*columns))


def assert_matches_sql(query, result: DataFrame, data_dir) -> None:
    """Assert that a query's result matches that of its equivalent SQL in DuckDB."""
    expected = connect(data_dir).sql(get_equivalent_sql(query))
    assert result.columns == expected.columns
    assert_same_rows(collect_sorted_rows(result), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that two lists contain the same rows in any order, with a tolerance for floating-point summation error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [
            (value is None, round(value, 5) if isinstance(value, float) else value)
            for value in row
        ]

    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    normalized_rows = (tuple(map(strip_timezone, row)) for row in rows)
    return sorted(normalized_rows, key=sort_key)
