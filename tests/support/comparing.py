"""Helpers for comparing Spark results with expected rows and with the library's reference SQL run in DuckDB."""

import math
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from orderloom.sql_catalog import resolve_build_order, stated_tables


@cache
def _connect_duckdb(raw_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(raw_dir).glob("raw_*.parquet"):
        connection.execute(f"CREATE TABLE {path.stem} AS FROM '{path}'")
    return connection


def run_reference_sql(raw_dir: str, name: str) -> pa.Table:
    """Build a table and its dependencies in DuckDB from their SQL files and return the table."""
    connection = _connect_duckdb(raw_dir)
    for table_name in resolve_build_order(name):
        connection.execute(
            f"CREATE TABLE IF NOT EXISTS {table_name} AS {stated_tables()[table_name]}"
        )
    return connection.sql(f"FROM {name}").to_arrow_table()


def to_tuples(table: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*[column.to_pylist() for column in table.columns], strict=True))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order. Doubles may differ by a relative 1e-9 or an absolute ``tolerance``."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        return exact_values, [
            f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
        return left == right

    actual = sorted(to_tuples(actual), key=sort_key)
    expected = sorted(to_tuples(expected), key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        differences = [
            pair
            for pair in zip(actual_row, expected_row, strict=True)
            if not values_match(*pair)
        ]
        assert not differences, f"{differences} differ in {actual_row}"


def assert_same_table(
    actual: DataFrame | pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, data types and rows match."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual_table, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} instead of {expected_schema}"
    assert_same_rows(actual_table, expected, tolerance)


def assert_row_values(actual: DataFrame, expected: dict) -> None:
    """Assert a single row with the expected column values. Even tiny probabilities must match to 7 digits."""
    (row,) = actual.select(*expected).collect()
    for name, value in expected.items():
        expected_value = (
            pytest.approx(value, rel=1e-7, abs=1e-300)
            if isinstance(row[name], float)
            else value
        )
        assert row[name] == expected_value, f"{name} is {row[name]} instead of {value}"
