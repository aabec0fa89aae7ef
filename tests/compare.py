"""Helpers for comparing job output with a reference SQL query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from staywatch.sources.readers import source_path
from staywatch.sources.schemas import SCHEMAS


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run SQL in an in-process DuckDB with each source table registered as a view of the same name."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source_path(folder, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    assert_same_table(result.toArrow(), run_sql(sql, folder))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding errors."""
    assert _describe_schema(actual) == _describe_schema(
        expected
    ), f"{_describe_schema(actual)} is not {_describe_schema(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _describe_schema(table: pa.Table) -> list[str]:
    return [
        (
            f"{name} list<{dtype.value_type}>"
            if pa.types.is_list(dtype)
            else f"{name} {dtype}"
        )
        for name, dtype in zip(table.column_names, table.schema.types)
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10)
    return a == b
