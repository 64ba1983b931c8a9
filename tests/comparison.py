"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet table in `source_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples of Python values."""
    columns = (table.toArrow() if isinstance(table, DataFrame) else table).columns
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order. Doubles are compared with a tolerance, all other values exactly."""
    actual_rows = rows_of(actual) if isinstance(actual, DataFrame) else list(actual)
    expected_rows = list(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    float_indices = {
        index
        for row in actual_rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: Sequence) -> list:
        exact_values = [
            value for index, value in enumerate(row) if index not in float_indices
        ]
        rounded_values = [
            None if row[index] is None else round(float(row[index]), 7)
            for index in sorted(float_indices)
        ]
        return [(value is None, value) for value in exact_values + rounded_values]

    def values_match(index: int, actual_value: object, expected_value: object) -> bool:
        if (
            index in float_indices
            and actual_value is not None
            and isinstance(expected_value, (int, float, Decimal))
        ):
            return math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-7
            )
        return actual_value == expected_value

    for actual_row, expected_row in zip(
        sorted(actual_rows, key=sort_key), sorted(expected_rows, key=sort_key)
    ):
        assert all(
            values_match(i, *pair)
            for i, pair in enumerate(zip(actual_row, expected_row, strict=True))
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that `actual` has the same columns and rows as the DuckDB query run over `source_dir`."""
    expected = run_sql(sql, source_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, rows_of(expected))
