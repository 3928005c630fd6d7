"""Test helpers for comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.definitions import build_sql_definition


def run_reference_sql(name: str, source: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the tables in `source`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(source).glob("*.parquet"):
            # Parquet statistics exclude NaN, so DuckDB would otherwise assume the data contains none.
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}', can_have_nan = true)"
            )
        return connection.sql(build_sql_definition(name)).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table | Iterable[Sequence[Any]]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def _sort_key(row: tuple) -> list:
    """Sort by non-float values first so that floating-point error does not reorder rows."""
    exact_values = [
        v.timestamp() if isinstance(v, datetime) else v
        for v in row
        if not isinstance(v, float)
    ]
    return [
        repr(exact_values),
        [f"{value:.9g}" if isinstance(value, float) else "" for value in row],
    ]


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(actual: Any, expected: Any) -> None:
    """Assert that both inputs have the same rows in any order, comparing floats with a tolerance."""
    actual, expected = (
        sorted(to_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def assert_matches_reference_sql(result_df: DataFrame, name: str, source: str) -> None:
    """Assert that `result_df` has the same column names, types and rows as the reference SQL result."""
    actual = result_df.toArrow()
    expected = run_reference_sql(name, source)
    assert _column_types(actual) == _column_types(expected)
    assert_rows_equal(actual, expected)
