"""Helpers for comparing results as multisets of rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

Row = Mapping[str, Any]


def collect_rows(df: DataFrame) -> list[dict[str, Any]]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_rows(selected_df)), key=_sort_key
    )


def run_sql(sql: str, data_dir: str) -> list[dict[str, Any]]:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | Iterable[Row], expected: Iterable[Row]
) -> None:
    """Assert that rows match on the columns in `expected`, ignoring order and float rounding error."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    columns = list(expected[0]) if expected else []
    actual_sorted, expected_sorted = (
        sorted((tuple(row[name] for name in columns) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_sorted, expected_sorted):
        if actual_row != expected_row and not all(
            map(_close, actual_row, expected_row)
        ):
            assert dict(zip(columns, actual_row)) == dict(zip(columns, expected_row))
    assert len(actual_sorted) == len(expected_sorted)


def _close(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_key(value: Any) -> tuple:
    if isinstance(value, (list, tuple)):
        return (2, tuple(map(_sort_key, value)))
    if value is None:
        return (0,)
    return (1,) if value != value else (2, value)
