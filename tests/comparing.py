"""Helpers for comparing a DataFrame with expected rows or the result of a DuckDB query."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, converting timestamps to naive UTC."""
    return sort_rows(tuple(map(_to_naive_utc, row)) for row in df.collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float values first, so that floating-point error does not change the order."""

    def sort_key(row: Sequence) -> tuple:
        non_float_key = repr(
            [None if isinstance(value, float) else value for value in row]
        )
        return non_float_key, [
            (value is None, value or 0.0)
            for value in row
            if value is None or isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order, with a tolerance for floats."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"got  {got}\nwant {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def connect_duckdb(landing_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each feed in the landing directory."""
    connection = duckdb.connect(config={"threads": 2})
    connection.sql("SET TimeZone = 'UTC'")
    for feed_path in Path(landing_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {feed_path.stem} AS FROM '{feed_path / '*.parquet' if feed_path.is_dir() else feed_path}'"
        )
    return connection


def assert_matches_sql(df: DataFrame, landing_dir: str | Path, query: str) -> None:
    """Assert that the DataFrame's columns, types and rows match a DuckDB query over the landed feeds."""
    with connect_duckdb(landing_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"got {df.dtypes}"
        assert_rows_equal(df, expected.fetchall())


def _to_naive_utc(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _values_equal(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want
