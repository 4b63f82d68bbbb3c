"""Assertions that compare job output with expected rows or reference SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.small_tables import COLUMNS

_SQL_TYPES = {"int": "INTEGER", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = sorted(collect_rows(df), key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the result of ``sql`` on the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in COLUMNS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        result = conn.execute(sql)
        expected_schema = [(name, str(dtype)) for name, dtype, *_ in result.description]
        expected = result.fetchall()
    assert [
        (name, _to_sql_type(dtype)) for name, dtype in df.dtypes
    ] == expected_schema, expected_schema
    assert_rows(df, expected)


def _to_sql_type(dtype: str) -> str:
    if dtype.startswith("array<"):
        return _to_sql_type(dtype[6:-1]) + "[]"
    return _SQL_TYPES.get(dtype, dtype.upper())


def _row_sort_key(row: Sequence) -> tuple[str, str]:
    exact_values = [
        None if isinstance(value, (float, list)) else value for value in row
    ]
    return repr(exact_values), repr(tuple(row))


def _is_close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-7, abs_tol=1e-9)
    return got == wanted
