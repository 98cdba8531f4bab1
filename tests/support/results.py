"""Helpers for running SQL statements and comparing results as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from chartveil.sources.schemas import DECLARED_TABLES
from chartveil.statements import load_statement

Rows = Sequence[Mapping]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def query_extract(source: Path, sql: str) -> list[dict]:
    """Run SQL in DuckDB over the tables of an extract."""
    with duckdb.connect() as conn:
        for name in DECLARED_TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
        result = conn.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def run_statement(source: Path, name: str) -> list[dict]:
    """Run the named SQL statement from the library and return its rows."""
    return query_extract(source, load_statement(name))


def column(rows: Iterable[Mapping], name: str) -> list:
    return [row[name] for row in rows]


def select_columns(rows: Iterable[Mapping], *names: str) -> list[dict]:
    return [{name: row[name] for name in names} for row in rows]


def drop_columns(rows: Iterable[Mapping], *names: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in names}
        for row in rows
    ]


def unshift_dates(rows: Iterable[Mapping], exclude: Sequence[str] = ()) -> list[dict]:
    """Subtract each row's ``date_shift`` from all date columns not in ``exclude``."""

    def unshift_value(row: Mapping, name: str) -> object:
        is_shifted = isinstance(row[name], date) and name not in exclude
        return (
            row[name] - timedelta(days=row["date_shift"]) if is_shifted else row[name]
        )

    return [{name: unshift_value(row, name) for name in row} for row in rows]


def assert_same_rows(actual: DataFrame | Rows, expected: Rows) -> None:
    """Assert that rows match in any order, including duplicates. Only floats have a tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }


def assert_consecutive(numbers: Sequence[int], start: int) -> None:
    assert sorted(numbers) == list(range(start, start + len(numbers)))


def assert_one_to_one(rows: Rows, left: str, right: str) -> None:
    pairs = {(row[left], row[right]) for row in rows}
    assert len(pairs) == len(set(column(rows, left))) == len(set(column(rows, right)))


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def _sort_key(row: Mapping) -> tuple:
    values = [row[name] for name in sorted(row)]
    floats = [value for value in values if isinstance(value, float)]
    non_float_key = [
        "float" if isinstance(value, float) else repr(value) for value in values
    ]
    return non_float_key, [
        (True, 0.0) if math.isnan(value) else (False, value) for value in floats
    ]


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )
