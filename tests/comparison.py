"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view over each Parquet file in ``folder``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for file in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def sql_records(folder: str | Path, sql: str) -> list[dict]:
    """Run ``sql`` in DuckDB over the tables in ``folder`` and return the rows as dictionaries."""
    return connect_duckdb(folder).sql(sql).to_arrow_table().to_pylist()


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as sorted tuples."""
    table = df.toArrow() if isinstance(df, DataFrame) else df
    return _sort_rows(zip(*table.to_pydict().values()))


def assert_rows(df: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order: floats within 1e-9, all other values exactly."""
    actual_rows = collect_sorted_tuples(df)
    expected_rows = _sort_rows(map(tuple, expected))
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, folder: str | Path, sql: str) -> None:
    """Assert that the schema and rows match the result of ``sql`` over the tables in ``folder``."""
    actual = df.toArrow()
    expected = connect_duckdb(folder).sql(sql).to_arrow_table()
    assert _layout(actual) == _layout(
        expected
    ), f"{_layout(actual)} != {_layout(expected)}"
    assert_rows(actual, collect_sorted_tuples(expected))


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``folder``, in nanoseconds."""
    files = (path for path in Path(folder).rglob("*.parquet") if path.is_file())
    return {file: file.stat().st_mtime_ns for file in files}


def _layout(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
