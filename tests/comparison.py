"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_duckdb_query(folder: str | Path, sql: str) -> list[tuple]:
    """Run `sql` in DuckDB against the tables in `folder` and return all rows."""
    with connect(folder) as connection:
        return connection.sql(sql).fetchall()


def sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values (nulls first) and then by floats."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0,) if v is None else (1,) if isinstance(v, float) else (2, v) for v in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or _rows_approx_equal(
            row, expected_row
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that column names, types and rows match DuckDB's result for `sql` on `folder`."""
    with connect(folder) as connection:
        expected = connection.sql(sql)
        types = [str(dtype).lower() for dtype in expected.types]
        schema = [
            (name, _SPARK_TYPES.get(t, t)) for name, t in zip(expected.columns, types)
        ]
        assert actual.dtypes == schema, f"{actual.dtypes} is not {schema}"
        assert_same_rows(actual, expected.fetchall())


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if {type(a), type(b)} == {float}
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
