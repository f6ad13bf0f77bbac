"""Helpers for comparing Spark results with reference SQL evaluated by DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}
SPARK_TYPES |= {"bigint[]": "array<bigint>", "varchar[]": "array<string>"}


def sql_relation(source_dir: str | Path, sql: str):
    """Return a DuckDB relation for ``sql`` over the Parquet tables in ``source_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(source_dir).glob("*.parquet"):
        if table_path.stem in sql:
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
    return connection.sql(sql)


def fetch_sql_rows(source_dir: str | Path, sql: str) -> list[tuple]:
    return sql_relation(source_dir, sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, source_dir: str | Path, sql: str) -> None:
    """Assert that column names, order, types and rows match the SQL result, ignoring row order."""
    expected = sql_relation(source_dir, sql)
    expected_types = [
        SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types)), (
        actual_df.dtypes,
        expected.types,
    )
    assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, comparing floats within a small tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value:.6g}" if isinstance(value, float) else str(value) for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
