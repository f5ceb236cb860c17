"""Shared test assertions and utilities."""

import time
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order that is insensitive to floating-point noise."""
    return _sort_rows(tuple(row.values()) for row in rows(df))


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows grouped by key, sorted by ``rank`` if that column is present."""
    groups = defaultdict(list)
    for row in sorted(rows(df), key=lambda row: row.get("rank", 0)):
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def assert_rows_equal(df: DataFrame, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, ignoring order. Floats are compared within ``tolerance``, other values exactly."""

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=tolerance, abs=tolerance, nan_ok=True)
            if isinstance(value, float)
            else value
        )

    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or actual_row == tuple(
            map(approx_if_float, expected_row)
        )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows decoded by the Parquet reader. The plan must have a single scan and no shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns
        for file in Path(folder).rglob("*")
        if file.is_file()
    }


@contextmanager
def assert_no_large_shuffle_files_left(
    spark: SparkSession, size: int
) -> Iterator[None]:
    """Fail if the block leaves a shuffle file larger than ``size`` bytes, allowing for Spark's asynchronous cleanup."""
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(folder.toString()) for folder in disk_manager.localDirs()]

    def find_large_files() -> set[Path]:
        try:
            return {
                file
                for path in local_dirs
                for file in path.glob("*/shuffle_*.data")
                if file.stat().st_size > size
            }
        except FileNotFoundError:
            return find_large_files()

    existing_files = find_large_files()
    yield
    deadline = time.monotonic() + 5
    while find_large_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not find_large_files() - existing_files


def open_database(folder: str) -> duckdb.DuckDBPyConnection:
    database = duckdb.connect()
    for file in Path(folder).glob("*.parquet"):
        database.execute(
            f"CREATE VIEW {file.stem} AS SELECT * FROM read_parquet('{file}')"
        )
    return database


def assert_matches_sql(
    df: DataFrame, database: duckdb.DuckDBPyConnection, sql: str
) -> None:
    expected = database.sql(sql)
    assert df.columns == expected.columns
    assert_rows_equal(df, expected.fetchall())


def _sort_rows(records) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [value for value in row if not isinstance(value, float)]
        return repr(non_float_values), [
            f"{value:.6f}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, records), key=sort_key)
