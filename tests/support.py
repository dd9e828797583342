"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BASE_TIME = datetime(2024, 3, 4, 8, tzinfo=timezone.utc)


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes, seconds=seconds)


def get_sample_tables_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def connect_duckdb(tables_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect(config={"threads": 4})
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(tables_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps in UTC regardless of the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first, so that floating-point error can't reorder rows."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0, 0) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        float_key = [
            f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
        ]
        return exact_key, float_key

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sort_rows(expected)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _rows_match(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(actual_rows)} rows for {len(expected_rows)}; found, wanted: {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unpaired: {(actual_rows[len(expected_rows) :] + expected_rows[len(actual_rows) :])[0]}"


def assert_matches_sql(found: pa.Table, sql: str, tables_dir: str | Path) -> None:
    """Assert that the column names, types and rows match the result of running the SQL in DuckDB."""
    expected = connect_duckdb(tables_dir).sql(sql).to_arrow_table()
    assert found.column_names == expected.column_names
    assert list(map(_normalize_type_name, found.schema.types)) == list(
        map(_normalize_type_name, expected.schema.types)
    )
    assert_rows_equal(found, collect_sorted_rows(expected))


def snapshot_files(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configs, restoring them on exit."""
    original_conf = spark.conf.getAll
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in values:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


def _normalize_type_name(column: pa.DataType) -> str:
    if pa.types.is_timestamp(column):
        return "instant" if column.tz else "local time"
    return str(column).removeprefix("large_")


def _rows_match(found: tuple, wanted: tuple) -> bool:
    return len(found) == len(wanted) and all(map(_values_match, found, wanted))


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
