"""Compare query results against DuckDB, ignoring row order and allowing a floating-point tolerance."""

import datetime
import math
from pathlib import Path

import duckdb

from shelfcast.sources.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
                )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(actual_rows: list[dict], expected_rows: list[dict]) -> None:
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual, expected in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        assert list(actual) == list(
            expected
        ), f"columns {list(actual)} instead of {list(expected)}"
        mismatches = {
            col: (actual[col], expected[col])
            for col in actual
            if not _values_match(actual[col], expected[col])
        }
        assert not mismatches, f"{mismatches} in {actual}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and _to_utc(actual) == _to_utc(expected)


def _to_utc(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: dict) -> tuple:
    """Sort by non-float values first, so floating-point error cannot reorder rows that have a key."""
    exact_values = [
        "" if isinstance(value, float) else repr(_to_utc(value))
        for value in row.values()
    ]
    return exact_values, [
        f"{value + 0.0:.6f}" for value in row.values() if isinstance(value, float)
    ]
