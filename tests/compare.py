"""Helpers for comparing query results across engines, ignoring row order."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from fractions import Fraction
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | Iterable[dict]) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def collect_rows_by_key(result: DataFrame | Iterable[dict], key: str = "id") -> dict:
    """Collect rows into a dictionary indexed by the ``key`` column, which must be unique."""
    rows = collect_rows(result)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def collect_sorted_column(result: DataFrame | Iterable[dict], column: str) -> list:
    """Return the values of a column in ascending order, nulls last."""
    return sorted(
        (row[column] for row in collect_rows(result)),
        key=lambda value: (value is None, value),
    )


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def run_sql(snapshot_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against a snapshot and return the rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(snapshot_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a small tolerance."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _approx_equal(
            actual_row, expected_row
        ), f"of {len(actual)} and {len(expected)} rows, the first to differ:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def assert_approx_percentile(
    value: int,
    values: Sequence[int],
    percentile: int,
    rank_tolerance: Fraction = Fraction(1, 2),
) -> None:
    """Assert that ``value`` is the given percentile of ``values``, within ``rank_tolerance`` percentage points of rank."""
    sorted_values = sorted(values)
    min_rank, max_rank = (
        math.ceil((percentile + offset) * len(sorted_values) / 100)
        for offset in (-rank_tolerance, rank_tolerance)
    )
    assert sorted_values[min_rank - 1] <= value <= sorted_values[max_rank - 1]


def _sort_key(value) -> str:
    if isinstance(value, dict):
        return str([_sort_key(value[name]) for name in sorted(value)])
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return f"{value:.6g}" if isinstance(value, float) else repr(value)


def _approx_equal(actual, expected) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _approx_equal(actual[name], expected[name]) for name in actual
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
