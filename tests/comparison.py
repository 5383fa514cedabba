"""Test helpers for running DuckDB queries on a data directory and comparing result sets."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from crowdtone.schemas import TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str) -> list[dict[str, Any]]:
    """Run a SQL statement in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(files).to_view(table)
        return connection.sql(statement).to_arrow_table().to_pylist()


def collect_dicts(df: DataFrame) -> list[dict[str, Any]]:
    """Collect a DataFrame as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point errors."""

    def sort_key(row: Mapping) -> list[str]:
        return [repr(value) for value in row.values() if not isinstance(value, float)]

    def values_match(left: Any, right: Any) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return type(left) is type(right) and left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        matches = list(actual_row) == list(expected_row) and all(
            map(values_match, actual_row.values(), expected_row.values())
        )
        assert (
            matches
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def read_text_output(folder: Path) -> str:
    """Read and concatenate the part files of a Spark text output."""
    return b"".join(
        path.read_bytes() for path in sorted(folder.glob("part-*"))
    ).decode()
