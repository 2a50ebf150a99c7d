"""Helpers for comparing query results with expected rows and DuckDB reference queries."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def collect_dicts(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with timestamps normalized to UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in arrow_table.to_pylist()
    ]


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps normalized to UTC."""
    return [tuple(row.values()) for row in collect_dicts(table)]


def sorted_offsets(records: DataFrame) -> list[int]:
    """Return the sorted message offsets, including duplicates."""
    return sorted(row.msg_offset for row in records.collect())


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of an input table without using Spark."""
    return collect_dicts(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(one) is type(other) and one == other


def assert_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    rows = collect_tuples(actual) if isinstance(actual, DataFrame) else actual
    for row, expected_row in zip(
        sorted(rows, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(rows) == len(expected), f"{len(rows)} rows, expected {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the input tables registered as views."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that a result has the same columns and rows as a DuckDB query."""
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert_rows(collect_tuples(actual), collect_tuples(expected))


def list_data_files(directory: Path) -> set[Path]:
    """Recursively list the part files in a directory, skipping empty Parquet files."""
    files = directory.rglob("part-*")
    return {
        path
        for path in files
        if path.suffix != ".parquet" or pq.read_metadata(path).num_rows
    }
