"""Helpers for querying input tables with DuckDB and comparing results regardless of row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.sources import schemas


def run_sql(query: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.INPUT_SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(name)
        return connection.sql(query).to_arrow_table()


def _sort_rows(table: pa.Table) -> list[dict]:
    """Sort rows by non-float columns first, so floating-point error can't reorder them."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields]).to_pylist()


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=True
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), (actual_row, expected_row)


def assert_matches_sql(actual: DataFrame, query: str, input_dir: str) -> None:
    assert_tables_equal(actual.toArrow(), run_sql(query, input_dir))


def assert_identical(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that both DataFrames have the same rows, with no floating-point tolerance."""
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    table = df.select(*columns or df.columns).toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.schema.names])
    return [tuple(row.values()) for row in sorted_table.to_pylist()]
