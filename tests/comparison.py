"""Helpers for comparing a DataFrame with a DuckDB query result, ignoring row order."""

from __future__ import annotations

import json
import math
from datetime import datetime
from functools import partial

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lexmill.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_value(column_name: str, value):
    if column_name == "json":
        return repr(json.loads(value, parse_int=float))
    return value.timestamp() if isinstance(value, datetime) else value


def _sorted_rows(table: pa.Table) -> list[tuple[str, list]]:
    """Return sorted rows, each as the repr of its non-float values and a list of its floats."""
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    rows = [
        (
            repr(
                [
                    _normalize_value(name, value)
                    for name, value in row.items()
                    if name not in float_cols
                ]
            ),
            [math.inf if row[name] is None else row[name] for name in float_cols],
        )
        for row in table.to_pylist()
    ]
    return sorted(rows)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match, comparing floats with a tolerance."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        is_close = map(
            partial(math.isclose, rel_tol=1e-9, abs_tol=1e-12),
            actual_row[1],
            expected_row[1],
        )
        assert actual_row[0] == expected_row[0] and all(
            is_close
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows
