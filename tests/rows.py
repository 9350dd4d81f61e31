"""Helpers for writing small test datasets and collecting Spark results."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexmill.sources.tables import SCHEMAS, table_path


def make_arrow_table(ddl: str, rows) -> pa.Table:
    """Build an Arrow table from rows, treating each non-tuple row as a single value."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        dict(zip(schema.names, row if isinstance(row, tuple) else (row,)))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table from a data directory as a list of dicts."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def write_text_file(directory: Path, *lines: str, name: str = "lines.txt") -> str:
    """Write a text file to a directory and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    (directory / name).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(directory)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def collect_dict(df: DataFrame) -> dict:
    """Collect a two-column DataFrame into a dict, asserting that the keys are unique."""
    rows = df.collect()
    assert len(dict(rows)) == len(rows), "a key occurs twice"
    return dict(rows)
