"""Column expressions and join helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    crc32,
    get,
    lit,
    log2,
    nvl,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from lexmill.operators.partitioning import estimate_size_bytes, skew_join
from lexmill.sources.scratch import materialize_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Within both limits, the broadcast hash table takes tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 16 * 2**20


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words in a text column."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def is_held_out(n_folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string is divisible by ``n_folds``; false for null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % n_folds == 0, lit(False))


def document_key() -> Column:
    """Build a composite key of ``doc_id`` and a text hash, since ids may be null or reused."""
    return struct("doc_id", xxhash64(null_to_empty("text")).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    name = unique_column_name(df, "result")
    struct_df = df.withColumn(name, struct_col)
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def prefix_sums(array_col: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(log n) passes."""

    def scan_step(acc: Column, power: Column) -> Column:
        offset = call_function("shiftleft", lit(1), power)
        return transform(acc, lambda x, i: x + nvl(get(acc, i - offset), lit(0)))

    def scan(values: Column) -> Column:
        powers = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(powers, values, scan_step)

    return bind_once(array_col, scan)


class LookupTable:
    """A materialized table of narrow rows that is broadcast in joins when small enough."""

    def __init__(self, df: DataFrame) -> None:
        self.rows, metrics = materialize_with_metrics(df, n_rows=count("*"))
        self.n_rows = metrics["n_rows"]

    def join(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``df`` to this table, using a skew join if the table is too large to broadcast."""
        if (
            self.n_rows <= MAX_BROADCAST_ROWS
            and estimate_size_bytes(self.rows) <= MAX_BROADCAST_BYTES
        ):
            return df.join(broadcast(self.rows), list(on), how)
        return skew_join(df, self.rows, on, how)
