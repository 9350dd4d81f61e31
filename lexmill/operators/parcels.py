"""Pack rows into compressed columnar blobs to reduce shuffle size.

Each shuffled row has about 20 bytes of overhead and is only lightly compressed. A *parcel* is a
compressed Parquet blob that holds many rows for one target partition. Packed DataFrames have the
schema ``(part, parcel)``, where ``part`` is the target partition ID.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, pmod

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACKED_SCHEMA = "part int, parcel binary"

# Bytes of input that a task buffers before packing.
PACK_BUFFER_BYTES = 64 * 2**20


def pack_rows(
    table: pa.Table,
    partition_ids: np.ndarray,
    repeating: Sequence[str] = (),
    fractions: Sequence[str] = (),
    sorted_text: str | None = None,
) -> pa.Table:
    """Serialize ``table`` into one parcel per distinct value of ``partition_ids``.

    ``repeating`` lists the low-cardinality columns to dictionary-encode, and ``fractions`` the
    high-cardinality floating-point columns to byte-stream-split. Each parcel is sorted by the
    ``sorted_text`` column so that shared string prefixes can be delta-encoded. All three options
    only select an encoding and do not change any values.
    """
    encodings = dict.fromkeys(fractions, "BYTE_STREAM_SPLIT")
    if sorted_text:
        encodings[sorted_text] = "DELTA_BYTE_ARRAY"
    options = {
        "compression": "zstd",
        "use_dictionary": list(repeating),
        "column_encoding": encodings,
        "dictionary_pagesize_limit": PACK_BUFFER_BYTES,
        "write_statistics": False,
        "store_schema": False,
    }
    order = np.argsort(partition_ids, kind="stable")
    unique_ids, starts = np.unique(partition_ids[order], return_index=True)
    table, payloads = table.take(order), []
    for start, end in zip(starts, [*starts[1:], len(table)]):
        chunk = (
            table[start:end].sort_by(sorted_text) if sorted_text else table[start:end]
        )
        pq.write_table(chunk, sink := pa.BufferOutputStream(), **options)
        payloads.append(sink.getvalue().to_pybytes())
    columns = [pa.array(unique_ids, pa.int32()), pa.array(payloads, pa.binary())]
    return pa.table(columns, ["part", "parcel"])


def unpack_rows(
    packed: pa.Table | pa.RecordBatch, coded: Sequence[str] = ()
) -> Iterator[pa.Table]:
    """Yield one table per parcel, reading the ``coded`` string columns as dictionary arrays."""
    for payload in packed["parcel"]:
        parquet_file = pq.ParquetFile(payload.as_buffer())
        if coded and (
            dict_cols := [name for name in coded if name in parquet_file.schema.names]
        ):
            parquet_file = pq.ParquetFile(
                payload.as_buffer(), read_dictionary=dict_cols
            )
        yield parquet_file.read(use_threads=False)


def _aggregate_duplicates(table: pa.Table, totals: Mapping[str, str]) -> pa.Table:
    keys = [name for name in table.column_names if name not in totals]
    aggregated = table.group_by(keys, use_threads=False).aggregate(list(totals.items()))
    aggregated = aggregated.select(
        [*keys, *(f"{name}_{func}" for name, func in totals.items())]
    )
    return aggregated.rename_columns([*keys, *totals])


def _pack_batches(
    batches: Iterator[pa.RecordBatch],
    totals: Mapping[str, str] | None = None,
    **encoding,
) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffered = [first_batch]
        buffered_bytes = first_batch.nbytes
        while (
            buffered_bytes < PACK_BUFFER_BYTES
            and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
            buffered_bytes += batch.nbytes
        table = pa.Table.from_batches(buffered)
        if totals:
            table = _aggregate_duplicates(table, totals)
        partition_ids = table["_part"].to_numpy()
        yield from pack_rows(
            table.drop_columns("_part"), partition_ids, **encoding
        ).to_batches()


def partition_id_for(key: Column | str, n_partitions: int) -> Column:
    """Return the hash partition ID for ``key``."""
    return pmod(F.hash(key), lit(n_partitions))


def pack(
    df: DataFrame,
    partition_id: Column,
    repeating: Sequence[str] = (),
    fractions: Sequence[str] = (),
) -> DataFrame:
    """Pack rows by ``partition_id`` without shuffling. See :func:`pack_rows` for the encodings."""
    pack_fn = partial(_pack_batches, repeating=repeating, fractions=fractions)
    return df.withColumn("_part", partition_id).mapInArrow(pack_fn, PACKED_SCHEMA)


def group_by_partition(packed: DataFrame, n_partitions: int) -> GroupedData:
    """Group parcels by partition ID, with one task per partition."""
    return packed.repartitionById(n_partitions, "part").groupBy("part")


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield from pa.concat_tables(unpack_rows(batch)).combine_chunks().to_batches(
            2**16
        )


def build_agg_columns(totals: Mapping[str, str]) -> list[Column]:
    """Build a ``sum``, ``min`` or ``max`` expression for each column, aliased to its name."""
    return [call_function(func, col(name)).alias(name) for name, func in totals.items()]


def repartition_packed(
    df: DataFrame,
    key: Column,
    n_partitions: int,
    repeating: Sequence[str] = (),
    sorted_text: str | None = None,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like ``df.repartition(n_partitions, key)``, but shuffle rows packed by :func:`pack_rows`.

    With ``totals``, rows that are packed together and match on all other columns are combined
    map-side, with the aggregates from :func:`build_agg_columns` as the trailing columns. The
    aggregation is partial: matching rows may still arrive in different parcels.
    """
    schema_df = df
    if totals:
        schema_df = df.groupBy(*df.drop(*totals).columns).agg(
            *build_agg_columns(totals)
        )
    pack_fn = partial(
        _pack_batches, totals=totals, repeating=repeating, sorted_text=sorted_text
    )
    packed = df.withColumn("_part", partition_id_for(key, n_partitions)).mapInArrow(
        pack_fn, PACKED_SCHEMA
    )
    packed = packed.repartitionById(n_partitions, "part")
    return packed.mapInArrow(_unpack_batches, schema_df.schema.toNullable())
