"""Per-task Arrow kernels for a sparse matrix that is partitioned into blocks of complete rows.

Data arrives as packed row batches (``parcels``). A column used by only one block is *block-local*
(flagged ``lone``). Shared columns are aggregated across blocks in column partitions (*stripes*).
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from lexmill.operators.kernels import _lists, _matrix
from lexmill.operators.parcels import unpack_rows, pack_rows

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A small transformation matrix for the vectors, and the lower bound to clip the result to.
Fit = tuple[np.ndarray, float] | None


def factorize_keys(keys: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``keys``, returning the distinct values and each key's index."""
    encoded = keys.dictionary_encode().unify_dictionaries().combine_chunks()
    return encoded.dictionary, encoded.indices.to_numpy()


def with_lengths(parcels: pa.Table) -> pa.Table:
    """Unpack matrix entries and add ``length``, the L2 norm of each entry's row.

    The first column must hold the row key and the last column the value.
    """
    entries = pa.concat_tables(unpack_rows(parcels))
    _, row_indices = factorize_keys(entries.columns[0])
    norms = np.sqrt(np.bincount(row_indices, entries.columns[-1].to_numpy() ** 2))
    return entries.append_column("length", pa.array(norms[row_indices]))


def _apply_fit(vectors: np.ndarray, fit: Fit) -> np.ndarray:
    return np.maximum(vectors @ fit[0], fit[1]) if fit else vectors


def _sparse_matmul(
    vectors: np.ndarray,
    sources: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    """Compute the weighted sum of source vectors for each target."""
    sums = np.zeros((vectors.shape[1], n_rows))
    batch_size = 2**20
    for start in range(0, len(weights), batch_size):
        batch = slice(start, start + batch_size)
        source_idx = sources[batch].astype(np.intp)
        target_idx = targets[batch].astype(np.intp)
        for total, values in zip(sums, vectors.T):
            total += np.bincount(
                target_idx, weights[batch] * values.take(source_idx), n_rows
            )
    return sums.T


def _align_vectors(
    tables: list[pa.Table], key_col: str, keys: pa.Array, dim: int
) -> np.ndarray:
    """Align vectors from the tables containing ``key_col`` to ``keys``, zero-filling gaps."""
    vectors = np.zeros((len(keys) + 1, dim), order="F")
    if tables := [table for table in tables if key_col in table.column_names]:
        idx = (
            pc.index_in(pa.concat_tables(tables)[key_col], keys)
            .fill_null(len(keys))
            .to_numpy()
        )
        for table, table_idx in zip(
            tables, np.split(idx, np.cumsum([*map(len, tables)]))
        ):
            vectors[table_idx] = _matrix(table["vector"])
    return vectors[:-1]


def _pack_vectors(
    columns: dict, vectors: np.ndarray, partition_ids: np.ndarray
) -> pa.Table:
    is_dense = np.count_nonzero(vectors) > 0.9 * vectors.size
    rows = pa.table({**columns, "vector": _lists(vectors)})
    return pack_rows(
        rows, partition_ids, fractions=["vector.list.element"] if is_dense else []
    )


class _Block:
    """A matrix block in coordinate (COO) format, with dictionary-encoded row and column keys."""

    def __init__(self, parcels: pa.Table) -> None:
        tables = list(unpack_rows(parcels, coded=["row", "column"]))
        entries = pa.concat_tables(
            table for table in tables if "weight" in table.column_names
        )
        self.row_keys, self.rows = factorize_keys(entries["row"])
        self.column_keys, self.columns = factorize_keys(entries["column"])
        self.weights = entries["weight"].to_numpy()
        self.stripes = np.zeros(len(self.column_keys), np.int32)
        self.stripes[self.columns] = entries["stripe"].to_numpy()
        self.is_lone = np.zeros(len(self.column_keys), bool)
        if local_tables := [table for table in tables if "lone" in table.column_names]:
            self.is_lone[:] = pc.is_in(
                self.column_keys, pa.concat_tables(local_tables)["lone"]
            )

    def column_sums(
        self,
        tables: list[pa.Table],
        dim: int,
        selection: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Multiply the transpose of the selected entries by the row vectors in ``tables``."""
        vectors = _align_vectors(tables, "row", self.row_keys, dim)
        entries = self.rows[selection], self.weights[selection], self.columns[selection]
        return _sparse_matmul(vectors, *entries, len(self.column_keys))


def used_columns(entries: pa.Table) -> pa.Table:
    """Return ``(column, block)`` for each column in which the block has entries."""
    columns = _Block(entries).column_keys
    return pa.table(
        {"column": columns, "block": pa.repeat(entries["part"][0], len(columns))}
    )


def make_column_summer(
    dim: int, include_local: bool
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a kernel mapping a block and its row vectors to column sums, packed by stripe."""

    def compute_column_sums(entries: pa.Table, row_vectors: pa.Table) -> pa.Table:
        if not len(entries):
            return entries
        block = _Block(entries)
        output_idx = np.flatnonzero(~block.is_lone | include_local)
        sums = block.column_sums(list(unpack_rows(row_vectors)), dim)[output_idx]
        block_ids = pa.repeat(entries["part"][0], len(output_idx))
        columns = {"column": block.column_keys.take(output_idx), "block": block_ids}
        return _pack_vectors(columns, sums, block.stripes[output_idx])

    return compute_column_sums


def _totals(sums: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    keys, indices = factorize_keys(sums["column"])
    totals = [np.bincount(indices, values) for values in _matrix(sums["vector"]).T]
    return keys, indices, np.column_stack(totals)


def merge_column_sums(parcels: pa.Table) -> pa.Table:
    """Aggregate one stripe's partial column sums into ``(key, vector)`` totals."""
    keys, _, totals = _totals(pa.concat_tables(unpack_rows(parcels)))
    return pa.table({"key": keys, "vector": _lists(totals)})


def make_totals_router(fit: Fit) -> Callable[[pa.Table], pa.Table]:
    """Build a kernel that totals a stripe's column sums, applies ``fit`` and packs by block."""

    def route_totals(parcels: pa.Table) -> pa.Table:
        sums = pa.concat_tables(unpack_rows(parcels))
        _, indices, totals = _totals(sums)
        is_first = np.zeros(len(sums), bool)
        is_first[np.unique(indices, return_index=True)[1]] = True
        columns = {"column": sums["column"], "is_first": is_first}
        return _pack_vectors(
            columns, _apply_fit(totals, fit)[indices], sums["block"].to_numpy()
        )

    return route_totals


def make_row_summer(
    dim: int, fit: Fit = None
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a kernel that multiplies a block by its column vectors, returning ``(key, vector)``.

    Vectors for block-local columns are derived from any row vectors in the input. If ``fit`` is
    set, a final null-key row holds this block's contribution to the column vectors' Gram matrix.
    """

    def compute_row_sums(entries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(entries):
            return pa.table({})
        block = _Block(entries)
        tables = list(unpack_rows(vectors))
        local_vectors = block.column_sums(tables, dim, block.is_lone[block.columns])[
            block.is_lone
        ]
        local_vectors = _apply_fit(local_vectors, fit)
        col_vectors = _align_vectors(tables, "column", block.column_keys, dim)
        col_vectors[block.is_lone] += local_vectors
        sums = _sparse_matmul(
            col_vectors, block.columns, block.weights, block.rows, len(block.row_keys)
        )
        product = pa.table({"key": block.row_keys, "vector": _lists(sums)})
        if not fit:
            return product
        gram = local_vectors.T @ local_vectors
        for table in (table for table in tables if "is_first" in table.column_names):
            owned_vectors = _matrix(table["vector"])[table["is_first"].to_numpy()]
            gram += owned_vectors.T @ owned_vectors
        gram_row = pa.table([[None], [gram.ravel()]], schema=product.schema)
        return pa.concat_tables([product, gram_row])

    return compute_row_sums
