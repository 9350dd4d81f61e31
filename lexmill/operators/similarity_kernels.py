"""Per-partition Arrow kernels for the title similarity search.

All of a title's entries are in one partition. Its ``id`` is ``row * n_partitions + partition_id``,
where ``row`` is its index among the partition's sorted titles, so ids are stable across retries.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from lexmill.operators.parcels import unpack_rows, pack_rows

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A sketch stores a vector's L2 norm per term bucket, rounded up to the next quantization step.
BUCKETS = 512
QUANTIZATION_STEPS = 255

# Frequent terms are salted, with one salt value per this many titles containing the term.
TITLES_PER_LANE = 2048

PAIRS_AT_ONCE = 2**13
ENTRIES_AT_ONCE = 2**20


def _concat_tables_with_column(tables: list[pa.Table], column: str) -> pa.Table | None:
    """Concatenate the tables that contain ``column``, or return ``None`` if none do."""
    matching = [table for table in tables if column in table.column_names]
    return pa.concat_tables(matching) if matching else None


def _expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten integer ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - sizes.cumsum() + sizes)[range_idx],
    )


def _batch_by_size(sizes: np.ndarray, target_size: int) -> list[np.ndarray]:
    """Split the indices of ``sizes`` into contiguous batches totaling about ``target_size``."""
    batch_ids = (sizes.cumsum() - sizes) // target_size
    return np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(batch_ids)) + 1)


def _indices_by_partition(
    partition_ids: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct partition id with the indices at which it occurs."""
    order = np.argsort(partition_ids, kind="stable")
    unique_ids, starts = np.unique(partition_ids[order], return_index=True)
    return zip(unique_ids, np.split(order, starts[1:]))


class _TitleVectors:
    """One partition's sparse vectors, sorted by title and then by descending document frequency."""

    def __init__(self, parcels: pa.Table) -> None:
        entries = pa.concat_tables(unpack_rows(parcels))
        self.titles = entries["title"].unique().sort()
        entries = entries.append_column(
            "row", pc.index_in(entries["title"], self.titles)
        )
        order = [("row", "ascending"), ("df", "descending"), ("term", "ascending")]
        entries = (
            entries.select(["row", "df", "term", "weight"])
            .combine_chunks()
            .sort_by(order)
        )
        rows, self.df, self.terms, self.weights = (
            column.to_numpy() for column in entries.columns
        )
        self.rows = rows.astype(np.int64)
        self.sizes = np.bincount(rows)
        self.firsts = self.sizes.cumsum() - self.sizes

    def sketches(self, rows: np.ndarray) -> pa.Array:
        """Build the sketches of the titles at the given row indices."""
        range_idx, entries = _expand_ranges(self.firsts[rows], self.sizes[rows])
        flat_idx = range_idx * BUCKETS + self.terms[entries] % BUCKETS
        flat_idx, inverse = np.unique(flat_idx, return_inverse=True)
        norms = np.sqrt(np.bincount(inverse, self.weights[entries] ** 2))
        quantized = np.zeros(len(rows) * BUCKETS, np.uint8)
        quantized[flat_idx] = np.ceil(QUANTIZATION_STEPS * norms.clip(max=1))
        return pa.Array.from_buffers(
            pa.binary(BUCKETS), len(rows), [None, pa.py_buffer(quantized)]
        )


def make_prefix_router(
    floor: float, n_partitions: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a kernel that routes non-duplicate titles' prefixes and sketches to comparison blocks.

    A term has one block (``meeting``) per pair of salt values (``lane``, ``other_lane``), so no
    single task generates all the pairs for a frequent term.
    """

    def route_prefixes(parcels: pa.Table, duplicates: pa.Table) -> pa.Table:
        local = _TitleVectors(parcels)
        partition_id = parcels["part"][0].as_py()
        cum_squares = np.append(0, np.cumsum(local.weights**2))
        suffix_sq_norms = cum_squares[1:] - cum_squares[local.firsts][local.rows]
        is_duplicate = pc.is_in(local.titles, duplicates["title"]).to_numpy(
            zero_copy_only=False
        )
        prefix_idx = np.flatnonzero(
            (suffix_sq_norms >= floor**2) & ~is_duplicate[local.rows]
        )
        n_salts = (
            np.minimum(
                local.df[prefix_idx] // TITLES_PER_LANE, math.isqrt(2 * n_partitions)
            )
            + 1
        )
        range_idx, other_salt = _expand_ranges(np.zeros_like(n_salts), n_salts)
        prefix_idx = prefix_idx[range_idx]
        rows = local.rows[prefix_idx]
        salt = (rows + partition_id) % n_salts[range_idx]
        low = np.minimum(salt, other_salt)
        high = np.maximum(salt, other_salt)
        block_keys = local.terms[prefix_idx] + high * (high + 1) // 2 + low
        postings = pa.table(
            [
                block_keys,
                suffix_sq_norms[prefix_idx],
                rows * n_partitions + partition_id,
                salt,
                other_salt,
            ],
            ["meeting", "from_here", "id", "lane", "other_lane"],
        )
        packed = [
            pack_rows(
                postings,
                block_keys % n_partitions,
                ["lane", "other_lane"],
                ["from_here"],
            )
        ]
        sketches = local.sketches(np.arange(len(local.titles)))
        for target_partition, indices in _indices_by_partition(
            block_keys % n_partitions
        ):
            unique_rows = np.unique(rows[indices])
            columns = [
                unique_rows * n_partitions + partition_id,
                local.sizes[unique_rows],
                sketches.take(unique_rows),
            ]
            sketch_table = pa.table(columns, ["id", "size", "sketch"])
            packed.append(
                pack_rows(sketch_table, np.full(len(unique_rows), target_partition))
            )
        return pa.concat_tables(packed)

    return route_prefixes


def meet(floor: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield candidate ``(id, other_id)`` pairs whose similarity may reach ``floor``.

    The title with fewer terms comes first in each pair.
    """
    if not (tables := [table for batch in batches for table in unpack_rows(batch)]):
        return
    sketch_table = _concat_tables_with_column(tables, "sketch").sort_by("id")
    ids = sketch_table["id"].to_numpy()
    sizes = sketch_table["size"].to_numpy()
    sketch_buffer = sketch_table["sketch"].combine_chunks().buffers()[1]
    sketches = np.frombuffer(sketch_buffer, np.uint8, len(ids) * BUCKETS).reshape(
        -1, BUCKETS
    )
    order = [("meeting", "ascending"), ("from_here", "descending")]
    postings = (
        _concat_tables_with_column(tables, "meeting").combine_chunks().sort_by(order)
    )
    block_keys, suffix_sq_norms, title_idx, salt, other_salt = (
        c.to_numpy() for c in postings.columns
    )
    title_idx = np.searchsorted(ids, title_idx)

    # Norms are in [0, 1], so spacing blocks 4 apart keeps them disjoint in one sorted array.
    block_offsets = 4.0 * np.unique(block_keys, return_inverse=True)[1]
    min_sq_norms = (floor**2 / suffix_sq_norms.clip(min=1e-300)).clip(max=2)
    starts = np.arange(len(postings)) + 1
    ends = np.searchsorted(
        block_offsets - suffix_sq_norms, block_offsets - min_sq_norms, side="right"
    )
    n_candidates = (ends - starts).clip(min=0)
    for batch_idx in _batch_by_size(n_candidates, PAIRS_AT_ONCE):
        range_idx, candidates = _expand_ranges(
            starts[batch_idx], n_candidates[batch_idx]
        )
        salts_match = salt[batch_idx[range_idx]] == other_salt[candidates]
        a = title_idx[batch_idx[range_idx[salts_match]]]
        b = title_idx[candidates[salts_match]]
        upper_bound = (
            np.einsum("ij,ij->i", sketches[a], sketches[b], dtype=np.int32)
            / QUANTIZATION_STEPS**2
        )
        a = a[upper_bound >= floor]
        b = b[upper_bound >= floor]
        has_fewer_terms = (sizes[a] < sizes[b]) | ((sizes[a] == sizes[b]) & (a < b))
        yield pa.record_batch(
            [*ids[np.where(has_fewer_terms, [a, b], [b, a])]], ["id", "other_id"]
        )


def make_vector_router(n_partitions: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a kernel that routes each pair and its first vector to the other title's partition."""

    def route_vectors(parcels: pa.Table, pairs: pa.Table) -> pa.Table:
        if not len(pairs):
            return parcels[:0]
        local = _TitleVectors(parcels)
        ids = pairs["id"].to_numpy()
        other_ids = pairs["other_id"].to_numpy()
        pair_columns = {
            "id": ids,
            "title": local.titles.take(ids // n_partitions),
            "row": other_ids // n_partitions,
        }
        packed = [
            pack_rows(pa.table(pair_columns), other_ids % n_partitions, ["id", "title"])
        ]
        for target_partition, indices in _indices_by_partition(
            other_ids % n_partitions
        ):
            unique_ids = np.unique(ids[indices])
            range_idx, entries = _expand_ranges(
                local.firsts[unique_ids // n_partitions],
                local.sizes[unique_ids // n_partitions],
            )
            columns = [
                unique_ids[range_idx],
                local.terms[entries],
                local.weights[entries],
            ]
            vectors = pa.table(columns, ["id", "term", "weight"])
            packed.append(
                pack_rows(
                    vectors, np.full(len(vectors), target_partition), ["id"], ["weight"]
                )
            )
        return pa.concat_tables(packed)

    return route_vectors


def multiply_pairs(parcels: pa.Table, received: pa.Table) -> pa.Table:
    """Compute each received pair's dot product, as ``(title, other_title, similarity)``."""
    if not len(received):
        return pa.table({})
    local = _TitleVectors(parcels)
    tables = list(unpack_rows(received))
    pairs = _concat_tables_with_column(tables, "title")
    vectors = _concat_tables_with_column(tables, "weight").sort_by("id")
    vocabulary, columns = np.unique(local.terms, return_inverse=True)
    order = np.argsort(local_keys := local.rows * len(vocabulary) + columns)
    local_keys = local_keys[order]
    local_weights = local.weights[order]
    columns = pc.index_in(vectors["term"], pa.array(vocabulary))
    in_vocabulary = vectors.set_column(1, "column", columns).drop_null()
    ids, columns, weights = (column.to_numpy() for column in in_vocabulary.columns)

    starts, ends = (
        np.searchsorted(ids, pairs["id"], side) for side in ("left", "right")
    )
    rows = pairs["row"].to_numpy()
    similarities = np.zeros(len(pairs))
    for batch_idx in _batch_by_size(ends - starts, ENTRIES_AT_ONCE):
        range_idx, entries = _expand_ranges(
            starts[batch_idx], ends[batch_idx] - starts[batch_idx]
        )
        lookup_keys = rows[batch_idx][range_idx] * len(vocabulary) + columns[entries]
        indices = np.searchsorted(local_keys, lookup_keys).clip(max=len(local_keys) - 1)
        products = np.where(
            local_keys[indices] == lookup_keys,
            local_weights[indices] * weights[entries],
            0,
        )
        similarities[batch_idx] = np.bincount(range_idx, products, len(batch_idx))
    result_columns = [pairs["title"], local.titles.take(rows), similarities]
    return pa.table(result_columns, ["title", "other_title", "similarity"])
