"""Streaming aggregation of sorted phrases by prefix, one Arrow batch at a time within a task."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _expand_prefixes(batch: pa.RecordBatch, followed: Sequence[str]) -> pa.Table:
    """Explode each row into its full phrase and every proper prefix of at least two words.

    The ``_row`` column holds the index of the source row.
    """
    phrases = batch["phrase"].cast(pa.large_string())
    _, offsets, data = phrases.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(phrases) + 1, 8 * phrases.offset)
    is_word_end = np.append(
        np.frombuffer(data, np.uint8, offsets[-1]) == ord(" "), True
    )
    is_word_end[offsets], is_word_end[: offsets[0] + 1] = True, False
    word_ends = np.flatnonzero(is_word_end)
    first_word_idx = np.searchsorted(word_ends, offsets, side="right")
    n_words = np.diff(first_word_idx)
    word_ends = np.delete(word_ends, first_word_idx[:-1][n_words > 1])
    row_idx = np.repeat(np.arange(len(batch)), np.maximum(n_words - 1, 1))

    # Build offsets that split each repeated phrase into two strings: its prefix and its suffix.
    repeated = phrases.take(row_idx)
    split_offsets = np.frombuffer(
        repeated.buffers()[1], np.int64, len(row_idx) + 1
    ).repeat(2)[:-1]
    split_offsets[1::2] += word_ends - offsets[row_idx]
    segments = pa.LargeStringArray.from_buffers(
        2 * len(row_idx), pa.py_buffer(split_offsets), repeated.buffers()[2]
    )
    other_cols = {
        name: batch[name].take(row_idx)
        for name in batch.schema.names
        if name != "phrase"
    }
    for name in followed:
        is_full_phrase = (split_offsets[1::2] == split_offsets[2::2]) & (
            n_words[row_idx] > 1
        )
        other_cols[name] = pc.if_else(is_full_phrase, None, other_cols[name])
    prefixes = segments.take(2 * np.arange(len(row_idx))).cast(batch["phrase"].type)
    return pa.table({**other_cols, "phrase": prefixes, "_row": row_idx})


def total_prefixes(
    by: Sequence[str],
    totals: Mapping[str, str],
    batches: Iterator[pa.RecordBatch],
    followed: Sequence[str] = (),
) -> Iterator[pa.RecordBatch]:
    """Aggregate rows by phrase prefix. Rows that share a prefix must be adjacent.

    Only the prefixes of a batch's last row can recur, so only those carry over to the next batch.
    For multi-word phrases, the ``followed`` columns contribute to proper prefixes only.
    """
    keys, pending = [*by, "phrase"], []
    for batch in filter(len, batches):
        prefixes = _expand_prefixes(batch, followed)
        table = pa.concat_tables([*pending, prefixes], promote_options="default")
        groups = table.group_by(keys, use_threads=False)
        groups = groups.aggregate([*totals.items(), ("_row", "max")])
        may_recur = pc.equal(groups["_row_max"], len(batch) - 1).fill_null(False)
        groups = groups.select(
            [*keys, *(f"{name}_{func}" for name, func in totals.items())]
        )
        groups = groups.rename_columns([*keys, *totals])
        pending = [groups.filter(may_recur)]
        yield from groups.filter(pc.invert(may_recur)).to_batches()
    for groups in pending:
        yield from groups.to_batches()
