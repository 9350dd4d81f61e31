"""Arrow UDF helpers for processing a text column in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from lexmill.llm.columns import null_to_empty

# A task's working memory is a small multiple of one slice, or of one text if that is longer.
SLICE_BYTES = 4 * 2**20
SLICE_ROWS = 2048

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``SLICE_BYTES``, unless the session already sets a limit.

    Executors and their Python workers never release the memory allocated for their largest batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_BYTES)


def iter_slices(
    texts: pa.Array, max_rows: int = SLICE_ROWS
) -> Iterator[pa.BinaryArray]:
    """Yield consecutive slices of an array of non-null byte strings, never splitting a text."""
    texts = texts.cast(pa.binary())
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = min(
            np.searchsorted(end_offsets, end_offsets[start] + SLICE_BYTES),
            start + max_rows,
        )
        yield texts[start:stop]
        start = stop


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary so that malformed UTF-8 cannot fail a task. Nulls become empty."""
    return null_to_empty(text).cast("binary")


def map_slices(
    func: Callable[[pa.BinaryArray], pa.Array],
    column: Column,
    return_type: pa.DataType,
    max_rows: int = SLICE_ROWS,
) -> Column:
    """Apply ``func`` to each slice of a binary column. It must return one value per input row."""

    def process_batch(batch: pa.Array) -> pa.Array:
        results = [
            func(chunk).cast(return_type) for chunk in iter_slices(batch, max_rows)
        ]
        return pa.concat_arrays([pa.array([], return_type), *results])

    return arrow_udf(process_batch, from_arrow_type(return_type))(column)


def map_texts(
    func: Callable[[bytes], object], text: Column | str, return_type: pa.DataType
) -> Column:
    """Apply ``func`` to the bytes of each text."""
    return map_slices(
        lambda chunk: pa.array(map(func, chunk.to_pylist()), return_type),
        to_utf8_bytes(text),
        return_type,
    )


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in their original order.

    For each word, ``codes`` holds its index into ``distinct`` and ``owners`` the index of its text.
    """

    distinct: pa.BinaryArray
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    def per_text(self, word_weights: np.ndarray | None = None) -> np.ndarray:
        """Sum ``word_weights`` (one per distinct word) for each text, or count words if omitted."""
        weights = None if word_weights is None else word_weights[self.codes]
        return np.bincount(self.owners, weights, self.n_texts)


def split_words(texts: pa.BinaryArray, lowercase: bool) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    strings = texts.view(pa.string())
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(strings) if lowercase else strings
    )
    tokens = token_lists.flatten().view(pa.binary())
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_word)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_indices.to_numpy(),
        len(texts),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start, ..., start + length - 1`` of each range."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def join_strings(strings: pa.BinaryArray, separator: bytes = b"") -> bytes:
    """Join all byte strings in an array with ``separator``."""
    list_array = pa.ListArray.from_arrays([0, len(strings)], strings)
    return pc.binary_join(list_array, pa.scalar(separator))[0].as_py()
