"""A smoothed word-level unigram model, used as the baseline for neural model scores.

The vocabulary is a DataFrame of any size. The most frequent words are broadcast for a map-side
lookup, so the join for the remaining words has few rows and no hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, log10, log2, when

from lexmill.llm.texts import (
    TokenizedTexts,
    lengths_to_offsets,
    iter_slices,
    split_words,
    to_utf8_bytes,
)
from lexmill.sources.scratch import materialize_with_metrics

SMOOTHING = 0.1
N_COMMON_WORDS = 2**18

# End-of-text token. Words are never empty, so it cannot collide with one.
END = b""

LOOKUP_FIELDS = {
    "n_tokens": pa.int64(),
    "n_known": pa.int64(),
    "log_counts": pa.float64(),
    "rare_words": pa.list_(pa.binary()),
}


class CommonWords(NamedTuple):
    """The most frequent training words with their counts, and the end-of-text token count."""

    words: pa.BinaryArray
    counts: np.ndarray
    n_ends: int

    def look_up(self, words: TokenizedTexts) -> list[pa.Array]:
        """Compute ``LOOKUP_FIELDS`` for each text, treating rare words as out of vocabulary."""
        indices = pc.index_in(words.distinct, self.words).fill_null(-1).to_numpy()
        counts = np.append(self.counts, 0)[indices]
        n_words = words.per_text()
        n_common = words.per_text(counts > 0).astype(np.int64)
        rare_words = words.distinct.take(words.codes[(counts == 0)[words.codes]])
        end_log_count = math.log10(self.n_ends + SMOOTHING)
        return [
            pa.array(n_words + 1),
            pa.array(n_common + (self.n_ends > 0)),
            pa.array(words.per_text(np.log10(counts + SMOOTHING)) + end_log_count),
            pa.ListArray.from_arrays(
                lengths_to_offsets(n_words - n_common), rare_words
            ),
        ]


class WordCounts(NamedTuple):
    """Unigram counts over ``n_tokens`` training tokens.

    ``table`` has one ``(word, count)`` row for each of the ``n_distinct`` distinct tokens.
    """

    table: DataFrame
    n_tokens: int
    n_distinct: int
    common: CommonWords

    @property
    def log_total(self) -> float:
        """The log10 of the total smoothed count, including one entry for unknown words."""
        return math.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))

    def rare_word_gains(self, df: DataFrame, key: str) -> DataFrame:
        """Sum the contributions of ``rare_words`` to ``n_known`` and ``log_counts`` per ``key``."""
        occurrences = df.select(key, explode("rare_words").alias("word"))
        gain = log10(col("count") / SMOOTHING + 1)
        matches_by_key = occurrences.join(self.table, "word").groupBy(key)
        return matches_by_key.agg(
            count("*").alias("n_rare"), F.sum(gain).alias("rare_gain")
        )


def _count_slice_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_slices(batch[0]):
            words = split_words(texts, lowercase=True)
            tokens = pa.concat_arrays([words.distinct, pa.array([END])])
            counts = np.append(np.bincount(words.codes), len(texts))
            yield pa.record_batch([tokens, counts], ["word", "count"])


def _most_frequent_words(counts: DataFrame, max_words: int) -> DataFrame:
    """Return up to ``max_words`` top words, using a histogram cutoff to avoid a global sort."""
    bucket = floor(8 * log2("count"))
    histogram = sorted(counts.groupBy(bucket).agg(count("*")).collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    excluded = (
        row[0] for row, total in zip(histogram, running_totals) if total > max_words
    )
    return counts.filter(bucket > next(excluded, -1))


def count_words(docs: DataFrame, n_common: int = N_COMMON_WORDS) -> WordCounts:
    """Count lowercased words and end-of-text tokens. ``n_common`` does not affect scores."""
    partial_counts = docs.select(to_utf8_bytes("text")).mapInArrow(
        _count_slice_words, "word binary, count bigint"
    )
    counts, metrics = materialize_with_metrics(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        n_tokens=F.sum("count"),
        n_distinct=count("*"),
        n_ends=F.sum(when(col("word") == END, col("count"))),
    )
    top_words = _most_frequent_words(counts, n_common).toArrow()
    words = top_words["word"].cast(pa.binary()).combine_chunks()
    common = CommonWords(words, top_words["count"].to_numpy(), metrics["n_ends"] or 0)
    return WordCounts(counts, metrics["n_tokens"] or 0, metrics["n_distinct"], common)
