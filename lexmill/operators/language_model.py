"""N-gram language model for next-word prediction, stored as ``(context, word, probability)``.

Each probability is the count of the context followed by the word, divided by the context count.
The context count includes line-final occurrences and pruned continuations, so the probabilities
for a context may sum to less than 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    map_from_entries,
    size,
    sort_array,
    struct,
)

from lexmill.operators import ngrams
from lexmill.operators.ngrams import MAX_ORDER, THRESHOLD
from lexmill.operators.partitioning import skew_join
from lexmill.operators.ranking import top_k_per_group
from lexmill.sources.scratch import materialize

# The number of predictions kept per context.
TOP_N = 5

# The 4-gram model: phrases of up to four words, six predictions per context.
SHORT_MAX_ORDER = 4
SHORT_TOP_N = 6


def _context_counts(
    counts: DataFrame, by: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    context_cols = [col(name).alias(f"context_{name}") for name in ("cnt", *carry)]
    return counts.select(*by, col("phrase").alias("context"), *context_cols)


def _with_probability(entries: DataFrame) -> DataFrame:
    return entries.withColumn("probability", col("cnt") / col("context_cnt"))


def next_word_probabilities(counts: DataFrame) -> DataFrame:
    """Return ``(context, word, cnt, context_cnt, probability)`` per phrase with a context count."""
    counts = materialize(counts.select("phrase", "cnt"))
    entries = skew_join(
        ngrams.split_context(counts), _context_counts(counts), "context"
    )
    return _with_probability(entries)


def top_next_words(
    entries: DataFrame, top_n: int = TOP_N, by: Sequence[str] = ()
) -> DataFrame:
    """Return each context's ``top_n`` words by count with rank ``pos``, breaking ties by word."""
    return top_k_per_group(entries, [*by, "context"], [desc("cnt"), "word"], top_n)


def model_from_counts(
    counts: DataFrame,
    threshold: int = THRESHOLD,
    top_n: int = TOP_N,
    max_order: int | None = None,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build ``(context, word, probability, pos)`` from phrase counts.

    The top words are selected before joining the context counts, so the join processes at most
    ``top_n`` rows per key and reuses the partitioning from the ranking step.

    Each column in ``carry`` is passed through to the output, with the phrase's value under the
    original name and the context's value as ``context_<name>``.
    """
    if threshold < 0:
        raise ValueError("threshold must not be negative")
    pruned_counts = ngrams.limit_order(
        ngrams.prune_counts(counts, threshold), max_order
    )
    pruned_counts = materialize(pruned_counts.select(*by, *carry, "phrase", "cnt"))
    top_words = top_next_words(
        ngrams.split_context(pruned_counts, [*by, *carry]), top_n, by
    )
    entries = top_words.join(
        _context_counts(pruned_counts, by, carry).hint("merge"), [*by, "context"]
    )
    passthrough_cols = [*carry, *(f"context_{name}" for name in carry)]
    return _with_probability(entries).select(
        *by, "context", "word", "probability", "pos", *passthrough_cols
    )


def language_model(
    lines: DataFrame,
    threshold: int = THRESHOLD,
    top_n: int = TOP_N,
    max_order: int = MAX_ORDER,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the model directly from lines of text, separately for each ``by`` group."""
    return model_from_counts(
        ngrams.count_ngrams(lines, max_order, by), threshold, top_n, by=by
    )


def language_model_4gram(lines: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Build the 4-gram model directly from lines of text."""
    return language_model(lines, threshold, SHORT_TOP_N, SHORT_MAX_ORDER)


def latest_model(
    entries: DataFrame, order_cols: Sequence[str] = ("build_no",)
) -> DataFrame:
    """Return the latest entry per ``(context, word)``, by ``order_cols`` and then probability.

    Deduplication is per entry, so a word dropped by later builds keeps its last value.
    """
    latest = F.max(struct(*order_cols, "probability")).alias("newest")
    return (
        entries.groupBy("context", "word")
        .agg(latest)
        .select(
            "context",
            "word",
            "newest.probability",
            *(f"newest.{name}" for name in order_cols),
        )
    )


def pack_model_rows(model: DataFrame) -> DataFrame:
    """Aggregate each context's entries into one ``(context, next_words, n_words)`` row."""
    entries = sort_array(collect_list(struct("word", "probability")))
    packed = model.groupBy("context").agg(map_from_entries(entries).alias("next_words"))
    return packed.withColumn("n_words", size("next_words"))
