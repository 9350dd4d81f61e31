"""Extract and count n-grams from lines of text.

A *phrase* is an n-gram: adjacent words from one line, joined by single spaces. Its *order* ``n`` is
its number of words. Count tables have the schema ``(phrase, n, cnt)``. Functions that take ``by``
use those columns as additional grouping keys. A phrase's ``head`` is a hash of its first two words,
used as a partition key to co-locate related phrases.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode_outer,
    expr,
    get,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    split,
    substring_index,
    when,
    xxhash64,
)

from lexmill.functions import text
from lexmill.operators.parcels import repartition_packed, build_agg_columns
from lexmill.operators.partitioning import (
    is_broadcastable,
    ensure_parallelism,
    estimate_task_count,
)
from lexmill.operators.prefixes import total_prefixes
from lexmill.sources.scratch import materialize_with_metrics

# The maximum n-gram order, and the count a phrase must exceed to be included in a model.
MAX_ORDER = 5
THRESHOLD = 2

# Stored input bytes per task for window extraction and phrase counting, respectively. Text expands
# roughly 100x as an in-memory phrase table, so these are kept small to avoid spilling.
BYTES_PER_CUTTING_TASK = 8 * 2**20
BYTES_PER_COUNTING_TASK = 2 * 2**20

# A bigram is a hot key if it exceeds MAX_TASK_LOAD times the average task load, estimated by
# sampling one in PROBE_EVERY_LINE lines.
MAX_TASK_LOAD = 16
PROBE_EVERY_LINE = 256


def explode_lines(documents: DataFrame) -> DataFrame:
    """Replace the ``text`` column with ``line``, producing one row per line of text."""
    lines = explode_outer(split("text", r"\r\n|[\r\n]"))
    return ensure_parallelism(documents).withColumn("line", lines).drop("text")


def tokenize_letters(lines: DataFrame) -> DataFrame:
    """Add a ``tokens`` column with the words of each line. Null lines yield an empty array."""
    return lines.withColumn("tokens", text.words(coalesce("line", lit(""))))


def build_word_windows(
    lines: DataFrame, width: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return one sliding window per token, with the token as ``w1`` followed by ``w2``, ``w3``...

    Positions past the end of the line are null. The cost is linear in the line length, and the plan
    stays in whole-stage codegen, which higher-order array functions would prevent.
    """
    return _explode_windows(ensure_parallelism(lines.select(*by, "line")), width, by)


def _explode_windows(lines: DataFrame, width: int, by: Sequence[str]) -> DataFrame:
    if width < 1:
        raise ValueError("a phrase has at least one word")
    tokens = tokenize_letters(lines)
    # An inner explode would make Spark tokenize every line again, just to test it for emptiness.
    exploded = tokens.select(
        *by, "tokens", posexplode_outer("tokens").alias("place", "w1")
    )
    next_words = [
        get("tokens", col("place") + i).alias(f"w{i + 1}") for i in range(1, width)
    ]
    return exploded.filter(col("w1").isNotNull()).select(*by, "w1", *next_words)


def window_phrase(order: int) -> Column:
    """Concatenate a window's first ``order`` words into a phrase; null if it has fewer words."""
    return expr(" || ' ' || ".join(f"w{i + 1}" for i in range(order)))


def extract_ngrams(
    lines: DataFrame, max_order: int = MAX_ORDER, by: Sequence[str] = ()
) -> DataFrame:
    """Return one ``(phrase, n)`` row per n-gram occurrence, for orders 1 to ``max_order``."""
    phrases = array(*(window_phrase(order) for order in range(1, max_order + 1)))
    return (
        build_word_windows(lines, max_order, by)
        .select(*by, posexplode(phrases).alias("extra_words", "phrase"))
        .filter(col("phrase").isNotNull())
        .select(*by, "phrase", (col("extra_words") + 1).alias("n"))
    )


def _repartition_by_head(df: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition by the ``head`` of each ``phrase``, so grouping by it needs no extra shuffle."""
    head = F.hash(substring_index("phrase", " ", 2))
    return df.repartition(n_tasks, head).withColumn("head", head)


def _repartition_lines(
    lines: DataFrame, totals: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Repartition non-empty lines for window extraction, combining duplicates map-side."""
    n_tasks = estimate_task_count(lines, BYTES_PER_CUTTING_TASK)
    passthrough_cols = [*by, *totals]
    non_empty_lines = lines.filter(col("line") != "").select(*passthrough_cols, "line")
    return repartition_packed(
        non_empty_lines, col("line"), n_tasks, passthrough_cols, "line", totals
    )


def _aggregate_order(
    windows: DataFrame,
    order: int,
    totals: Mapping[str, str],
    by: Sequence[str],
    followed: Sequence[str],
) -> DataFrame:
    """Compute :func:`aggregate_phrases` for one ``order``, from windows of ``order + 1`` words."""
    has_next = col(f"w{order + 1}").isNotNull()
    windows = windows.withColumns(
        {name: when(has_next, col(name)) for name in followed}
    )
    return windows.groupBy(*by, window_phrase(order).alias("phrase")).agg(
        *build_agg_columns(totals)
    )


def _extract_longest_phrases(
    partitioned_lines: DataFrame,
    totals: Mapping[str, str],
    max_order: int,
    by: Sequence[str],
    followed: Sequence[str] = (),
) -> DataFrame:
    """Return aggregated unigrams plus the longest multi-word phrase starting at each position.

    Unigrams are pre-aggregated before the shuffle to avoid partition skew.
    """
    passthrough_cols = [*by, *totals]
    phrases = _aggregate_order(
        _explode_windows(partitioned_lines, 2, passthrough_cols),
        1,
        totals,
        by,
        followed,
    )
    if max_order != 1:
        windows = _explode_windows(
            partitioned_lines, max_order, passthrough_cols
        ).filter(col("w2").isNotNull())
        phrase = concat_ws(" ", *(f"w{i + 1}" for i in range(max_order))).alias(
            "phrase"
        )
        phrases = phrases.unionByName(windows.select(*passthrough_cols, phrase))
    return phrases


def _crowded_pairs(lines: DataFrame, n_tasks: int) -> list[str]:
    """Detect hot-key bigrams by sampling. The result affects partitioning only, not counts."""
    if n_tasks <= MAX_TASK_LOAD:
        return []
    sample = lines.filter(pmod(xxhash64("line"), lit(PROBE_EVERY_LINE)) == 0)
    windows = _explode_windows(sample.select("line").distinct(), 2, ()).dropna()
    bigram_counts = windows.groupBy(window_phrase(2).alias("phrase")).count()
    bigram_counts, metrics = materialize_with_metrics(
        bigram_counts, total=F.sum("count")
    )
    skew_threshold = max((metrics["total"] or 0) / n_tasks, 1) * MAX_TASK_LOAD
    return [
        row.phrase
        for row in bigram_counts.filter(col("count") > skew_threshold).collect()
    ]


def aggregate_phrases(
    lines: DataFrame,
    totals: Mapping[str, str],
    max_order: int = MAX_ORDER,
    by: Sequence[str] = (),
    followed: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the ``totals`` columns per ``phrase`` using ``sum``, ``min`` or ``max``.

    Only the longest phrase at each position is shuffled and sorted. Shorter phrases are its
    prefixes, which sorting makes contiguous (Berberich and Bedathur, 2013). To limit skew, phrases
    that start with a hot-key bigram are partitioned by their first three words, and the bigram
    itself is aggregated separately.

    Aggregates named in ``followed`` include only occurrences followed by another word, and are null
    if there are none. They are intended for contexts, i.e. phrases shorter than ``max_order``.
    """
    n_tasks = estimate_task_count(lines, BYTES_PER_COUNTING_TASK)
    hot_bigrams = _crowded_pairs(lines, n_tasks) if max_order > 1 else []
    bigram, trigram = (substring_index("phrase", " ", n_words) for n_words in (2, 3))
    partition_key = when(bigram.isin(hot_bigrams), trigram).otherwise(bigram)
    is_hot_bigram = col("phrase").isin(hot_bigrams)
    partitioned_lines = _repartition_lines(lines, totals, by)
    phrases = _extract_longest_phrases(
        partitioned_lines, totals, max_order, by, followed
    ).filter(~is_hot_bigram)
    phrases = repartition_packed(
        phrases, partition_key, n_tasks, [*by, *totals], "phrase"
    )
    # Spark sorts efficiently only when the leading sort column has high cardinality.
    sort_cols = [F.hash(bigram), *by, "phrase"] if by else ["phrase"]
    phrases = phrases.sortWithinPartitions(*sort_cols).select(*by, "phrase", *totals)
    aggregate_partition = partial(total_prefixes, by, totals, followed=followed)
    aggregated = phrases.mapInArrow(aggregate_partition, phrases.schema.toNullable())
    if not hot_bigrams:
        return aggregated
    windows = _explode_windows(partitioned_lines, 3, [*by, *totals]).filter(
        window_phrase(2).isin(hot_bigrams)
    )
    return aggregated.filter(~is_hot_bigram).unionByName(
        _aggregate_order(windows, 2, totals, by, followed)
    )


def count_ngrams_by_head(
    lines: DataFrame, max_order: int = MAX_ORDER, by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`count_ngrams`, but partitioned by a ``head`` column for shuffle-free grouping."""
    order = text.phrase_order("phrase")
    partitioned_lines = _repartition_lines(
        lines.withColumn("cnt", lit(1)), {"cnt": "sum"}, by
    )
    phrases = _extract_longest_phrases(partitioned_lines, {"cnt": "sum"}, max_order, by)
    return (
        _repartition_by_head(
            phrases, estimate_task_count(lines, BYTES_PER_COUNTING_TASK)
        )
        .withColumn("n", explode_outer(sequence(least(order, lit(2)), order)))
        .withColumn("phrase", expr("substring_index(phrase, ' ', n)"))
        .groupBy(*by, "head", "phrase", "n")
        .agg(F.sum("cnt").alias("cnt"))
    )


def count_ngrams(
    lines: DataFrame, max_order: int = MAX_ORDER, by: Sequence[str] = ()
) -> DataFrame:
    """Count n-grams up to ``max_order``. Small inputs use a faster single-shuffle aggregation."""
    if is_broadcastable(lines):
        counts = (
            extract_ngrams(lines, max_order, by)
            .groupBy(*by, "phrase")
            .agg(count("*").alias("cnt"))
        )
    else:
        counts = aggregate_phrases(
            lines.withColumn("cnt", lit(1)), {"cnt": "sum"}, max_order, by
        )
    return counts.select(*by, "phrase", text.phrase_order("phrase").alias("n"), "cnt")


def count_word_pairs(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return bigram counts as ``(w1, w2, cnt)``, with ``w2`` null at the end of a line.

    Summing over ``w2`` gives the count of ``w1``, so one pass yields unigram and bigram counts.
    """
    return (
        build_word_windows(lines, 2, by)
        .groupBy(*by, "w1", "w2")
        .agg(count("*").alias("cnt"))
    )


def group_stored_phrases(phrases: DataFrame) -> GroupedData:
    """Group stored rows by ``head`` and ``phrase``, sizing partitions to avoid spilling.

    Adjacent phrases in sorted files are shuffled together, so their shared prefixes compress well.
    """
    return _repartition_by_head(
        phrases, estimate_task_count(phrases, BYTES_PER_CUTTING_TASK)
    ).groupBy("head", "phrase")


def merge_runs(run_counts: DataFrame) -> DataFrame:
    """Sum phrase counts across runs; ``n_runs`` is the number of runs containing each phrase."""
    merged = run_counts.groupBy("phrase").agg(
        F.sum("cnt").alias("cnt"), count_distinct("run_id").alias("n_runs")
    )
    return merged.select(
        "phrase", text.phrase_order("phrase").alias("n"), "cnt", "n_runs"
    )


def prune_counts(counts: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Keep phrases whose count is strictly greater than ``threshold``."""
    return counts.filter(col("cnt") > threshold)


def limit_order(counts: DataFrame, max_order: int | None) -> DataFrame:
    """Keep phrases of at most ``max_order`` words; None disables the filter."""
    return counts if max_order is None else counts.filter(col("n") <= max_order)


def split_context(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Split each phrase at its last space into ``(context, word, cnt)``, dropping unigrams."""
    return counts.filter(col("phrase").contains(" ")).select(
        *by,
        text.leading_words("phrase").alias("context"),
        text.last_word("phrase").alias("word"),
        "cnt",
    )
