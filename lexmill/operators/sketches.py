"""Approximate queries using bounded-size sketches with known error bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    col,
    concat_ws,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lexmill.functions import text
from lexmill.functions.dates import utc_date
from lexmill.operators import ngrams
from lexmill.operators.graph import with_reverse_arcs
from lexmill.operators.ngrams import MAX_ORDER
from lexmill.operators.partitioning import PrepartitionedTable, union_all
from lexmill.operators.relevance import tfidf_scores
from lexmill.sources.scratch import materialize

# HyperLogLog precision (log2 of the bucket count): standard error 0.8% for phrases, 3.3% for reach.
PHRASE_SKETCH_BITS = 14
REACH_SKETCH_BITS = 10

# Count-min sketch: three rows of 2**19 counters, indexed by disjoint bits of one 64-bit hash.
# By Markov's inequality, under 0.7% of estimates are too high by 1/100000 of all occurrences.
COUNTER_ROWS = 3
COUNTER_BITS = 19

# Blocked Bloom filter: a key sets six bits of one 64-bit word. False positive rate is about 0.5%.
KEYS_PER_FILTER_WORD = 4
BITS_SET_PER_KEY = 6

# Frequent-item sketches are first merged in this many groups, so no single task merges them all.
MERGE_GROUPS = 256


def daily_phrase_sketches(books: DataFrame, max_order: int = MAX_ORDER) -> DataFrame:
    """Build mergeable daily HLL sketches of phrases, as ``(load_date, n, occurrences, sketch)``."""
    dated = books.withColumn("load_date", utc_date("loaded_at"))
    summaries = [
        struct(
            lit(n).alias("n"),
            count(f"w{n}").alias("occurrences"),
            hll_sketch_agg(ngrams.window_phrase(n), PHRASE_SKETCH_BITS).alias("sketch"),
        )
        for n in range(1, max_order + 1)
    ]
    load_dates = dated.select("load_date").distinct()
    return (
        union_all(
            ngrams.build_word_windows(dated, max_order, ["load_date"]), load_dates
        )
        .groupBy("load_date")
        .agg(array(*summaries).alias("summaries"))
        .select("load_date", inline("summaries"))
    )


def phrase_growth(daily_sketches: DataFrame) -> DataFrame:
    """Return cumulative phrase counts by day, as ``(load_date, n, occurrences, n_distinct)``.

    The sketches may come from multiple runs over different texts, even for the same day.
    """
    cumulative_window = Window.partitionBy("n").orderBy("load_date")
    return daily_sketches.select(
        "load_date",
        "n",
        F.sum("occurrences").over(cumulative_window).alias("occurrences"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "n_distinct"
        ),
    ).distinct()


def frequent_phrases(
    lines: DataFrame, inverse_support: int = 5000, max_order: int = MAX_ORDER
) -> DataFrame:
    """Find heavy-hitter phrases, as ``(phrase, n, estimate)``.

    A phrase is reported if it makes up at least ``1/inverse_support`` of the n-grams of its order.
    A single pass builds frequent-item sketches with eight counters per possible result. Estimates
    never undercount, and overcount by less than half the reporting threshold.
    """
    n_counters = 8 * inverse_support
    return (
        ngrams.extract_ngrams(lines, max_order)
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("n", "merge_group")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(phrase, {n_counters})").alias("summary"),
        )
        .groupBy("n")
        .agg(
            F.sum("total").alias("total"),
            expr(f"approx_top_k_combine(summary, {n_counters})").alias("summary"),
        )
        .selectExpr(
            "n",
            "total",
            f"inline(approx_top_k_estimate(summary, {2 * inverse_support}))",
        )
        .filter(col("count") >= col("total") / inverse_support)
        .select(col("item").alias("phrase"), "n", col("count").alias("estimate"))
    )


def _explode_counters(phrases: DataFrame) -> DataFrame:
    width = 1 << COUNTER_BITS
    counters = [
        shiftright("digest", row * COUNTER_BITS).bitwiseAND(width - 1).cast("int")
        + row * width
        for row in range(COUNTER_ROWS)
    ]
    hashed = phrases.select("phrase", xxhash64("phrase").alias("digest"))
    return hashed.select("phrase", explode(array(*counters)).alias("counter"))


def build_count_min_sketch(lines: DataFrame, max_order: int = MAX_ORDER) -> DataFrame:
    """Build a count-min sketch of all phrases, as ``(counter, cnt)``.

    See Cormode and Muthukrishnan (2005).
    """
    increments = _explode_counters(ngrams.extract_ngrams(lines, max_order))
    return increments.groupBy("counter").agg(count("*").alias("cnt"))


def typed_phrases(prompts: DataFrame, max_order: int = MAX_ORDER) -> DataFrame:
    """Return the distinct prompts of 1 to ``max_order`` words, as ``phrase``."""
    tokens = prompts.select(text.words("prompt").alias("tokens"))
    short_prompts = tokens.filter(size("tokens").between(1, max_order))
    return short_prompts.select(concat_ws(" ", "tokens").alias("phrase")).distinct()


def estimate_counts(sketch: DataFrame, phrases: DataFrame) -> DataFrame:
    """Query a count-min sketch for ``(phrase, estimate)``. Estimates never undercount."""
    counter_values = (
        _explode_counters(phrases).join(sketch, "counter", "left").fillna({"cnt": 0})
    )
    return counter_values.groupBy("phrase").agg(F.min("cnt").alias("estimate"))


def _bloom_slot(key_col: str, n_words: int) -> dict[str, Column]:
    digest = f"xxhash64({key_col}, 1)"
    positions = [
        f"int(shiftright({digest}, {6 * i}) & 63)" for i in range(BITS_SET_PER_KEY)
    ]
    bits = [f"shiftleft(1L, {position})" for position in positions]
    return {
        "word_no": pmod(xxhash64(key_col), lit(n_words)),
        "mask": expr(" | ".join(bits)),
    }


def bloom_size_in_words(n_keys: int) -> int:
    """Return the number of 64-bit words a Bloom filter needs for ``n_keys`` keys."""
    return n_keys // KEYS_PER_FILTER_WORD + 1


def build_bloom_filter(keys: DataFrame, key_col: str, n_words: int) -> DataFrame:
    """Build a Bloom filter as a ``(word_no, bits)`` table, so it need not fit on one machine."""
    slots = keys.withColumns(_bloom_slot(key_col, n_words))
    return slots.groupBy("word_no").agg(bit_or("mask").alias("bits"))


def probe_bloom_filter(
    bloom: DataFrame, n_words: int, keys: DataFrame, key_col: str
) -> DataFrame:
    """Add ``may_hit`` to distinct ``keys``; false means the key is definitely not in the filter."""
    probed = keys.withColumns(_bloom_slot(key_col, n_words)).join(
        bloom, "word_no", "left"
    )
    may_hit = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
    return probed.select(*keys.columns, may_hit.alias("may_hit"))


def score_quantiles(
    articles: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Return ``(percentile, score)`` over all TF-IDF scores, with rank error <= ``1/accuracy``."""
    scores = percentile_approx("score", [p / 100 for p in percentiles], accuracy)
    summary = tfidf_scores(articles).agg(scores.alias("score"))
    labeled = summary.withColumn("percentile", lit(list(percentiles)))
    return labeled.select(inline(arrays_zip("percentile", "score")))


def link_reach(edges: DataFrame, max_hops: int = 3) -> DataFrame:
    """Estimate how many vertices can reach each vertex within ``hops`` arcs.

    Returns ``(vertex, hops, n_supporters)``. Each vertex keeps a HyperLogLog sketch of the vertices
    that reach it and merges its in-neighbors' sketches once per hop (Boldi, Rosa and Vigna, 2011),
    so paths are never enumerated.
    """
    # Self-loops make each vertex count itself and carry its sketch over to the next hop.
    target = when(col("is_forward"), col("dst")).otherwise(col("src"))
    targets = explode(array_distinct(array("src", target))).alias("dst")
    arcs = materialize(with_reverse_arcs(edges).select("src", targets).distinct())
    source_sketch = hll_sketch_agg(xxhash64("src"), REACH_SKETCH_BITS).alias("sketch")
    hop_sketches = [materialize(arcs.groupBy("dst").agg(source_sketch))]
    with PrepartitionedTable(arcs, "src") as arcs_by_src:
        for _ in range(max_hops - 1):
            incoming = arcs_by_src.join(hop_sketches[-1].toDF("src", "sketch")).groupBy(
                "dst"
            )
            hop_sketches.append(
                materialize(incoming.agg(hll_union_agg("sketch").alias("sketch")))
            )
    estimates = union_all(
        *(df.withColumn("hops", lit(i + 1)) for i, df in enumerate(hop_sketches))
    )
    running_max = F.max(hll_sketch_estimate("sketch")).over(
        Window.partitionBy("dst").orderBy("hops")
    )
    return estimates.select("dst", "hops", running_max).toDF(
        "vertex", "hops", "n_supporters"
    )
