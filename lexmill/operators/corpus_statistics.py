"""Corpus-level word and phrase statistics for books."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    least,
    lit,
    ln,
    struct,
    try_divide,
    when,
)

from lexmill.operators import ngrams
from lexmill.operators.language_model import TOP_N
from lexmill.operators.ngrams import MAX_ORDER, THRESHOLD
from lexmill.operators.partitioning import integer_range, skew_join, union_all
from lexmill.operators.ranking import by_score, add_running_sums, top_k_per_group
from lexmill.sources.scratch import materialize, materialize_with_metrics


def word_frequency_ranks(books: DataFrame) -> DataFrame:
    """Rank all words by frequency and compute their cumulative coverage of the corpus.

    Returns ``(word, cnt, n_books, pos, coverage)``.
    """
    per_book = (
        ngrams.build_word_windows(books, 1, ["book_id"])
        .groupBy("book_id", "w1")
        .count()
    )
    vocabulary, metrics = materialize_with_metrics(
        per_book.groupBy(col("w1").alias("word")).agg(
            F.sum("count").alias("cnt"), count("*").alias("n_books")
        ),
        n_words=F.sum("cnt"),
    )
    order = [desc("cnt"), "word"]
    ranked = add_running_sums(vocabulary, [], order, pos=lit(1), covered=col("cnt"))
    coverage = col("covered") / lit(metrics["n_words"]).cast("double")
    return ranked.withColumn("coverage", coverage).drop("covered")


def threshold_sweep(
    counts: DataFrame,
    thresholds: Sequence[int] = (0, 1, 2, 5, 10),
    top_n: int = TOP_N,
    max_order: int = MAX_ORDER,
) -> DataFrame:
    """Compute model size and text coverage per pruning threshold and n-gram order.

    All thresholds are aggregated in a single pass over the counts. If the input is partitioned by
    ``head``, only single-word contexts, which span several heads, are shuffled.
    """

    def sum_or_zero(value: Column, name: str) -> Column:
        return coalesce(F.sum(value), lit(0)).alias(name)

    def sum_capped(name: str, max_value: int) -> Column:
        limit = when(col("context").isNotNull(), max_value)
        return sum_or_zero(least(col(name), limit), name)

    context_aggs = [sum_or_zero(col("cnt"), "total")]
    word_aggs = []
    order_aggs = []
    summaries = []
    for i, threshold in enumerate(thresholds):
        above_threshold = col("cnt") > threshold
        n_retained = col(f"kept_{i}")
        context_aggs += [
            count_if(above_threshold).alias(f"kept_{i}"),
            sum_or_zero(when(above_threshold, col("cnt")), f"covered_{i}"),
        ]
        word_aggs += [
            sum_or_zero(n_retained, f"phrases_{i}"),
            count_if(n_retained > 0).alias(f"contexts_{i}"),
            sum_or_zero(
                when(n_retained > top_n, top_n).otherwise(n_retained), f"cells_{i}"
            ),
            sum_or_zero(col(f"covered_{i}"), f"covered_{i}"),
        ]
        order_aggs += [
            sum_or_zero(col(f"phrases_{i}"), f"phrases_{i}"),
            sum_capped(f"contexts_{i}", 1),
            sum_capped(f"cells_{i}", top_n),
            sum_or_zero(col(f"covered_{i}"), f"covered_{i}"),
        ]
        summaries.append(
            struct(
                lit(threshold).alias("threshold"),
                "n",
                col(f"phrases_{i}").alias("n_phrases"),
                col(f"contexts_{i}").alias("n_contexts"),
                col(f"cells_{i}").alias("n_cells"),
                try_divide(f"covered_{i}", "total").alias("coverage"),
            )
        )
    keys = ["head", "n"] if "head" in counts.columns else ["n"]
    contexts = (
        ngrams.split_context(counts, keys)
        .groupBy(*keys, "context")
        .agg(*context_aggs)
        .groupBy("n", when(col("n") == 2, col("context")).alias("context"))
        .agg(sum_or_zero(col("total"), "total"), *word_aggs)
    )
    return (
        union_all(contexts, integer_range(counts.sparkSession, "n", 2, max_order))
        .groupBy("n")
        .agg(sum_or_zero(col("total"), "total"), *order_aggs)
        .select(inline(array(*summaries)))
    )


def collocations(lines: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Score bigrams by pointwise mutual information (PMI).

    Returns ``(first_word, second_word, cnt, pmi)``.
    """
    bigrams, metrics = materialize_with_metrics(
        ngrams.count_word_pairs(lines), n_words=F.sum("cnt")
    )
    word_counts = materialize(bigrams.groupBy("w1").agg(F.sum("cnt").alias("cnt")))
    word_counts = ngrams.prune_counts(word_counts, threshold)
    frequent = ngrams.prune_counts(
        bigrams.toDF("first_word", "second_word", "cnt"), threshold
    )
    frequent = frequent.dropna()
    joined = frequent
    for position in ("first", "second"):
        marginal_counts = word_counts.toDF(f"{position}_word", f"{position}_cnt")
        joined = skew_join(joined, marginal_counts, f"{position}_word", load=frequent)
    observed = col("cnt") * lit(metrics["n_words"]).cast("double")
    expected = col("first_cnt").cast("double") * col("second_cnt")
    pmi = ln(observed / expected).alias("pmi")
    return joined.select("first_word", "second_word", "cnt", pmi)


def book_keywords(
    books: DataFrame, k: int = 10, max_order: int = 3, threshold: int = THRESHOLD
) -> DataFrame:
    """Return each book's top ``k`` phrases by TF-IDF as ``(book_id, phrase, tf, score, pos)``."""
    n_books = books.select("book_id").distinct().count()
    counts = ngrams.count_ngrams_by_head(books, max_order, ["book_id"])
    counts = counts.withColumn(
        "df", count("*").over(Window.partitionBy("head", "phrase"))
    )
    scored = ngrams.prune_counts(counts, threshold).select(
        "book_id",
        "phrase",
        col("cnt").alias("tf"),
        (col("cnt") * ln(n_books / col("df"))).alias("score"),
    )
    return top_k_per_group(scored, ["book_id"], by_score("score", "phrase"), k)
