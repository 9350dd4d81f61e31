"""Smoothed language models that reserve probability mass for unseen n-grams."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    instr,
    lit,
    posexplode,
    sequence,
    substr,
    when,
)

from lexmill.functions import text
from lexmill.operators import ngrams
from lexmill.operators.model_evaluation import count_phrases_by_split
from lexmill.operators.ngrams import MAX_ORDER
from lexmill.operators.partitioning import skew_join, union_all, with_group_totals
from lexmill.sources.scratch import materialize, materialize_with_metrics

DISCOUNT = 0.75
MAX_FITTING_PASSES = 500


def kneser_ney_model(lines: DataFrame, discount: float = DISCOUNT) -> DataFrame:
    """Return ``(context, word, probability, backoff_weight)`` for every observed trigram.

    Uses interpolated Kneser-Ney smoothing (Chen and Goodman, 1998): lower orders use continuation
    counts (the number of distinct words preceding a phrase) instead of raw frequencies.
    """
    context_aggs = {"total": F.sum("count"), "n_followers": count("*")}
    backoff_weight = discount * col("n_followers") / col("total")
    interpolated = (col("count") - discount) / col("total") + backoff_weight * col(
        "lower"
    )

    trigrams = materialize(
        ngrams.build_word_windows(lines, 3).dropna().groupBy("w1", "w2", "w3").count()
    )
    bigrams, metrics = materialize_with_metrics(
        trigrams.groupBy("w2", "w3").count(), n=count("*")
    )
    unigram_model = materialize(
        bigrams.groupBy("w3").agg((count("*") / metrics["n"]).alias("lower"))
    )

    bigram_model = with_group_totals(bigrams, ["w2"], **context_aggs)
    bigram_model = skew_join(bigram_model, unigram_model, "w3", load=bigrams)
    bigram_model = bigram_model.select("w2", "w3", interpolated.alias("lower"))

    trigram_model = with_group_totals(trigrams, ["w1", "w2"], **context_aggs)
    return skew_join(trigram_model, bigram_model, ["w2", "w3"], load=trigrams).select(
        ngrams.window_phrase(2).alias("context"),
        col("w3").alias("word"),
        interpolated.alias("probability"),
        backoff_weight.alias("backoff_weight"),
    )


def _trial_patterns(lines: DataFrame, max_order: int) -> DataFrame:
    """Return the per-order probabilities of held-out words, as ``(n_trials, p1, p2, ...)``.

    The longest training phrase ending at a word determines its probability at every order. The
    number of times a phrase is that longest match is its held-out count minus those of the training
    phrases that extend it to the left. Trials can thus be derived without rescanning the text.
    """
    order = text.phrase_order("phrase")
    is_needed = (col("train_cnt") > 0) & ((col("held_cnt") > 0) | (order == 1))
    counts, metrics = materialize_with_metrics(
        count_phrases_by_split(lines, max_order).filter(is_needed),
        n_words=F.sum(when(order == 1, col("train_cnt"))),
    )
    counts = counts.filter(col("held_cnt") > 0)
    higher_order = counts.filter(order > 1).withColumn(
        "context", text.leading_words("phrase")
    )
    contexts = counts.select(
        col("phrase").alias("context"), col("train_cnt").alias("total")
    )
    predictions = union_all(
        counts.filter(order == 1).withColumn(
            "total", lit(metrics["n_words"]).cast("bigint")
        ),
        skew_join(higher_order, contexts, "context"),
    ).select(
        col("phrase").alias("ending"), (col("train_cnt") / col("total")).alias("p")
    )

    without_first_word = substr("phrase", instr("phrase", " ") + 1).alias("phrase")
    extensions = higher_order.select(
        without_first_word, (-col("held_cnt")).alias("held_cnt")
    )
    suffixes = (
        union_all(counts.select("phrase", "held_cnt"), extensions)
        .groupBy("phrase")
        .agg(F.sum("held_cnt").alias("n_trials"))
        .filter(col("n_trials") > 0)
        .withColumn("n", explode(sequence(lit(1), order)))
        .withColumn("ending", F.expr("substring_index(phrase, ' ', -n)"))
    )
    per_order = [
        F.sum(when(col("n") == n, col("p")).otherwise(0.0)).alias(f"p{n}")
        for n in range(1, max_order + 1)
    ]
    key_counts = counts.withColumnRenamed("phrase", "ending")
    scored = skew_join(
        suffixes, materialize(predictions), "ending", load=key_counts, weight="held_cnt"
    )
    return scored.groupBy("phrase", "n_trials").agg(*per_order).drop("phrase")


def _evaluate_log_likelihood(
    patterns: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute a mixture's mean log likelihood, gradient and negative Hessian in one pass."""
    n_orders = len(weights)
    # Array literals are passed to generated code as data, so every iteration reuses the same code.
    weighted = patterns.withColumn("w", explode(array(lit(weights.tolist()))))
    mixture = " + ".join(f"w[{i}] * p{i + 1}" for i in range(n_orders))
    upper_triangle = list(combinations_with_replacement(range(n_orders), 2))
    exprs = [
        "ln(mixture)",
        *(f"p{i + 1} / mixture" for i in range(n_orders)),
        *(f"p{i + 1} * p{j + 1} / (mixture * mixture)" for i, j in upper_triangle),
    ]
    means = (
        weighted.withColumn("mixture", F.expr(mixture))
        .selectExpr(*(f"sum(n_trials * {expr}) / sum(n_trials)" for expr in exprs))
        .first()
    )
    neg_hessian = np.zeros((n_orders, n_orders))
    for (i, j), value in zip(upper_triangle, means[n_orders + 1 :]):
        neg_hessian[i, j] = neg_hessian[j, i] = value
    return means[0], np.array(means[1 : n_orders + 1]), neg_hessian


def _fit_mixture_weights(
    patterns: DataFrame, n_orders: int, tolerance: float
) -> np.ndarray:
    """Maximize the likelihood with Newton steps, using EM when it guarantees a larger gain.

    The log likelihood is concave, so the log of its largest partial derivative bounds the
    optimality gap.
    """
    weights = np.full(n_orders, 1 / n_orders)
    state = _evaluate_log_likelihood(patterns, weights)
    for _ in range(MAX_FITTING_PASSES):
        log_likelihood, gradient, neg_hessian = state
        if math.log(gradient.max()) <= tolerance:
            return weights
        damping = np.diag(np.maximum(1 - gradient, 1e-9) / np.maximum(weights, 1e-300))
        step = np.linalg.solve(neg_hessian + damping, gradient - 1)
        newton_weights = np.maximum(weights + step, weights / 100)
        newton_weights /= newton_weights.sum()
        em_weights = weights * gradient
        em_gain = float(em_weights @ np.log(np.maximum(gradient, 1e-300)))
        weights = newton_weights
        state = _evaluate_log_likelihood(patterns, newton_weights)
        if state[0] - log_likelihood < em_gain:
            weights = em_weights / em_weights.sum()
            state = _evaluate_log_likelihood(patterns, weights)
    raise RuntimeError(f"the weights did not settle in {MAX_FITTING_PASSES} passes")


def interpolation_weights(
    lines: DataFrame, max_order: int = MAX_ORDER, tolerance: float = 5e-4
) -> DataFrame:
    """Fit a weight per n-gram order to maximize ``held_out`` likelihood, as ``(n, weight)``.

    The mean log likelihood converges to within ``tolerance`` of its maximum. The result is empty if
    there are no held-out words to score.
    """
    patterns, metrics = materialize_with_metrics(
        _trial_patterns(lines, max_order), n=count("*")
    )
    weights = (
        _fit_mixture_weights(patterns, max_order, tolerance).tolist()
        if metrics["n"]
        else []
    )
    exploded = posexplode(lit(weights).cast("array<double>")).alias("place", "weight")
    one_row = lines.sparkSession.range(1, numPartitions=1)
    return one_row.select(exploded).select((col("place") + 1).alias("n"), "weight")
