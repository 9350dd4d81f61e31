"""Holdout evaluation of language models trained on books: accuracy and perplexity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    exp,
    explode,
    lit,
    ln,
    when,
)

from lexmill.functions import text
from lexmill.operators import ngrams
from lexmill.operators.language_model import TOP_N, model_from_counts
from lexmill.operators.ngrams import MAX_ORDER, THRESHOLD
from lexmill.operators.partitioning import integer_range, skew_join, union_all
from lexmill.sources.scratch import materialize, materialize_with_metrics

HOLDOUT_INTERVAL = 10


def flag_holdout_lines(books: DataFrame, interval: int = HOLDOUT_INTERVAL) -> DataFrame:
    """Add ``held_out``, true where ``line_no`` is a multiple of ``interval``."""
    return books.withColumn("held_out", col("line_no") % interval == 0)


def count_phrases_by_split(
    lines: DataFrame, max_order: int = MAX_ORDER, with_trials: bool = False
) -> DataFrame:
    """Return ``(phrase, train_cnt, held_cnt)``, counting training and holdout splits in one pass.

    ``with_trials`` adds ``trial_cnt``, how often a word follows a context in the held-out lines.
    """
    trial_cols = ["trial_cnt"] if with_trials else []
    conditions = {"train_cnt": ~col("held_out"), "held_cnt": col("held_out")}
    conditions |= dict.fromkeys(trial_cols, col("held_out"))
    flagged = lines.withColumns(
        {name: when(cond, 1).otherwise(0) for name, cond in conditions.items()}
    )
    return ngrams.aggregate_phrases(
        flagged, dict.fromkeys(conditions, "sum"), max_order, followed=trial_cols
    )


def compute_holdout_accuracy(
    lines: DataFrame, threshold: int = THRESHOLD, max_order: int = MAX_ORDER
) -> DataFrame:
    """Count holdout trials, covered trials, top-N hits and top-1 hits per context length.

    ``lines`` must have a ``held_out`` flag. Holdout counts are passed through the model build, so
    each entry includes its hit count and its context's trial count. This avoids storing or joining
    the many trials whose context is not in the model; the total is derived from line lengths.
    """
    counts = count_phrases_by_split(
        lines, max_order, with_trials=True
    ).withColumnRenamed("train_cnt", "cnt")
    model = model_from_counts(counts, threshold, TOP_N, carry=["held_cnt", "trial_cnt"])
    is_top1 = col("pos") == 1
    metric_cols = {
        "n_covered": when(is_top1, col("context_trial_cnt")),
        f"n_top{TOP_N}": col("held_cnt"),
        "n_top1": when(is_top1, col("held_cnt")),
    }
    entries = model.withColumns(
        {"context_length": text.phrase_order("context"), **metric_cols}
    )

    context_lengths = lit(list(range(1, max_order))).cast("array<int>")
    trials = (
        lines.filter("held_out")
        .groupBy(array_size(text.words("line")).alias("n_words"))
        .count()
        .withColumn("context_length", explode(context_lengths))
        .filter(col("n_words") > col("context_length"))
        .withColumn("n_trials", col("count") * (col("n_words") - col("context_length")))
    )
    agg_exprs = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("n_trials", *metric_cols)
    ]
    return (
        union_all(
            entries,
            trials,
            integer_range(lines.sparkSession, "context_length", 1, max_order - 1),
        )
        .groupBy("context_length")
        .agg(*agg_exprs)
    )


def compute_book_perplexity(books: DataFrame) -> DataFrame:
    """Return ``(book_id, n_pairs, n_unseen, perplexity)`` for an add-one smoothed bigram model.

    The model is trained on all lines that are not ``held_out`` and evaluated on each book's
    held-out lines.
    """
    tagged = books.withColumn("book_id", when(col("held_out"), col("book_id")))
    bigrams = materialize(ngrams.count_word_pairs(tagged, ["book_id"]))
    training = bigrams.filter(col("book_id").isNull())
    word_counts, metrics = materialize_with_metrics(
        training.groupBy("w1").agg(F.sum("cnt").alias("word_cnt")), n_words=count("*")
    )
    bigram_counts = training.select("w1", "w2", col("cnt").alias("pair_cnt"))
    holdout = bigrams.dropna()
    scored = skew_join(holdout, bigram_counts, ["w1", "w2"], "left")
    scored = skew_join(scored, word_counts, "w1", "left", load=holdout)
    scored = scored.fillna(0, ["pair_cnt", "word_cnt"])
    # Add 1 to the vocabulary size to account for out-of-vocabulary words.
    probability = (col("pair_cnt") + 1) / (col("word_cnt") + metrics["n_words"] + 1)
    return scored.groupBy("book_id").agg(
        F.sum("cnt").alias("n_pairs"),
        F.sum(when(col("pair_cnt") == 0, col("cnt")).otherwise(0)).alias("n_unseen"),
        exp(-F.sum(col("cnt") * ln(probability)) / F.sum("cnt")).alias("perplexity"),
    )
