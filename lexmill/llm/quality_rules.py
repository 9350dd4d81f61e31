"""Heuristic document quality statistics and isolation forest anomaly detection.

Two fixed rules reject documents that are too short or too repetitive. The rest need no hand-tuned
thresholds: random splits isolate a document with unusual statistics in few steps, and the anomaly
score threshold is calibrated on labelled documents.
"""

from __future__ import annotations

import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, floor

from lexmill.llm.isolation_forest import IsolationForest, fit_forest
from lexmill.llm.labelled import bounded_sample, resolve_majority_labels
from lexmill.llm.stop_words import STOP_WORDS
from lexmill.llm.texts import SLICE_ROWS, map_texts
from lexmill.operators.partitioning import ensure_parallelism
from lexmill.sources.scratch import materialize, materialize_with_metrics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

N_TREES = 200
TREE_ROWS = 256
MAX_SAMPLE_ROWS = 20_000
SCORE_STEPS = 1000

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_capitals",
    "n_punctuation",
    "n_plain_words",
)

# Rates are smoothed with this many pseudo-words at the corpus average, so that sampling noise does
# not make short documents look anomalous.
_PRIOR_WORDS = 20
_STOP_WORDS = frozenset(word.encode() for word in STOP_WORDS)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[i:] for i in range(REPEAT_WINDOW))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, ngrams), np.int64, len(ngrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW)))


def _compute_statistics(text: bytes) -> dict[str, int]:
    def count_bytes(byte_values: bytes) -> int:
        return len(text) - len(text.translate(None, byte_values))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text)
        - count_bytes(string.whitespace.encode() + _CONTINUATION_BYTES),
        "n_symbols": count_bytes(b"#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stop_words": sum(map(_STOP_WORDS.__contains__, words)),
        "n_capitals": count_bytes(string.ascii_uppercase.encode()),
        "n_punctuation": count_bytes(string.punctuation.encode()),
        "n_plain_words": sum(map(str.isalpha, text.decode(errors="replace").split())),
    }


def rule_statistics(text: Column | str) -> Column:
    """Compute a struct of ``STATISTICS`` over the full text. All fields are zero for null text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by repeated 5-grams. ``n_plain_words`` counts purely alphabetic words.
    """
    return map_texts(
        _compute_statistics, text, pa.struct(dict.fromkeys(STATISTICS, pa.int64()))
    )


def _fails_fixed_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _smoothed_rates(totals: dict[str, int | None]) -> Column:
    """Return the per-word rate of each statistic, smoothed towards its corpus-wide rate."""
    prior = {
        name: (totals[name] or 0) / (totals["n_words"] or 1) for name in STATISTICS[1:]
    }
    n_words = col("n_words") + _PRIOR_WORDS
    return array(
        *((col(name) + _PRIOR_WORDS * rate) / n_words for name, rate in prior.items())
    )


def _to_feature_matrix(rates: pa.ListArray) -> np.ndarray:
    return rates.flatten().to_numpy().reshape(len(rates), len(STATISTICS) - 1)


def _anomaly_score(forest: IsolationForest) -> Column:
    def score_batch(rates: pa.Array) -> pa.Array:
        chunks = np.array_split(_to_feature_matrix(rates), len(rates) // SLICE_ROWS + 1)
        return pa.array(
            np.concatenate([forest.anomaly_scores(chunk) for chunk in chunks])
        )

    return arrow_udf(score_batch, "double")("rates")


def calibrate_threshold(scored: DataFrame) -> float:
    """Return the ``anomaly`` rejection threshold that minimizes errors against ``label``.

    Ties resolve to the middle candidate. Returns infinity if no threshold beats keeping every row.
    """
    score_bin = floor(col("anomaly") * SCORE_STEPS).alias("step")
    bins, gains = (
        scored.groupBy(score_bin).agg(F.sum(1 - 2 * col("label"))).toArrow().columns
    )
    gain_per_bin = np.bincount(bins.to_numpy(), gains.to_numpy(), SCORE_STEPS + 1)
    cum_gain = np.cumsum(gain_per_bin[::-1])[::-1]
    best_bins = np.flatnonzero(cum_gain == cum_gain.max())
    return (
        float(best_bins[len(best_bins) // 2] / SCORE_STEPS)
        if cum_gain.max() > 0
        else math.inf
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    n_trees: int = N_TREES,
    rows_per_tree: int = TREE_ROWS,
    max_sample_rows: int = MAX_SAMPLE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the statistics, ``base_failed``, ``kept`` and ``anomaly`` for each row.

    ``labels`` has ``(doc_id, label)`` rows. The forest is trained on at most ``max_sample_rows``
    positive examples, since common kinds of low-quality text would otherwise look like inliers.
    The threshold is calibrated on all labelled documents that pass the fixed rules. Null and empty
    texts fail those rules. Unless there are both positive and negative examples, only the fixed
    rules apply. Other columns are ignored.
    """
    stats = ensure_parallelism(docs.select("doc_id", "text"))
    stats = stats.select("doc_id", rule_statistics("text").alias("of")).select(
        "doc_id", "of.*"
    )
    stats, totals = materialize_with_metrics(
        stats, **{name: F.sum(name) for name in STATISTICS}
    )
    features = stats.withColumns(
        {"base_failed": _fails_fixed_rules(), "rates": _smoothed_rates(totals)}
    )

    examples = features.filter(~col("base_failed")).select("doc_id", "rates")
    examples = materialize(
        examples.join(materialize(resolve_majority_labels(labels)), "doc_id")
    )
    sample = bounded_sample(
        examples.filter(col("label") == 1), max_sample_rows
    ).toArrow()
    anomaly = _anomaly_score(
        fit_forest(
            _to_feature_matrix(sample["rates"].combine_chunks()), n_trees, rows_per_tree
        )
    )
    threshold = (
        calibrate_threshold(examples.withColumn("anomaly", anomaly))
        if len(sample) > 1
        else math.inf
    )

    is_kept = (~col("base_failed") & (col("anomaly") < threshold)).alias("kept")
    scored = features.withColumn("anomaly", anomaly)
    return scored.select("doc_id", *STATISTICS, "base_failed", is_kept, "anomaly")
