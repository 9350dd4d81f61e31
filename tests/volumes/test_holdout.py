"""Check that holdout evaluation adds little shuffle or I/O beyond phrase counting."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col

from lexmill.operators import model_evaluation, ngrams
from lexmill.session import temporary_settings
from tests.rows import collect_dict, collect_sorted
from tests.traffic import traffic
from tests.volumes.texts import WORDS, expected_phrase_counts

pytestmark = pytest.mark.usefixtures("nothing_is_small", "two_cores")

HOLDOUT_SCHEMA = "held_out boolean, line string"

# Synthetic data: long lines with few repeated phrases, and short lines with mostly repeated ones.
VARIED_LINES = [" ".join(Random(i).choices(WORDS, k=40)) for i in range(1000)]
N_WORDS = 40 * len(VARIED_LINES)
SMALL_VOCAB_LINES = [
    " ".join(Random(i).choices("aaaaaaabcdefg", k=i % 9)) for i in range(2000)
]


def _split_holdout(lines: list[str], interval: int) -> list[tuple[bool, str]]:
    return [(i % interval == 0, line) for i, line in enumerate(lines)]


def _expected_accuracy(
    rows: list[tuple[bool, str]], threshold: int = 2, max_order: int = 5
) -> list[tuple]:
    train = expected_phrase_counts(
        [line for held_out, line in rows if not held_out], max_order
    )
    model = defaultdict(list)
    stats_by_length = {length: [0] * 4 for length in range(1, max_order)}
    for phrase in sorted(train, key=lambda phrase: (-train[phrase], phrase)):
        context, _, word = phrase.rpartition(" ")
        if train[phrase] > threshold and len(model[context]) < 5:
            model[context].append(word)
    for phrase, count in expected_phrase_counts(
        [line for held_out, line in rows if held_out], max_order
    ).items():
        context, _, word = phrase.rpartition(" ")
        if context:
            top_words = model[context]
            for i, condition in enumerate(
                [True, bool(top_words), word in top_words, word in top_words[:1]]
            ):
                stats_by_length[phrase.count(" ")][i] += count * condition
    return [(length, *stats) for length, stats in stats_by_length.items()]


def test_rare_holdout_phrases_are_not_materialized_or_joined(spark, frame):
    rows = _split_holdout(VARIED_LINES, 2)
    with traffic(spark) as metrics:
        actual = collect_sorted(
            model_evaluation.compute_holdout_accuracy(frame(HOLDOUT_SCHEMA, rows))
        )
    assert actual == _expected_accuracy(rows)
    assert metrics["shuffled"] < N_WORDS / 5
    assert metrics["bytes"] < 10 * N_WORDS


def test_lines_and_phrases_are_sorted_and_compressed_for_shuffle(spark, frame):
    with traffic(spark) as metrics:
        result_df = ngrams.count_ngrams(
            frame(HOLDOUT_SCHEMA, _split_holdout(VARIED_LINES, 2))
        ).drop("n")
        assert collect_dict(result_df) == expected_phrase_counts(VARIED_LINES)
    assert metrics["shuffled"] < len(VARIED_LINES) / 2
    assert metrics["shuffled_bytes"] < 6.8 * N_WORDS


@pytest.mark.parametrize(
    "threshold, max_order", [(2, 5), (0, 3), (2, 2), (2, 1), (10**6, 5)]
)
def test_context_at_end_of_line_is_not_scored(spark, frame, threshold, max_order):
    rows = _split_holdout(SMALL_VOCAB_LINES, 4)
    lines = frame(
        HOLDOUT_SCHEMA,
        [*rows, (True, None), (False, None), (True, "?"), (None, "a a b")],
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        actual = collect_sorted(
            model_evaluation.compute_holdout_accuracy(lines, threshold, max_order)
        )
    assert actual == _expected_accuracy(rows, threshold, max_order)


def test_holdout_accuracy_is_correct_with_skewed_bigrams(frame, monkeypatch):
    monkeypatch.setattr(ngrams, "_crowded_pairs", lambda lines, n_tasks: ["a a", "b a"])
    rows = _split_holdout(SMALL_VOCAB_LINES, 4)
    result_df = model_evaluation.compute_holdout_accuracy(frame(HOLDOUT_SCHEMA, rows))
    assert collect_sorted(result_df) == _expected_accuracy(rows)


def test_count_ngrams_handles_invalid_utf8(frame):
    # Synthetic data: these bytes are deliberately invalid UTF-8.
    raw_df = frame("line binary", [(b"caf\xe9 au\xfflait",)] * 2)
    result_df = ngrams.count_ngrams(raw_df.select(col("line").cast("string"))).drop("n")
    assert collect_dict(result_df) == expected_phrase_counts(["caf au lait"] * 2)
