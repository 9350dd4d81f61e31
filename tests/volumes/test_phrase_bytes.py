"""Check that shuffled phrases are compressed to fewer bytes than their raw text."""

from __future__ import annotations

from random import Random

import pytest

from lexmill.jobs import prediction
from lexmill.operators import model_evaluation
from tests.rows import collect_dict, write_text_file
from tests.traffic import traffic
from tests.volumes.texts import WORDS, expected_phrase_counts

pytestmark = pytest.mark.usefixtures("nothing_is_small", "two_cores")

# Synthetic data. A five-word phrase takes 14 bytes uncompressed.
LINES = [" ".join(Random(i).choices(WORDS[:8], k=40)) for i in range(2000)]
N_WORDS = 40 * len(LINES)


def test_count_phrases_shuffles_few_bytes_per_word(spark, tmp_path):
    books_dir = write_text_file(tmp_path / "books", *LINES)
    with traffic(spark) as metrics:
        result_df = prediction.count_phrases(
            spark, books_dir, f"{tmp_path}/counts", compression="gzip"
        )
    assert collect_dict(result_df.drop("n")) == expected_phrase_counts(LINES)
    assert metrics["shuffled_bytes"] < 7 * N_WORDS


def test_count_phrases_by_split_shuffles_few_bytes_per_word(spark, frame):
    lines = frame(
        "held_out boolean, line string",
        [(i < 99, line) for i, line in enumerate(LINES)],
    )
    with traffic(spark) as metrics:
        actual = sorted(
            map(tuple, model_evaluation.count_phrases_by_split(lines).collect())
        )
    train = expected_phrase_counts(LINES[99:])
    holdout = expected_phrase_counts(LINES[:99])
    assert actual == sorted(
        (phrase, train[phrase], holdout[phrase]) for phrase in train + holdout
    )
    assert metrics["shuffled_bytes"] < 7 * N_WORDS
