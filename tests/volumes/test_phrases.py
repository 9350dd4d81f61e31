"""Check that phrase counting shuffles about one row per word rather than one per phrase."""

from __future__ import annotations

import gzip
import math
from collections import Counter
from datetime import datetime

import pytest

from lexmill.jobs import prediction
from lexmill.operators import corpus_statistics, model_evaluation, ngrams
from lexmill.plans import counting
from lexmill.session import temporary_settings
from lexmill.streaming.prediction import PhraseCountStream
from tests.rows import collect_dict, write_text_file, collect_sorted, write_tables
from tests.traffic import traffic
from tests.volumes.texts import LINES, N_WORDS, expected_phrase_counts

pytestmark = pytest.mark.usefixtures("nothing_is_small")


def test_counts_are_grouped_by_language_across_arrow_batches(spark, frame):
    texts = {
        "en": [*LINES[:150], *["a a a a a a a", "a", "a b"] * 99],
        None: LINES[150:],
    }
    rows = [
        (lang, line)
        for lang, lines in texts.items()
        for line in [*lines, None, "", "?"]
    ]
    arrow_settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    with temporary_settings(spark, arrow_settings), traffic(spark) as metrics:
        actual = ngrams.count_ngrams(
            frame("lang string, line string", rows), by=["lang"]
        ).collect()
    expected = [
        (lang, *count)
        for lang in texts
        for count in expected_phrase_counts(texts[lang]).items()
    ]
    assert Counter((row.lang, row.phrase, row.cnt) for row in actual) == Counter(
        expected
    )
    assert metrics["shuffled"] < 1.3 * N_WORDS


def test_micro_batch_shuffles_one_row_per_word(spark, frame, tmp_path):
    rows = [(line, datetime(2024, 3, 1 + i % 28)) for i, line in enumerate(LINES)]
    stream = PhraseCountStream(spark, str(tmp_path))
    with traffic(spark) as metrics:
        stream.apply(frame("line string, loaded_at timestamp", rows), 0)
    assert collect_dict(
        stream.counts.read().select("phrase", "cnt")
    ) == expected_phrase_counts(LINES)
    assert metrics["shuffled"] < 1.3 * N_WORDS


def test_task_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ngrams, "BYTES_PER_COUNTING_TASK", 500)
    books_dir = write_text_file(tmp_path / "books", *LINES)
    with traffic(spark) as metrics:
        result_df = prediction.count_phrases(spark, books_dir, f"{tmp_path}/counts")
    assert collect_dict(result_df.drop("n")) == expected_phrase_counts(LINES)
    assert metrics["fullest_task"] < N_WORDS / 12


def test_training_writes_all_counts_sorted_and_gzipped(spark, tmp_path):
    books_dir = write_text_file(tmp_path / "books", *LINES)
    prediction.train_model(spark, books_dir, f"{tmp_path}/counts", f"{tmp_path}/store")
    files = [
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "counts").rglob("*.gz")
    ]
    files = [content.decode().splitlines() for content in files]
    assert all(lines == sorted(lines) for lines in files)
    expected = [
        f"{phrase}\t{count}" for phrase, count in expected_phrase_counts(LINES).items()
    ]
    assert sorted(line for lines in files for line in lines) == sorted(expected)


def test_add_delivery_shuffles_one_row_per_word(spark, tmp_path):
    books_dir = write_text_file(tmp_path / "books", *LINES)
    with traffic(spark) as metrics:
        result_df = prediction.add_delivery(
            spark, books_dir, f"{tmp_path}/table", threshold=0
        )
    assert collect_sorted(result_df) == sorted(
        (phrase, 0, n, n) for phrase, n in expected_phrase_counts(LINES).items()
    )
    assert metrics["shuffled"] < 1.3 * N_WORDS


def test_book_keywords_computes_document_frequency_within_partitions(spark, frame):
    books = frame(
        "book_id bigint, line string", [(i % 4, line) for i, line in enumerate(LINES)]
    )
    with traffic(spark) as metrics:
        actual = corpus_statistics.book_keywords(books).collect()
    counts = [expected_phrase_counts(LINES[book_id::4], 3) for book_id in range(4)]
    assert len(actual) == 40 and metrics["shuffled"] < 1.3 * N_WORDS
    for book_id, phrase, tf, score, _ in actual:
        doc_freq = sum(phrase in book_counts for book_counts in counts)
        assert tf == counts[book_id][phrase] and score == pytest.approx(
            tf * math.log(4 / doc_freq)
        )


def test_count_phrases_by_split_shuffles_one_row_per_word(spark, frame):
    lines = frame(
        "held_out boolean, line string",
        [(i < 20, line) for i, line in enumerate(LINES)],
    )
    with traffic(spark) as metrics:
        actual = collect_sorted(model_evaluation.count_phrases_by_split(lines))
    train = expected_phrase_counts(LINES[20:])
    holdout = expected_phrase_counts(LINES[:20])
    assert actual == sorted(
        (phrase, train[phrase], holdout[phrase]) for phrase in train + holdout
    )
    assert metrics["shuffled"] < 1.3 * N_WORDS


def test_threshold_sweep_aggregates_long_contexts_within_partitions(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"book_lines": [(1, 1, line) for line in LINES]})
    with traffic(spark) as metrics:
        actual = counting.threshold_sweep(spark, data_dir).collect()
    assert len(actual) == 20 and metrics["shuffled"] < 1.3 * N_WORDS
    counts = {
        tuple(phrase.split()): count
        for phrase, count in expected_phrase_counts(LINES).items()
    }
    for threshold, n, *stats, _ in actual:
        context_sizes = Counter(
            p[:-1] for p, count in counts.items() if len(p) == n and count > threshold
        )
        assert stats == [
            context_sizes.total(),
            len(context_sizes),
            sum(min(size, 5) for size in context_sizes.values()),
        ]
