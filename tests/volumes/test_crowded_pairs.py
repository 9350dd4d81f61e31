"""Check that phrases starting with a skewed bigram are distributed across tasks."""

from __future__ import annotations

from lexmill.jobs import prediction
from lexmill.operators import ngrams
from tests.rows import write_text_file, collect_sorted
from tests.traffic import traffic
from tests.volumes.texts import WORDS, expected_phrase_counts

# Synthetic skewed data: a third of all phrases begin with the same two words.
LINES = [f"of the {a} of the {b} of the" for a in WORDS for b in WORDS[:40]]


def test_skewed_bigram_is_spread_across_partitions(
    spark, nothing_is_small, tmp_path, monkeypatch
):
    monkeypatch.setattr(ngrams, "BYTES_PER_COUNTING_TASK", 3500)
    monkeypatch.setattr(ngrams, "MAX_TASK_LOAD", 4)
    monkeypatch.setattr(ngrams, "PROBE_EVERY_LINE", 64)
    books_dir = write_text_file(tmp_path / "books", *LINES, *LINES[:9])
    with traffic(spark) as metrics:
        result_df = prediction.count_phrases(spark, books_dir, f"{tmp_path}/counts")
    assert collect_sorted(result_df.drop("n")) == sorted(
        expected_phrase_counts([*LINES, *LINES[:9]]).items()
    )
    files = [
        part.read_text().splitlines() for part in (tmp_path / "counts").rglob("part-*")
    ]
    assert all(lines == sorted(lines) for lines in files)
    hot_key_counts = [
        sum(line.startswith("of the ") for line in lines) for lines in files
    ]
    assert max(hot_key_counts) < sum(hot_key_counts) / 5
    assert metrics["shuffled"] < 3 * len(LINES)
