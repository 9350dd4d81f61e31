"""Check each estimate against exact counts to verify its documented error bound."""

from __future__ import annotations

from collections import Counter

import pytest

from lexmill.jobs import summaries
from lexmill.plans import estimates
from lexmill.sources.tables import table_path
from tests import brute_force
from tests.rows import collect_dict, read_table_rows, write_tables


@pytest.fixture(params=["awkward_dir", "small_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _count_book_phrases(data_dir: str) -> Counter:
    return brute_force.phrase_counts(
        row["line"] for row in read_table_rows(data_dir, "book_lines")
    )


def test_phrase_growth(spark, data_dir):
    lines = [
        (row["loaded_at"].date(), row["line"])
        for row in read_table_rows(data_dir, "book_lines")
    ]
    report = estimates.phrase_growth(spark, data_dir).collect()
    actual = {(row.load_date, row.n): row for row in report}
    for load_date in {day for day, _ in lines}:
        counts = brute_force.phrase_counts(
            line for day, line in lines if day <= load_date
        )
        for n in range(1, 6):
            ngram_counts = [
                count
                for phrase, count in counts.items()
                if brute_force.order(phrase) == n
            ]
            row = actual.pop((load_date, n))
            assert row.occurrences == sum(ngram_counts)
            assert row.n_distinct == pytest.approx(len(ngram_counts), rel=0.05, abs=2)
    assert not actual


@pytest.mark.parametrize(
    "data_dir", ["awkward_dir", "medium_dir", "empty_dir"], indirect=True
)
def test_frequent_phrases(spark, data_dir):
    counts = _count_book_phrases(data_dir)
    totals = Counter()
    for phrase, count in counts.items():
        totals[brute_force.order(phrase)] += count
    actual = collect_dict(estimates.frequent_phrases(spark, data_dir).drop("n"))
    assert set(actual) <= set(counts)
    for phrase, count in counts.items():
        error_bound = totals[brute_force.order(phrase)] / 10_000
        if phrase in actual:
            assert error_bound <= count <= actual[phrase] <= count + error_bound
        else:
            assert count < 2 * error_bound


def test_typed_phrase_counts(spark, data_dir):
    counts = _count_book_phrases(data_dir)
    tokenized_prompts = (
        brute_force.words(row["prompt"])
        for row in read_table_rows(data_dir, "prompt_log")
    )
    actual = collect_dict(estimates.typed_phrase_counts(spark, data_dir))
    assert set(actual) == {
        " ".join(words) for words in tokenized_prompts if 1 <= len(words) <= 5
    }
    errors = [estimate - counts[phrase] for phrase, estimate in actual.items()]
    error_bound = 1 + counts.total() / 100_000
    assert all(error >= 0 for error in errors)
    assert sum(error > error_bound for error in errors) <= len(errors) / 100


def test_screened_contexts(spark, data_dir):
    stored_contexts = {
        row["context"] for row in read_table_rows(data_dir, "model_cells")
    }
    prompts = {
        row["prompt_id"]: row["prompt"]
        for row in read_table_rows(data_dir, "prompt_log")
    }
    trim_chars = "".join(map(chr, range(33)))
    prompt_counts = Counter(
        text.strip(trim_chars).lower() for text in prompts.values() if text is not None
    )
    actual = estimates.screened_contexts(spark, data_dir).collect()
    assert {row.context: row.n_prompts for row in actual} == prompt_counts
    assert all(row.may_hit for row in actual if row.context in stored_contexts)
    false_positive_flags = [
        row.may_hit for row in actual if row.context not in stored_contexts
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_context_filter_stays_compact_and_selective_at_scale(spark, tmp_path):
    n = 100_000
    tables = {
        "model_cells": [(f"stored {i}", "word", 1, 0.5) for i in range(n)],
        "prompt_log": [(i, None, f"absent {i}") for i in range(n)],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    filter_dir = tmp_path / "filter"
    summaries.build_context_filter(
        spark, table_path(data_dir, "model_cells"), str(filter_dir)
    )
    screened = summaries.screen_prompts(
        spark, str(filter_dir), table_path(data_dir, "prompt_log")
    )
    assert screened.filter("may_hit").count() < n / 100
    assert (
        sum(path.stat().st_size for path in filter_dir.rglob("*") if path.is_file())
        < 4 * n
    )


def test_score_quantiles(spark, data_dir):
    scores_by_title = brute_force.tfidf_scores(data_dir)
    scores = [score for row in scores_by_title.values() for score in row.values()]
    actual = collect_dict(estimates.score_quantiles(spark, data_dir))
    assert sorted(actual) == ([10, 25, 50, 75, 90, 99] if scores else [])
    for percentile, value in actual.items():
        lower_rank = sum(score < value - 1e-9 for score in scores)
        upper_rank = sum(score <= value + 1e-9 for score in scores)
        assert lower_rank < upper_rank
        assert (
            100 * lower_rank / len(scores) - 0.1
            <= percentile
            <= 100 * upper_rank / len(scores) + 0.1
        )


@pytest.mark.parametrize(
    "data_dir", ["awkward_dir", "medium_dir", "empty_dir"], indirect=True
)
def test_link_reach(spark, data_dir):
    reversed_edges = {(dst, src) for src, dst in brute_force.read_edges(data_dir)}
    distances = {
        v: brute_force.shortest_path_lengths(reversed_edges, v).values()
        for v in set().union(*reversed_edges)
    }
    actual = {
        (v, hops): n for v, hops, n in estimates.link_reach(spark, data_dir).collect()
    }
    assert len(actual) == 3 * len(distances)
    assert all(1 <= actual[v, 1] <= actual[v, 2] <= actual[v, 3] for v in distances)
    for hops in (1, 2, 3):
        exact = {
            v: sum(distance <= hops for distance in distances[v]) for v in distances
        }
        n_within_tolerance = sum(
            actual[v, hops] == pytest.approx(n, rel=0.15, abs=2)
            for v, n in exact.items()
        )
        assert n_within_tolerance >= 0.95 * len(exact)
