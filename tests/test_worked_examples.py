"""Check plans on a small dataset against results computed by hand from their definitions."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta
from math import log, log1p, log2

import pytest

from lexmill.operators import completion, graph
from lexmill.plans import counting, links, models, prompts, ranks, searches, terms
from lexmill.sources.scratch import scratch_scope
from tests.rows import collect_sorted, write_tables

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)
LATER = {
    seconds: NOON + timedelta(seconds=seconds) for seconds in (10, 100, 86_400, 700_000)
}

TABLES = {
    "book_lines": [
        *((1, line_no, "a b c") for line_no in (1, 2, 3)),
        (1, 4, "A b, d"),
        (1, 10, "a b c e"),
        (2, 1, "e b c"),
    ],
    "model_cells": [
        ("the", "cat", 1, 0.5),
        ("the", "dog", 1, 0.4),
        ("the", "cat", 2, 0.3),
        ("the cat", "sat", 2, 1.0),
    ],
    "prompt_log": [
        (1, 1, "the", NOON),
        (2, 1, "The cat", LATER[10]),
        (3, 1, "the cat sat", LATER[100]),
        (4, None, "see, the", LATER[86_400]),
    ],
    "article_lines": [
        (1, "1\tA\tx\tsun sun rain"),
        (2, '2\tB\tx\train <link to="A">sun hat</link>'),
        (3, "3\tC\tx\tsnow"),
    ],
    "search_log": [(1, None, "sun"), (2, None, "Hat rain")],
    "relevance_labels": [
        (1, "sun", "A", 0),
        (2, "sun", "A", 2),
        (3, "sun", "B", 3),
        (4, "sun", "C", None),
    ],
    "arc_lines": [(1, "1 1", NOON), (1, "2 1", NOON), (2, "9 1", LATER[700_000])],
    "page_titles": [("1", "A"), ("2", "B", "weather"), ("3", "Gone")],
}


def _unlinked_rank(initial_rank: float, n_dangling: int) -> float:
    """Compute ten iterations of ``0.15 + 0.85 * n_dangling * rank / 4`` in closed form."""
    decay = 0.85 * n_dangling / 4
    return 0.15 / (1 - decay) + (initial_rank - 0.15 / (1 - decay)) * decay**10


LOW = _unlinked_rank(1, 1)
OLD = _unlinked_rank(1, 2)
HIGH = 4 - 3 * LOW
REFRESHED = _unlinked_rank(OLD, 1)

# Both matching titles have three terms, and the mean length is 7/3.
BM25_LENGTH_NORM = 1.2 * (0.25 + 0.75 * 9 / 7)
ONCE = 2.2 / (1 + BM25_LENGTH_NORM)
TWICE = 4.4 / (2 + BM25_LENGTH_NORM)

RETAINED_PHRASE_STATS = {
    (0, 2): (5, 4, 5, 1.0),
    (0, 3): (4, 3, 4, 1.0),
    (0, 4): (1, 1, 1, 1.0),
}
RETAINED_PHRASE_STATS |= {(threshold, 2): (2, 2, 2, 10 / 13) for threshold in (1, 2)}
RETAINED_PHRASE_STATS |= {(threshold, 3): (1, 1, 1, 4 / 7) for threshold in (1, 2)}

EXPECTED = {
    models.kneser_ney_model: [
        ("a b", "c", 0.825, 0.3),
        ("a b", "d", 0.125, 0.3),
        ("b c", "e", 0.625, 0.75),
        ("e b", "c", 0.6875, 0.75),
    ],
    models.book_perplexity: [(1, 3, 1, (10 / 5 * 11 / 5 * 10 / 1) ** (1 / 3))],
    models.holdout_accuracy: [
        (1, 3, 2, 2, 2),
        (2, 2, 1, 1, 1),
        (3, 1, 0, 0, 0),
        (4, 0, 0, 0, 0),
    ],
    counting.threshold_sweep: [
        (
            threshold,
            n,
            *RETAINED_PHRASE_STATS.get(
                (threshold, n), (0, 0, 0, 0.0 if n < 5 else None)
            ),
        )
        for threshold in (0, 1, 2, 5, 10)
        for n in (2, 3, 4, 5)
    ],
    counting.collocations: [("a", "b", 5, log(19 / 6)), ("b", "c", 5, log(19 / 6))],
    counting.book_keywords: [
        (1, "a", 5, 5 * log(2), 1),
        (1, "a b", 5, 5 * log(2), 2),
        (1, "a b c", 4, 4 * log(2), 3),
        (1, "b", 5, 0.0, 4),
        (1, "b c", 4, 0.0, 5),
        (1, "c", 4, 0.0, 6),
    ],
    prompts.backoff_autocomplete: [
        (1, "the", "cat", 0.3, 2),
        (1, "the", "dog", 0.4, 1),
        (2, "the cat", "sat", 1.0, 1),
        (4, "the", "cat", 0.3, 2),
        (4, "the", "dog", 0.4, 1),
    ],
    prompts.suggestion_uptake: [(1, 2, 0, 0.0), (2, 1, 1, 1.0)],
    prompts.daily_hit_rate: [
        (date(2024, 3, 1), 3, 1, 1, 1, 0.5),
        (date(2024, 3, 2), 1, 0, 0, 1, 0.0),
    ],
    prompts.build_exposure: [(1, 1, 1, 1, 1), (2, 2, 0, 2, 0)],
    searches.bm25_search: [
        ("Hat rain", "A", log(1.6) * ONCE, 2),
        ("Hat rain", "B", (log(1.6) + log(8 / 3)) * ONCE, 1),
        ("sun", "A", log(1.6) * TWICE, 1),
        ("sun", "B", log(1.6) * ONCE, 2),
    ],
    searches.all_terms_search: [
        ("Hat rain", "B", log(4.5), 1, 1),
        ("sun", "A", 2 * log(1.5), 2, 1),
        ("sun", "B", log(1.5), 2, 2),
    ],
    searches.importance_weighted_search: [
        ("Hat rain", "B", log(4.5), LOW, log(4.5) * log1p(LOW), 1),
        ("sun", "A", 2 * log(1.5), HIGH, 2 * log(1.5) * log1p(HIGH), 1),
        ("sun", "B", log(1.5), LOW, log(1.5) * log1p(LOW), 2),
    ],
    searches.snippets: [
        ("sun", "A", 1, 1, "sun sun rain"),
        ("sun", "B", 2, 2, "rain sun hat"),
    ],
    searches.related_terms: [
        ("sun", "hat", log(3), 1),
        ("sun", "rain", 2 * log(1.5), 2),
    ],
    searches.ranking_quality: [
        ("sun", 2, 1 + 3 / log2(3), (1 + 3 / log2(3)) / (3 + 1 / log2(3)))
    ],
    terms.anchor_text_index: [("A", "hat", 1, 1), ("A", "sun", 1, 1)],
    ranks.topic_ranks: [("weather", "1", 0.85), ("weather", "2", 0.15)],
    ranks.hubs_and_authorities: [
        ("1", 1 / 3, 1.0),
        ("2", 1 / 3, 0.0),
        ("9", 1 / 3, 0.0),
    ],
    ranks.refreshed_ranks: [
        ("1", 4 - 3 * OLD, 4 - 3 * REFRESHED),
        *((vertex, OLD, REFRESHED) for vertex in "239"),
    ],
    ranks.rank_leak_report: [
        (0, 3, 3.0, None),
        (1, 1, 2.7, 3.7),
        *((n, 1, 1 + 2 * 0.85**n, 0.3 * 0.85 ** (n - 1)) for n in range(2, 11)),
    ],
    links.link_audit: [
        ("2", "orphan", 0),
        ("3", "no_article", 0),
        ("3", "orphan", 0),
        ("9", "unlisted", 0),
    ],
    links.crawl_coverage: [("B", 1, 1, 0, 0)],
}


@pytest.fixture(scope="module")
def results(spark_session, tmp_path_factory):
    """Map each plan to a future of its rows. Small plans mostly wait, so run them concurrently."""
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), TABLES)

    def run_plan(plan) -> list[tuple]:
        with scratch_scope(spark_session):
            return collect_sorted(plan(spark_session, data_dir))

    with ThreadPoolExecutor(6) as pool:
        yield {plan: pool.submit(run_plan, plan) for plan in EXPECTED}


@pytest.mark.parametrize("plan", EXPECTED)
def test_plan_matches_hand_computed_result(results, plan):
    def approx_if_float(value):
        return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value

    assert results[plan].result() == [
        tuple(map(approx_if_float, row)) for row in EXPECTED[plan]
    ]


def test_completions_rank_by_bigram_count_first(frame):
    books = frame("line string", ["big cat"] * 3 + ["car car car car", "cab cab"])
    prompts_df = frame(
        "prompt_id long, prompt string", enumerate(["Big ca", "ca", "ca ", "cat"])
    )
    assert collect_sorted(completion.complete_partial_words(books, prompts_df)) == [
        (0, "car", 0, 4, 2),
        (0, "cat", 3, 3, 1),
        (1, "car", 0, 4, 1),
        (1, "cat", 0, 3, 2),
    ]


def test_adjacency_list_is_paginated_in_order(frame):
    edges = frame(
        "src string, dst string", map(tuple, ["se", "sa", "sd", "sa", "sc", "sb", "tt"])
    )
    pages = [
        ("s", 1, ["a", "b"]),
        ("s", 2, ["c", "d"]),
        ("s", 3, ["e"]),
        ("t", 1, ["t"]),
    ]
    assert collect_sorted(graph.adjacency_pages(edges, page_size=2)) == pages
