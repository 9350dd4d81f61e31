"""Example-based TF-IDF tests, and checks of pruned searches against brute-force results."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from lexmill.operators import relevance
from lexmill.operators.similar_articles import find_similar_titles
from lexmill.operators.spelling import spelling_suggestions
from lexmill.operators.top_sums import top_sums
from lexmill.plans import inputs
from tests import brute_force
from tests.rows import collect_dict, collect_sorted

ARTICLES_SCHEMA = "title string, body string"


@pytest.fixture
def articles(frame):
    return frame(
        ARTICLES_SCHEMA,
        [
            ("Alpha", r"<p>Cloud cloud,</p>\ncloud9 rain"),
            ("Beta", "cloud-based rain $5 a+b"),
            ("Gamma", "Sun's rain"),
            ("Delta", "123 ..."),
            ("Beta", "cloud"),
        ],
    )


@pytest.mark.parametrize(
    ("term", "expected"),
    [
        ("cloud", {"Alpha": 2.748872, "Beta": 1.832581}),
        ("rain", {"Alpha": 0.510826, "Beta": 0.510826, "Gamma": 0.510826}),
        ("a+b", {"Beta": math.log(5)}),
        ("Cloud", {}),
        ("clou", {}),
        ("", {}),
    ],
)
def test_search_counts_articles_separately_and_groups_by_title(
    articles, term, expected
):
    actual = collect_dict(relevance.search(articles, term).orderBy("pos").drop("pos"))
    assert list(actual) == list(expected)
    assert actual == pytest.approx(expected, abs=1e-6)


def test_search_ranks_by_term_frequency_when_idf_is_zero(frame):
    result_df = relevance.search(
        frame(ARTICLES_SCHEMA, [("A", "x"), ("B", "x x")]), "x"
    )
    assert collect_sorted(result_df) == [("A", 0.0, 2), ("B", 0.0, 1)]


def test_spelling_allows_exactly_one_edit_of_any_character(frame):
    doc_freqs = {"cloud": 5, "aloud": 5, "café": 1, "clod": 2}
    vocabulary = frame("term string, df bigint", doc_freqs.items())
    expected = {
        "loud": "aloud",
        "clouds": "cloud",
        "cafe": "café",
        "cluod": "clod",
        "lcoud": None,
    }
    searches = frame(
        "search_id bigint, search_text string", [(1, " ".join([*expected, "cloud"]))]
    )
    result_df = spelling_suggestions(vocabulary, searches).select("term", "suggestion")
    assert collect_dict(result_df) == expected


@pytest.mark.parametrize("k", [1, 4])
def test_top_sums_match_brute_force(frame, k):
    rng = Random(k)
    lists = {
        list_id: {
            item: rng.choice([0.0, 1.0, 1.0 + 1e-8, rng.expovariate(1)]) * (list_id % 4)
            for item in rng.sample(range(60), rng.choice([1, 3, 20, 60]))
        }
        for list_id in range(30)
    }
    queries = {query: rng.sample(range(32), rng.randint(1, 9)) for query in range(300)}
    expected = []
    for query, list_ids in queries.items():
        totals = Counter()
        for list_id in list_ids:
            totals.update(lists.get(list_id, {}))
        top_items = sorted(totals, key=lambda item: (-round(totals[item], 6), item))[:k]
        expected += [(query, pos, item) for pos, item in enumerate(top_items, 1)]

    queries_df = frame(
        "query int, list int", [(q, list_id) for q in queries for list_id in queries[q]]
    )
    entries = [
        (list_id, *entry) for list_id in lists for entry in lists[list_id].items()
    ]
    result_df = top_sums(
        queries_df, frame("list int, item int, value double", entries), k
    )
    assert collect_sorted(result_df.select("query", "pos", "item")) == expected


@pytest.mark.parametrize("threshold", [0.15, 0.8])
def test_similar_titles_match_brute_force(spark, awkward_dir, threshold):
    titles, _, matrix = brute_force.normalized_tfidf_matrix(awkward_dir)
    cosines = matrix @ matrix.T
    expected = {
        (a, b): cosines[i, j]
        for i, a in enumerate(titles)
        for j, b in enumerate(titles)
        if a < b and cosines[i, j] >= threshold
    }
    vectors = relevance.TermIndex(inputs.articles(spark, awkward_dir)).unit_vectors
    actual = {
        (a, b): cosine
        for a, b, cosine in find_similar_titles(vectors, threshold).collect()
    }
    assert actual == pytest.approx(expected)


def test_duplicates_are_paired_with_each_other_and_with_similar_titles(frame):
    def make_vector_rows(title: str, weight: float) -> list[tuple]:
        return [
            (title, "shared", 9, weight),
            (title, f"own {title}", 1, math.sqrt(1 - weight**2)),
        ]

    weights = {"a": 0.8, "z": 0.8, "m": 0.8, "b": 0.7, "y": 0.7, "c": 0.1}
    rows = [
        row
        for title, weight in weights.items()
        for row in make_vector_rows(title, weight)
    ]
    result_df = find_similar_titles(
        frame("title string, term string, df bigint, weight double", rows)
    )
    expected = {
        (a, b): weights[a] * weights[b] for a, b in combinations(sorted(weights), 2)
    }
    expected = [
        (*pair, pytest.approx(value))
        for pair, value in expected.items()
        if value >= 0.5
    ]
    assert collect_sorted(result_df) == expected
