"""Term statistics are computed map-side, without shuffling every posting."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from lexmill.operators import relevance
from lexmill.operators.classification import TopicClassifier, classify_titles
from lexmill.operators.learned_ranking import with_ranking_signals
from tests.rows import collect_dict
from tests.traffic import traffic
from tests.volumes.texts import ARTICLES_SCHEMA, ARTICLES, N_POSTINGS

pytestmark = pytest.mark.usefixtures("nothing_is_small")

DOC_FREQUENCIES = Counter(term for _, body in ARTICLES for term in body.split())


def test_tfidf_avoids_shuffling_postings_with_skewed_title(spark, frame):
    articles = [*ARTICLES, *[("front page", "aa aa news")] * 200, ("wordless", "")]
    with traffic(spark) as metrics:
        scores = relevance.tfidf_scores(frame(ARTICLES_SCHEMA, articles))
        assert len(scores.collect()) == N_POSTINGS + 2
    expected = {
        "aa": 400 * math.log(801 / (DOC_FREQUENCIES["aa"] + 1)),
        "news": 200 * math.log(801),
    }
    front_page = scores.filter("title = 'front page'").select("term", "score")
    assert collect_dict(front_page) == pytest.approx(expected)
    assert metrics["shuffled"] < N_POSTINGS / 3


def test_tfidf_for_query_terms_avoids_shuffling_other_postings(spark, frame):
    query_terms = frame("term string", ["aa", "aa", "unknown", None])
    with traffic(spark) as metrics:
        scores = relevance.tfidf_scores(frame(ARTICLES_SCHEMA, ARTICLES), query_terms)
        actual = collect_dict(scores.select("title", "score"))
    matching_titles = [title for title, body in ARTICLES if "aa" in body.split()]
    assert actual == pytest.approx(
        dict.fromkeys(matching_titles, math.log(600 / DOC_FREQUENCIES["aa"]))
    )
    assert metrics["shuffled"] < N_POSTINGS / 3


def test_ranking_signals_shuffle_only_labelled_postings(spark, frame):
    title, body = ARTICLES[0]
    labels = frame("term string, title string", [(body[:2], title), ("unknown", title)])
    ranks = frame("title string, rank double", [(title, 2.0)])
    with traffic(spark) as metrics:
        rows = with_ranking_signals(
            labels, frame(ARTICLES_SCHEMA, ARTICLES), ranks
        ).collect()
    signals = sorted((row.term, row.tf, row.length, row.rank) for row in rows)
    assert signals == [(body[:2], 1, 50, 2.0), ("unknown", 0, 50, 2.0)]
    assert metrics["shuffled"] < N_POSTINGS / 3


def test_topic_classification_avoids_shuffling_postings(spark, frame):
    postings = relevance.TermIndex(frame(ARTICLES_SCHEMA, ARTICLES)).postings
    weights = frame("term string, topic string, weight double", [("aa", "lava", 1.0)])
    with traffic(spark) as metrics:
        actual = collect_dict(
            classify_titles(TopicClassifier(weights, "other"), postings)
        )
    assert actual == {
        title: "lava" if "aa" in body.split() else "other" for title, body in ARTICLES
    }
    assert metrics["shuffled"] < N_POSTINGS / 3
