"""Tests for the k-NN quality classifier against a brute-force reference and held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from lexmill.llm import plans, quality_classifier
from lexmill.llm.quality_classifier import (
    QualityClassifier,
    fit_classifier,
    score_quality,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_low_quality_text,
    make_prose,
    write_corpus,
)
from tests.rows import read_table_rows, collect_sorted

LABELS_SCHEMA = "doc_id bigint, label int"


def test_votes_match_brute_force_weighted_knn():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(340, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    examples = vectors[:300]
    queries = vectors[300:]
    labels = rng.integers(0, 2, 300)
    expected = []
    for query in queries:
        nearest = np.argsort(examples @ query)[-5:]
        weights = (examples[nearest] @ query) ** quality_classifier.VOTE_POWER
        expected.append(np.average(labels[nearest], weights=weights))
    assert QualityClassifier(None, None, examples, labels, 5).vote(
        queries
    ) == pytest.approx(expected)


def test_vote_includes_all_tied_neighbours():
    classifier = QualityClassifier(
        None, None, np.ones((4, 1)), np.array([1, 0, 0, 0]), n_neighbours=1
    )
    assert classifier.vote(np.ones((1, 1))) == [0.25]


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    scores = collect_sorted(plans.quality_scores(spark, medium_dir))
    assert all(
        held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        for i, held_out, _, _ in scores
    )
    assert all(
        0 <= score <= 1 and pred == (score >= 0.3) for _, _, score, pred in scores
    )
    assert (
        np.mean(
            [
                pred == labels[i]
                for i, held_out, _, pred in scores
                if held_out and i in labels
            ]
        )
        > 0.97
    )

    flipped_labels_dir = write_corpus(
        tmp_path,
        documents=[
            (row["doc_id"], row["text"])
            for row in read_table_rows(medium_dir, "documents")
        ],
        labels=[
            (i, labels[i] ^ held_out) for i, held_out, _, _ in scores if i in labels
        ],
    )
    rerun_scores = collect_sorted(plans.quality_scores(spark, flipped_labels_dir))
    assert [row[2] for row in rerun_scores] == pytest.approx(
        [row[2] for row in scores], abs=1e-5
    )


def test_caps_training_sample_and_scores_edge_case_rows(frame):
    examples = [
        (i, make_prose(i, 80) if i % 2 else make_low_quality_text(i, 80))
        for i in range(200)
    ]
    labels = [(i, i % 2) for i in range(400)] + [(1, 1), (None, 0), (3, None)]
    classifier = fit_classifier(
        frame(DOCS_SCHEMA, examples * 2), frame(LABELS_SCHEMA, labels), max_examples=90
    )
    assert len(classifier.labels) == 90

    rows = [
        (1, None),
        (2, " "),
        (3, make_prose(7, 200_000)),
        (4, make_low_quality_text(999, 50)),
        (None, make_prose(9, 50)),
    ]
    docs = frame(f"{DOCS_SCHEMA}, score string", rows * 2)
    prior = classifier.labels.mean()
    expected = np.repeat([1, prior, prior, 1, 0], 2)
    assert [
        row[2] for row in collect_sorted(score_quality(docs, classifier))
    ] == pytest.approx(expected)
    filtered = quality_classifier.drop_low_quality(docs, classifier)
    assert collect_sorted(filtered) == collect_sorted(
        docs.filter("doc_id IS DISTINCT FROM 4")
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1)], 1.0)])
def test_score_is_constant_without_usable_training_examples(frame, labels, score):
    docs = frame(DOCS_SCHEMA, [(1, None), (2, "some words")])
    scored = score_quality(docs, fit_classifier(docs, frame(LABELS_SCHEMA, labels)))
    assert collect_sorted(scored.select("score")) == [(score,), (score,)]
