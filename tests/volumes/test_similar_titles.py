"""Title pairs that share terms only by chance are pruned before the shuffle."""

from __future__ import annotations

import numpy as np
import pytest

from lexmill.operators.similar_articles import find_similar_titles
from tests.traffic import traffic

pytestmark = pytest.mark.usefixtures("two_cores")

# Synthetic data: one sparse term vector per title. The first twenty are near-duplicates.
_rng = np.random.default_rng(0)
MATRIX = _rng.random((400, 1500)) * (_rng.random((400, 1500)) < 0.03)
MATRIX[:20] += MATRIX[0]
MATRIX /= np.linalg.norm(MATRIX, axis=1, keepdims=True)
DF = np.count_nonzero(MATRIX, axis=0)
COSINES = np.triu(MATRIX @ MATRIX.T, 1)
ENTRIES = [
    (f"{i:03}", str(j), int(DF[j]), float(MATRIX[i, j])) for i, j in np.argwhere(MATRIX)
]
EXPECTED = {
    (f"{i:03}", f"{j:03}"): COSINES[i, j] for i, j in np.argwhere(COSINES >= 0.5)
}


def _assert_finds_all_pairs(frame) -> None:
    vectors = frame("title string, term string, df bigint, weight double", ENTRIES)
    actual = find_similar_titles(vectors).collect()
    assert len(actual) == len(EXPECTED) > 20
    assert {(a, b): cosine for a, b, cosine in actual} == pytest.approx(
        EXPECTED, rel=1e-12
    )


def test_dissimilar_pairs_are_pruned_before_shuffle(spark, frame, nothing_is_small):
    with traffic(spark) as metrics:
        _assert_finds_all_pairs(frame)
    assert metrics["bytes"] < 60 * len(ENTRIES)


def test_splitting_skewed_terms_and_batching_preserves_all_pairs(frame, monkeypatch):
    monkeypatch.setattr("lexmill.operators.similarity_kernels.TITLES_PER_LANE", 4)
    monkeypatch.setattr("lexmill.operators.similarity_kernels.PAIRS_AT_ONCE", 500)
    monkeypatch.setattr("lexmill.operators.similarity_kernels.ENTRIES_AT_ONCE", 100)
    monkeypatch.setattr("lexmill.operators.similar_articles.PAIRS_PER_TASK", 50)
    _assert_finds_all_pairs(frame)
