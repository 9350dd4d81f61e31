"""Check the shuffle and I/O volume of building the unit vectors used to factorize articles."""

from __future__ import annotations

import numpy as np
import pytest

from lexmill.operators import relevance
from tests.rows import collect_dict
from tests.traffic import traffic
from tests.volumes.texts import ARTICLES_SCHEMA, ARTICLES, N_POSTINGS

pytestmark = pytest.mark.usefixtures("two_cores")


def test_normalization_writes_few_bytes_per_posting(spark, frame):
    index = relevance.TermIndex(frame(ARTICLES_SCHEMA, ARTICLES))
    with traffic(spark) as metrics:
        vectors = index.unit_vectors
    squared_norms = collect_dict(
        vectors.selectExpr("title", "weight * weight").groupBy("title").sum()
    )
    assert squared_norms == pytest.approx({title: 1.0 for title, _ in ARTICLES})
    assert metrics["bytes"] < 12 * N_POSTINGS
