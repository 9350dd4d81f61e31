"""Check that results stay correct when shuffle output and cached partitions are lost mid-query."""

from __future__ import annotations

import pytest

from lexmill.plans import ranks, ranks_sql, searches, searches_sql
from tests.comparison import assert_matches_sql
from tests.losses import losing_executors


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (ranks.full_ranks, ranks_sql.FULL_RANKS),
        (searches.bm25_search, searches_sql.BM25_SEARCH),
    ],
    ids=["iterations", "salted joins"],
)
def test_lost_partitions_are_recomputed(
    spark, nothing_is_small, awkward_dir, plan, sql
):
    with losing_executors(spark):
        assert_matches_sql(plan(spark, awkward_dir), sql, awkward_dir)
