"""Tests that corpus operators return the same rows when shuffle output is repeatedly lost."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame

from lexmill.llm import plans
from tests.losses import losing_executors

MAP_ONLY_PLANS = (plans.page_texts, plans.personal_data)
SHUFFLE_PLANS = [plan for plan in plans.PLANS if plan not in MAP_ONLY_PLANS]


def _collect_rounded(df: DataFrame) -> Counter:
    return Counter(
        tuple(round(value, 4) if isinstance(value, float) else value for value in row)
        for row in df.collect()
    )


@pytest.mark.parametrize("plan", SHUFFLE_PLANS, ids=lambda plan: plan.__name__)
def test_results_are_unchanged_after_executor_loss(spark, small_dir, plan):
    expected = _collect_rounded(plan(spark, small_dir))
    with losing_executors(spark, seconds_between=0.2):
        actual = _collect_rounded(plan(spark, small_dir))
    assert actual == expected and actual
