"""Fixtures for the shuffle and I/O volume tests."""

from __future__ import annotations

import pytest
from pyspark import SparkContext


@pytest.fixture
def two_cores(monkeypatch):
    """Pin default parallelism to 2 so that byte counts are largely machine-independent."""
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
