"""Registry of all plans by qualified name, such as ``searches.bm25_search``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lexmill.plans import (
    counting,
    estimates,
    learned,
    links,
    models,
    prompts,
    ranks,
    searches,
    streams,
    terms,
)

Plan = Callable[[SparkSession, str], DataFrame]

AREAS = (
    counting,
    models,
    prompts,
    terms,
    searches,
    links,
    ranks,
    streams,
    estimates,
    learned,
)

PLANS: dict[str, Plan] = {
    f"{module.__name__.rpartition('.')[2]}.{name}": function
    for module in AREAS
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_plan(spark: SparkSession, plan: str, data_dir: str) -> DataFrame:
    """Run a predefined query over a data directory containing one Parquet table per input."""
    return PLANS[plan](spark, data_dir)
