"""Exact top-k over sums of scored lists, for a batch of queries.

A query references a set of lists, and an item's total is the sum of its values in them. A full join
of queries to their lists grows as queries times items, because a few long lists, such as the
posting list for ``the``, appear in many queries. As in the threshold algorithms of Turtle and Flood
(1995) and Cao and Wang (2004), score bounds prune the entries before they are joined:

1. The k-th value of any of a query's lists is a lower bound on the query's k-th total.
2. That bound is split into per-list thresholds (``cut``). An item below the threshold in every list
   cannot reach the bound, so each list is scanned only down to its threshold.
3. The scanned entries give lower and upper bounds on each item's total. Items that cannot reach the
   k-th lower bound are pruned, and exact totals are computed for the few remaining candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from lexmill.operators.partitioning import (
    materialized_skew_join,
    many_to_many_join,
    skew_join,
    ensure_parallelism,
)
from lexmill.operators.ranking import SCORE_DECIMALS, by_score, top_k_per_group
from lexmill.sources.scratch import materialize

# Lists are bucketed into this many bands by value, so scanning down to a threshold is an equi-join.
NUM_BANDS = 16

# Keeps every item that could tie with the k-th once totals are compared at limited precision.
SCORE_TOLERANCE = 2 * 10.0**-SCORE_DECIMALS


def top_sums(queries: DataFrame, entries: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` items as ``(query, item, total, pos)``, breaking ties by item.

    ``queries`` has distinct ``(query, list)`` rows; each query's rows must fit in one task.
    ``entries`` has one ``(list, item, value)`` row per list and item; values must be non-negative.
    """
    entries = materialize(entries.select("list", "item", "value"))
    list_stats = materialize(_max_and_kth_value(entries, "list", "value", k))
    thresholds = materialize(
        _allocate_thresholds(skew_join(queries, list_stats, "list"))
    )
    bounds = materialize(_compute_score_bounds(thresholds, list_stats, entries))

    kth_bounds = _max_and_kth_value(bounds, "query", "at_least", k).select(
        "query", "kth"
    )
    query_summaries = thresholds.groupBy("query").agg(
        F.sum("cut").alias("cuts"), collect_list("list").alias("lists")
    )
    candidates = (
        skew_join(
            bounds, materialize(kth_bounds.join(query_summaries, "query")), "query"
        )
        .filter(col("above_cuts") + col("cuts") >= col("kth") - SCORE_TOLERANCE)
        .select("query", "item", explode("lists").alias("list"))
    )
    totals = materialized_skew_join(candidates, entries, ["list", "item"]).groupBy(
        "query", "item"
    )
    totals = totals.agg(F.sum("value").alias("total"))
    return top_k_per_group(totals, ["query"], by_score("total", "item"), k)


def _max_and_kth_value(
    df: DataFrame, group_col: str, value_col: str, k: int
) -> DataFrame:
    """Return each group's ``highest`` and ``kth`` value; ``kth`` is 0 with under ``k`` rows."""
    top_k = top_k_per_group(
        df.select(group_col, value_col), [group_col], [desc(value_col)], k
    )
    kth = when(count("*") == k, F.min(value_col)).otherwise(0.0)
    return top_k.groupBy(group_col).agg(
        F.max(value_col).alias("highest"), kth.alias("kth")
    )


def _allocate_thresholds(query_lists: DataFrame) -> DataFrame:
    """Split each query's lower bound into per-list thresholds.

    Lists with the lowest maximum value are allocated first, since those are the long ones.
    """
    query_window = Window.partitionBy("query")
    preceding = query_window.orderBy("highest", "list").rowsBetween(
        Window.unboundedPreceding, -1
    )
    lower_bound = F.max("kth").over(query_window) - SCORE_TOLERANCE
    remaining = greatest(
        lower_bound - coalesce(F.sum("highest").over(preceding), lit(0.0)), lit(0.0)
    )
    return query_lists.withColumn("unshared", remaining).select(
        "query",
        "list",
        "highest",
        least("unshared", "highest").alias("cut"),
        (col("unshared") <= col("highest")).alias("is_read"),
    )


def _band(value_col: str) -> Column:
    ratio = coalesce(try_divide(value_col, "highest"), lit(1.0))
    return least(floor(ratio * NUM_BANDS), lit(NUM_BANDS - 1))


def _compute_score_bounds(
    thresholds: DataFrame, list_stats: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the partial sum and its excess over the thresholds, per query and scanned item."""
    bands = explode(sequence(_band("cut"), lit(NUM_BANDS - 1))).alias("band")
    query_bands = materialize(
        thresholds.filter("is_read").select("query", "list", "cut", bands)
    )
    banded = skew_join(ensure_parallelism(entries), list_stats, "list", load=entries)
    banded = banded.select("list", _band("value").alias("band"), "item", "value")
    return (
        many_to_many_join(banded, query_bands, ["list", "band"])
        .filter(col("value") >= col("cut"))
        .groupBy("query", "item")
        .agg(
            F.sum("value").alias("at_least"),
            F.sum(col("value") - col("cut")).alias("above_cuts"),
        )
    )
