"""HITS hub and authority scores (Kleinberg, 1999)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lexmill.operators.graph import distinct_edges
from lexmill.operators.pagerank import ITERATIONS
from lexmill.operators.partitioning import PrepartitionedTable
from lexmill.sources.scratch import checkpoint_with_metrics, materialize

# Normalization preserves relative scores, so it only needs to run often enough to avoid overflow.
NORMALIZATION_INTERVAL = 3


def _normalize_scores(scores: DataFrame, score_col: str) -> DataFrame:
    checkpointed, metrics = checkpoint_with_metrics(scores, total=F.sum(score_col))
    return checkpointed.withColumn(
        score_col, col(score_col) / (metrics["total"] or 1.0)
    )


def hubs_and_authorities(edges: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Return ``(vertex, hub, authority)`` for all edge endpoints; each score column sums to 1."""
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    arcs = materialize(distinct_edges(edges))
    hubs = arcs.select("src", lit(1.0).alias("hub")).distinct()
    with PrepartitionedTable(arcs, "src") as out_links, PrepartitionedTable(
        arcs, "dst"
    ) as in_links:
        for remaining in reversed(range(iterations)):
            authorities = (
                out_links.join(hubs).groupBy("dst").agg(F.sum("hub").alias("authority"))
            )
            if remaining == 0:
                authorities = _normalize_scores(authorities, "authority")
            hubs = (
                in_links.join(authorities)
                .groupBy("src")
                .agg(F.sum("authority").alias("hub"))
            )
            if remaining % NORMALIZATION_INTERVAL == 0:
                hubs = _normalize_scores(hubs, "hub")
    hubs = hubs.toDF("vertex", "hub")
    authorities = authorities.toDF("vertex", "authority")
    scores = hubs.join(authorities, "vertex", "full")
    return scores.fillna(0.0, ["hub", "authority"])
