"""Helpers for training labels: ``(doc_id, label)`` rows, where 1 means good quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, shiftrightunsigned, xxhash64

from lexmill.sources.scratch import materialize


def resolve_majority_labels(labels: DataFrame) -> DataFrame:
    """Return the majority label for each document. Ties resolve to 1 and nulls are ignored."""
    non_null = labels.select("doc_id", "label").dropna()
    return non_null.groupBy("doc_id").agg(
        (avg("label") >= 0.5).cast("int").alias("label")
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of a materialized DataFrame by lowest ``doc_id`` hash.

    Hashes well above the expected cutoff are filtered out first, so few rows reach the final task
    regardless of the number of partitions.
    """
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 1)
    candidates = df.filter(
        id_hash / 2.0**63 <= (2 * max_rows + 100) / max(df.count(), 1)
    )
    return candidates.orderBy(id_hash, *df.columns).limit(max_rows)


def labelled_sample(df: DataFrame, labels: DataFrame, max_ids: int) -> DataFrame:
    """Return the rows of ``df`` for up to ``max_ids`` labelled ids, joined with their ``label``.

    The ids are sampled first and broadcast, so the full rows are never shuffled.
    """
    matched_labels = materialize(
        labels.join(df.select("doc_id").distinct(), "doc_id", "semi")
    )
    return df.join(broadcast(bounded_sample(matched_labels, max_ids)), "doc_id")
