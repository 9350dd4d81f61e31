"""Exact all-pairs cosine similarity search over the titles' unit TF-IDF vectors.

Uses prefix filtering (Bayardo, Ma and Srikant, 2007). With a title's terms sorted from rare to
common, its *suffix* is the longest trailing run whose L2 norm is below the threshold, and its
*prefix* is the rest. A suffix alone cannot reach the threshold, so similar titles must share a term
in both prefixes. This avoids joining on common terms, which would approach a cross join. A pair is
also pruned on a term if the product of the norms from that term onward is too small (Anastasiu and
Karypis, 2014), which eliminates most pairs on the most common prefix terms.

Candidate generation represents each title by a *sketch*: its L2 norm within each hash bucket of
terms. The dot product of two sketches is an upper bound on that of their vectors, so incidental
matches are pruned locally and only the remaining candidates are verified exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    greatest,
    least,
    rint,
    struct,
    xxhash64,
)

from lexmill.operators.parcels import (
    PACKED_SCHEMA,
    group_by_partition,
    pack,
    partition_id_for,
)
from lexmill.operators.partitioning import (
    cached,
    many_to_many_join,
    ensure_parallelism,
    estimate_task_count,
    union_all,
    with_group_totals,
)
from lexmill.operators.similarity_kernels import (
    meet,
    multiply_pairs,
    make_prefix_router,
    make_vector_router,
)
from lexmill.sources.scratch import materialize, materialize_with_metrics

# Tolerance for floating-point error in the pruning bounds.
SIMILARITY_TOLERANCE = 1e-6

# Weights within this tolerance differ only because of summation order in the vector norm.
WEIGHT_TOLERANCE = 1e-12

# Per-task targets: stored vector bytes held in memory, and candidate pairs verified.
BYTES_PER_TASK = 8 * 2**20
PAIRS_PER_TASK = 2**21


def _group_duplicates(entries: DataFrame) -> DataFrame:
    """Group titles with identical vectors, as ``(title, leader, n_titles, squares)``.

    ``leader`` is the group's canonical title and ``squares`` is the vector's squared norm.
    """
    fingerprints = entries.groupBy("title").agg(
        bit_xor(xxhash64("term", rint(col("weight") / WEIGHT_TOLERANCE))).alias(
            "digest"
        ),
        F.max("term").alias("last_term"),
        F.sum(col("weight") * col("weight")).alias("squares"),
    )
    aggs = {"leader": F.min("title"), "n_titles": count("*")}
    groups = with_group_totals(
        materialize(fingerprints), ["digest", "last_term"], **aggs
    )
    return groups.select("title", *aggs, "squares")


class _TitlePartitions:
    """Packed vectors partitioned by title. Cogroups shuffle only the other side."""

    def __init__(self, packed: DataFrame, n_partitions: int, title_type: str) -> None:
        self._parcels = packed
        self._n_parts = n_partitions
        self._title_type = title_type

    def candidates(self, duplicates: DataFrame, threshold: float) -> DataFrame:
        """Return the ``(id, other_id)`` pairs that survive pruning, excluding ``duplicates``."""
        n_partitions = self._n_parts
        min_similarity = max(threshold - SIMILARITY_TOLERANCE, 0.0)
        duplicates = duplicates.select(
            "title", partition_id_for("title", n_partitions).alias("part")
        )
        prefixes = self._apply(
            duplicates, make_prefix_router(min_similarity, n_partitions), PACKED_SCHEMA
        )
        blocks = prefixes.repartitionById(n_partitions, "part")
        return blocks.mapInArrow(
            partial(meet, min_similarity), "id bigint, other_id bigint"
        ).distinct()

    def similarities(self, pairs: DataFrame) -> DataFrame:
        """Compute each candidate pair's dot product, as ``(title, other_title, similarity)``."""
        pairs = pairs.withColumn("part", (col("id") % self._n_parts).cast("int"))
        vectors = self._apply(pairs, make_vector_router(self._n_parts), PACKED_SCHEMA)
        schema = f"title {self._title_type}, other_title {self._title_type}, similarity double"
        return self._apply(vectors, multiply_pairs, schema)

    def _apply(self, df: DataFrame, kernel: Callable, schema: str) -> DataFrame:
        partitions = self._parcels.toDF("part", "parcel").groupBy("part")
        return partitions.cogroup(group_by_partition(df, self._n_parts)).applyInArrow(
            kernel, schema
        )


def _expand_duplicate_pairs(canonical_pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Expand each pair of canonical titles to all pairs of titles in their duplicate groups."""
    pairs = canonical_pairs.toDF("leader", "other_leader", "similarity")
    pairs = materialize(
        many_to_many_join(ensure_parallelism(groups), pairs, ["leader"])
    )
    other_groups = ensure_parallelism(groups.toDF("other_title", "other_leader"))
    return (
        many_to_many_join(other_groups, pairs, ["other_leader"])
        .filter("leader != other_leader OR title < other_title")
        .select(
            least("title", "other_title"),
            greatest("title", "other_title"),
            "similarity",
        )
        .toDF(*canonical_pairs.columns)
    )


def find_similar_titles(vectors: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``(title, other_title, similarity)`` for pairs at or above ``threshold``.

    ``vectors`` holds unit vectors as ``(title, term, df, weight)``. Only one title per duplicate
    group is compared, so the only extra cost of a large group is its output rows.
    """
    if threshold <= 0:
        raise ValueError("threshold must be positive")
    shared_terms = vectors.filter(col("df") > 1).dropna(subset=["title", "weight"])
    entries = shared_terms.select(
        "title", xxhash64("term").alias("term"), "df", "weight"
    )
    groups = materialize(_group_duplicates(entries))
    is_canonical = col("title") == col("leader")
    duplicate_groups = groups.filter(is_canonical & (col("n_titles") > 1))
    self_pairs = duplicate_groups.selectExpr(
        "title", "title AS other_title", "squares AS similarity"
    )

    n_partitions = estimate_task_count(vectors, BYTES_PER_TASK)
    packed = pack(
        entries,
        partition_id_for("title", n_partitions),
        ["title", "term", "df"],
        ["weight"],
    )
    with cached(packed.repartitionById(n_partitions, "part")) as cached_vectors:
        partitions = _TitlePartitions(
            cached_vectors, n_partitions, dict(entries.dtypes)["title"]
        )
        pairs = partitions.candidates(groups.filter(~is_canonical), threshold)
        pairs, metrics = materialize_with_metrics(pairs, n_pairs=count("*"))
        n_batches = math.ceil(metrics["n_pairs"] / n_partitions / PAIRS_PER_TASK)
        batch_id = partition_id_for(struct("id", "other_id"), n_batches)
        scored = (
            partitions.similarities(pairs.filter(batch_id == i))
            for i in range(n_batches)
        )
        similar = union_all(self_pairs, *scored).filter(col("similarity") >= threshold)
        similar = materialize(similar)
    return _expand_duplicate_pairs(similar, groups.select("title", "leader"))
