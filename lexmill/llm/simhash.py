"""Near-duplicate document clustering with SimHash (Charikar, 2002) and a trie self-join.

Fingerprints are deduplicated first, so any number of copies becomes one key. If the bits are split
into more blocks than the maximum Hamming distance, near-duplicate keys match exactly on some blocks
(Manku, Jain and Das Sarma, 2007). Each combination of such blocks forms a trie prefix, and Spark
partitions the keys by subtrie. A subtrie too large for one task is split recursively in the same
way, so no edge is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    to_json,
    transform,
)
from xxhash import xxh64_intdigest

from lexmill.llm.columns import LookupTable, document_key
from lexmill.llm.hamming_trie import find_spanning_edges
from lexmill.llm.texts import limit_arrow_batches, map_texts
from lexmill.operators.components import connected_components
from lexmill.operators.partitioning import skew_join, union_all
from lexmill.operators.ranking import top_k_per_group
from lexmill.sources.scratch import materialize, materialize_with_metrics

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_SUBTRIE_KEYS = 20_000

_SUBTRIE_KEYS = ["mask", "prefix"]
_VOTE_BATCH_SIZE = 2**16 - 1


def _text_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text from the XXH64 hashes of its lowercased shingles.

    A bit is set if it is set in over half of the hashes. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint zero.
    """
    return map_texts(
        partial(_text_fingerprint, shingle_words=shingle_words), text, pa.int64()
    )


def _initial_masks(max_distance: int) -> list[int]:
    """Return a mask for each pair of ``max_distance + 2`` bit blocks.

    Keys within ``max_distance`` of each other are equal under at least one of these masks.
    """
    n_blocks = max_distance + 2
    blocks = [
        sum(1 << bit for bit in range(start, 64, n_blocks)) for start in range(n_blocks)
    ]
    return [((a | b) ^ 2**63) - 2**63 for a, b in combinations(blocks, 2)]


def _refined_masks(max_distance: int) -> Column:
    """Extend a subtrie's mask with each of ``max_distance + 1`` blocks of its varying bits."""
    n_blocks = max_distance + 1
    all_bits = lit([(2**bit ^ 2**63) - 2**63 for bit in range(64)])
    varying_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(col("varying")) != 0)

    def extend_mask(block: Column) -> Column:
        block_bits = F.filter(varying_bits, lambda _, index: index % n_blocks == block)
        return aggregate(
            block_bits, bitwise_not("varying"), lambda mask, bit: mask + bit
        )

    return transform(lit(list(range(n_blocks))), extend_mask)


def _with_mask_prefixes(keys: DataFrame, masks: Column) -> DataFrame:
    exploded = keys.select("fingerprint", explode(masks).alias("mask"))
    return exploded.withColumn("prefix", col("fingerprint").bitwiseAND(col("mask")))


def _partition_into_subtries(
    keys: DataFrame, max_distance: int, max_keys: int
) -> DataFrame:
    """Assign keys to subtries of at most ``max_keys``, as ``(fingerprint, mask, prefix)`` rows.

    Any two keys within ``max_distance`` of each other share at least one subtrie.
    """
    assigned = _with_mask_prefixes(keys, lit(_initial_masks(max_distance)))
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    within_limit = []
    while True:
        sizes = assigned.groupBy(*_SUBTRIE_KEYS).agg(
            count("*").alias("n_keys"), varying_bits
        )
        oversized = sizes.filter(col("n_keys") > max_keys)
        oversized = LookupTable(
            oversized.select(
                *_SUBTRIE_KEYS, _refined_masks(max_distance).alias("masks")
            )
        )
        if not oversized.n_rows:
            return union_all(assigned, *within_limit)
        within_limit.append(oversized.join(assigned, _SUBTRIE_KEYS, "anti"))
        assigned = materialize(
            _with_mask_prefixes(
                oversized.join(assigned, _SUBTRIE_KEYS), col("masks")
            ).distinct()
        )


def _rebatch_by_subtrie(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted ``(mask, prefix, fingerprint)`` rows so that no subtrie spans two batches."""
    pending = np.empty((0, 3), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [pending, np.column_stack([c.to_numpy() for c in batch.columns])]
        )
        is_last_subtrie = (rows[:, :2] == rows[-1:, :2]).all(axis=1)
        yield rows[~is_last_subtrie]
        pending = rows[is_last_subtrie]
    yield pending


def _link_within_subtries(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in filter(len, _rebatch_by_subtrie(batches)):
        changed = np.concatenate([np.ones((1, 3), bool), rows[1:] != rows[:-1]])
        is_distinct = changed.any(axis=1)
        is_subtrie_start = changed[:, :2].any(axis=1)
        keys = rows[is_distinct, 2].view(np.uint64)
        endpoints = find_spanning_edges(
            keys, is_subtrie_start[is_distinct], max_distance
        )
        yield pa.record_batch(
            [endpoint.view(np.int64) for endpoint in endpoints], ["src", "dst"]
        )


def link_fingerprints(
    keys: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_subtrie_keys: int = MAX_SUBTRIE_KEYS,
) -> DataFrame:
    """Return ``(src, dst)`` edges that span each cluster of near-duplicate ``fingerprint`` values.

    The edges yield the same connected components as linking all pairs within ``max_distance``.
    ``keys`` must be distinct, and should be materialized because it is read more than once.
    """
    if not 0 <= max_distance <= 16 or max_subtrie_keys < 2**max_distance:
        raise ValueError(
            "need 0 <= max_distance <= 16 and max_subtrie_keys >= 2**max_distance"
        )
    assigned = _partition_into_subtries(keys, max_distance, max_subtrie_keys).select(
        *_SUBTRIE_KEYS, "fingerprint"
    )
    sorted_keys = assigned.repartition(*_SUBTRIE_KEYS).sortWithinPartitions(
        *assigned.columns
    )
    return sorted_keys.mapInArrow(
        partial(_link_within_subtries, max_distance), "src bigint, dst bigint"
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(key, fingerprint)`` per row and ``(fingerprint, n_rows, first)`` per fingerprint.

    ``first`` is the smallest document key in the fingerprint's cluster, with null ids sorted last.
    """
    limit_arrow_batches(docs.sparkSession)
    fingerprints = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(document_key().alias("key"), fingerprints))
    nulls_last = struct(col("key.doc_id").isNull(), "key")
    keys = fingerprints.groupBy("fingerprint").agg(
        F.min(nulls_last).alias("first"), count("*").alias("n_rows")
    )
    keys = materialize(keys)
    edges, metrics = materialize_with_metrics(
        link_fingerprints(keys, max_distance), n=count("*")
    )
    if metrics["n"]:
        members = connected_components(edges).withColumnRenamed("vertex", "fingerprint")
        members = materialize(keys.join(members, "fingerprint"))
        canonical_keys = members.groupBy("component").agg(
            F.min("first").alias("group_first")
        )
        linked = skew_join(
            members.select("fingerprint", "component"), canonical_keys, "component"
        )
        keys = keys.join(linked, "fingerprint", "left")
        keys = materialize(keys.withColumn("first", coalesce("group_first", "first")))
    return fingerprints, keys.select(
        "fingerprint", "n_rows", col("first.key").alias("first")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, text)`` row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    Texts with no words are duplicates of each other. Rows that share an id are clustered
    independently, each by its own text.
    """
    fingerprints, keys = _cluster_fingerprints(docs, shingle_words, max_distance)
    rows = fingerprints.select("key.doc_id", "fingerprint")
    components = keys.select("fingerprint", col("first.doc_id").alias("component_id"))
    labelled = skew_join(rows, components, "fingerprint", load=keys, weight="n_rows")
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    Null ids sort last, ties are broken by content, and identical rows are deduplicated.
    """
    _, keys = _cluster_fingerprints(docs, shingle_words, max_distance)
    # Cast to the materialized key's exact type so the join can reuse the ranking's partitioning.
    key = document_key().cast(keys.schema["first"].dataType)
    rows = docs.select(key.alias("key"), struct("*").alias("row"))
    tie_breakers = [to_json(col("row").dropFields("text")), col("row.text").isNull()]
    deduped = top_k_per_group(rows, ["key"], tie_breakers, 1)
    return deduped.join(keys.select(col("first").alias("key")), "key", "semi").select(
        "row.*"
    )
