"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit, unhex
from xxhash import xxh64_intdigest

from lexmill.llm import hamming_trie, plans, simhash
from tests.llm.corpus import DOCS_SCHEMA, make_prose, words, write_corpus
from tests.rows import collect_sorted


def _compute_simhash(text: str | None) -> int:
    tokens = words(text, lowercase=True)
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def _find_near_duplicate_pairs(keys, max_distance: int = 3) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(sorted(keys), 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def _find_components(keys, edges) -> dict[int, frozenset]:
    components = {key: frozenset([key]) for key in keys}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def _make_clustered_keys(seed: int) -> list[int]:
    """Generate random keys, a dense cluster around one, and a random walk from that cluster."""
    rng = Random(seed)
    keys = [rng.getrandbits(64) for _ in range(100)] + [0, 1, 2**64 - 1]
    for i in range(400):
        base_key = keys[0] if i < 360 else keys[-1]
        keys.append(
            base_key ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return sorted(set(keys))


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_trie_join_finds_each_pair_within_distance_once(monkeypatch, distance):
    monkeypatch.setattr(hamming_trie, "STEP_PAIRS", 64)
    keys = _make_clustered_keys(distance)
    tries = hamming_trie.build_tries(
        np.array(keys, np.uint64), np.arange(len(keys)) == 0
    )
    actual = [
        (keys[min(pair)], keys[max(pair)])
        for batch in hamming_trie.find_close_pairs(tries, distance)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == _find_near_duplicate_pairs(keys, distance)


def test_splitting_oversized_subtries_preserves_connected_components(frame):
    keys = _make_clustered_keys(9)
    fingerprints = frame("fingerprint long", [(key ^ 2**63) - 2**63 for key in keys])
    edges = simhash.link_fingerprints(fingerprints, max_subtrie_keys=40).collect()
    unsigned_edges = [(a % 2**64, b % 2**64) for a, b in edges]
    assert _find_components(keys, unsigned_edges) == _find_components(
        keys, _find_near_duplicate_pairs(keys)
    )


def test_groups_match_brute_force_for_edge_cases_and_near_duplicates(spark, tmp_path):
    base_text = make_prose(1, 1500)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "É",
        "é",
        "a\u00a0b c",
        "a\x0bb",
        make_prose(2, 70_000),
    ]
    texts += [f"{base_text} {make_prose(i, i)}" for i in range(0, 120, 4)] + [
        base_text.upper(),
        base_text,
    ]
    rows = [
        *enumerate(reversed(texts)),
        (3, texts[-4]),
        (3, "other"),
        (None, "one"),
        (None, "x"),
    ]
    fingerprints = [_compute_simhash(text) for _, text in rows]
    groups = _find_components(
        fingerprints, _find_near_duplicate_pairs(set(fingerprints))
    )
    assert 3 < max(map(len, groups.values())) < 30

    def get_min_doc_id(key: int) -> int | None:
        ids = [
            i
            for (i, _), other in zip(rows, fingerprints)
            if other in groups[key] and i is not None
        ]
        return min(ids, default=None)

    expected = [
        (i, f"{key:016x}", get_min_doc_id(key))
        for (i, _), key in zip(rows, fingerprints)
    ]
    actual = collect_sorted(
        plans.near_duplicates(spark, write_corpus(tmp_path, documents=rows))
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(frame):
    rows = [
        (5, "a b", 2),
        (5, "a b", 1),
        (5, "a b", 1),
        (6, "A  b", 0),
        (None, "a b", 0),
    ]
    rows += [(5, "other", 7), (None, "alone", 8), (8, None, 9), (9, "", 0)]
    docs = frame(f"{DOCS_SCHEMA}, key int, row int, fingerprint int", rows)
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(None, "alone", 8), (5, "a b", 1), (5, "other", 7), (8, None, 9)]
    assert collect_sorted(deduplicated.select("doc_id", "text", "key")) == expected


def test_handles_invalid_utf8_and_empty_input(frame):
    docs = frame(DOCS_SCHEMA, [(1, None)]).withColumn(
        "text", unhex(lit("FF")).cast("string")
    )
    (fingerprint,) = docs.select(simhash.fingerprint("text")).first()
    assert fingerprint % 2**64 == xxh64_intdigest(b"\xff", 42)
    assert simhash.near_duplicate_groups(frame(DOCS_SCHEMA, [])).collect() == []
