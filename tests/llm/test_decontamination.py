"""Tests for benchmark decontamination against a brute-force sliding-window reference."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lexmill.llm import decontamination
from lexmill.llm.decontamination import BenchmarkIndex
from lexmill.sources.scratch import scratch_scope
from tests.llm.corpus import DOCS_SCHEMA, make_prose, uses_python_workers
from tests.rows import make_arrow_table, collect_sorted

TEMPLATE = "Which of the following statements about this is true?"
BENCHMARK_ITEMS = [(i, make_prose(100 + i, 14 + 9 * i)) for i in range(8)]
BENCHMARK_ITEMS += [(10 + i, f"{TEMPLATE} {make_prose(200 + i, 12)}") for i in range(5)]
BENCHMARK_ITEMS += [
    (20, "one two three four five " * 4),
    (21, "too short"),
    (22, None),
    (23, ""),
]


def _hash_shingles(text: str | None) -> list[int]:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    hashes = []
    for start in range(len(tokens) - 4):
        digest = 42
        for token in tokens[start : start + 5]:
            digest = xxh64_intdigest(token.encode(), digest)
        hashes.append(digest)
    return hashes


ITEM_COUNT_BY_SHINGLE = Counter(
    shingle for _, text in BENCHMARK_ITEMS for shingle in set(_hash_shingles(text))
)


def _weight_shingles(shingles: list[int]) -> Counter:
    weights = {
        s: max(5 - max(ITEM_COUNT_BY_SHINGLE[s], 1).bit_length(), 1) for s in shingles
    }
    return Counter({s: n * weights[s] for s, n in Counter(shingles).items()})


def _compute_simhash(weights: Counter) -> int:
    bits = (
        np.array(list(weights), np.uint64)[:, None] >> np.arange(64, dtype=np.uint64)
        & 1
    )
    votes = np.array(list(weights.values())) @ (2 * bits.astype(int) - 1)
    return sum(1 << bit for bit in range(64) if votes[bit] > 0)


def _find_best_window(text: str | None, item: str | None) -> tuple | None:
    shingles = _hash_shingles(text)
    item_shingles = _hash_shingles(item)
    matches = []
    item_weights = _weight_shingles(item_shingles)
    for start in range(
        len(shingles) - len(item_shingles) + 1
        if set(item_shingles) & set(shingles)
        else 0
    ):
        weights = _weight_shingles(shingles[start : start + len(item_shingles)])
        similarity = (weights & item_weights).total() / max(
            weights.total(), item_weights.total()
        )
        distance = (
            _compute_simhash(weights) ^ _compute_simhash(item_weights)
        ).bit_count()
        if similarity >= 0.8 and distance <= 19:
            matches.append((similarity, start, len(item_shingles) + 4, distance))
    return max(matches, key=lambda match: match[0], default=None)


@pytest.fixture(scope="module")
def index(spark_session):
    rows = [
        *BENCHMARK_ITEMS,
        (30, BENCHMARK_ITEMS[0][1].upper()),
        (None, BENCHMARK_ITEMS[1][1]),
        BENCHMARK_ITEMS[2],
    ]
    items = spark_session.createDataFrame(
        make_arrow_table("item_id long, text string", rows)
    )
    with scratch_scope(spark_session):
        yield BenchmarkIndex(items)


def test_contaminated_passages_match_brute_force(frame, index):
    rng = Random(0)
    texts = [None, "", TEMPLATE, "too short"]
    for i in range(70):
        tokens = rng.choice(BENCHMARK_ITEMS[:14])[1].split()
        for _ in range(i % 3):
            pos = rng.randrange(len(tokens))
            tokens[pos : pos + rng.randint(0, 1)] = ["changed"] * rng.randint(0, 1)
        texts.append(
            f"{make_prose(i, i % 5 * 7)} {' '.join(tokens)} {make_prose(-i, i % 4 * 9)}"
        )
    texts.append(
        f"{make_prose(1, decontamination.TILE_SHINGLES - 20)} {BENCHMARK_ITEMS[7][1]} {BENCHMARK_ITEMS[0][1]}"
    )
    expected = [
        (doc_id, item_id, *match)
        for doc_id, text in enumerate(texts)
        for item_id, item in BENCHMARK_ITEMS
        if (match := _find_best_window(text, item))
    ]
    actual = decontamination.find_contaminated_passages(
        frame(DOCS_SCHEMA, enumerate(texts)), index
    )
    assert collect_sorted(actual) == expected and not uses_python_workers(actual)
    assert sum(row[2] < 1 for row in expected) > 5


def test_blocking_finds_exactly_the_candidates_within_hamming_radius(frame, index):
    rng = Random(1)
    shingles = _hash_shingles(BENCHMARK_ITEMS[3][1])
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 24)) for n in range(2400)
    ]
    fingerprints = [
        (_compute_simhash(_weight_shingles(shingles)) ^ mask ^ 2**63) - 2**63
        for mask in flip_masks
    ]
    rows = [
        (i, len(shingles), fingerprint) for i, fingerprint in enumerate(fingerprints)
    ]
    candidates = decontamination.find_candidate_items(
        frame("id int, size int, fingerprint long", rows), index
    )
    within_radius = [(i, i % 24) for i in range(2400) if i % 24 < 20]
    assert collect_sorted(candidates.select("id", "distance")) == within_radius


def test_matches_are_unchanged_when_benchmark_exceeds_broadcast_limit(
    frame, index, monkeypatch, nothing_is_small
):
    monkeypatch.setattr("lexmill.llm.columns.MAX_BROADCAST_ROWS", 0)
    docs = frame(
        DOCS_SCHEMA,
        [(i, f"{make_prose(i, 9)} {BENCHMARK_ITEMS[1][1]}") for i in range(20)],
    )
    actual = decontamination.find_contaminated_passages(docs, index)
    assert collect_sorted(actual) == [(i, 1, 1.0, 9, 23, 0) for i in range(20)]


def test_reports_every_row_and_drops_contaminated_rows(frame, index):
    reformatted = re.sub(r"\W+", ",\n", BENCHMARK_ITEMS[4][1]).upper()
    long_text = (
        f"{make_prose(5, 100_000)} {BENCHMARK_ITEMS[2][1]} {BENCHMARK_ITEMS[1][1]}"
    )
    rows = [
        (None, reformatted),
        (1, None),
        (1, None),
        (2, make_prose(6, 80)),
        (2, reformatted),
        (3, long_text),
    ]
    docs = frame(f"{DOCS_SCHEMA}, key int, row int, words int", rows)
    assert collect_sorted(decontamination.contamination_report(docs, index)) == [
        (None, True, 1, 4, 1.0, 0),
        *[(1, False, 0, None, None, None)] * 2,
        (2, False, 0, None, None, None),
        (2, True, 1, 4, 1.0, 0),
        (3, True, 2, 1, 1.0, 100_032),
    ]
    clean_rows = collect_sorted(decontamination.drop_contaminated(docs, index))
    assert clean_rows == [(*row, None, None, None) for row in rows[1:4]]
