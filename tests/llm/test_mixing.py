"""Tests for source mix targets against iterative reallocation, and for sampling invariants."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col

from lexmill.llm import mixing, plans
from tests.llm.corpus import uses_python_workers, words, write_corpus

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"


def _targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda name: (name is None, name or ""))
    uncapped = {name: (3, 1, 2)[rank % 3] for rank, name in enumerate(sources)}
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped.values()
        )
        over_cap = [
            name
            for name, weight in uncapped.items()
            if scale * weight > 2 * sizes[name]
        ]
        if not over_cap:
            return targets | {name: scale * weight for name, weight in uncapped.items()}
        for name in over_cap:
            targets[name] = 2 * sizes[name]
            del uncapped[name]


def test_sampled_source_size_is_within_half_a_document_of_target(
    spark, tmp_path, nothing_is_small
):
    rng = Random(0)
    sources = ["hot"] * 12 + ["B", "a", "", "é", "😀", "\uffff", None] + ["z"] * 4
    rows = [
        (i, "w\u00a0w \n" * rng.randint(0, 60), None, rng.choice(sources))
        for i in range(900)
    ]
    rows += [
        (900, None, None, "wordless"),
        (901, "", None, "a"),
        (902, "w " * 9000, None, "B"),
    ]
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
    targets = _targets(sizes)

    result = plans.source_mix(spark, write_corpus(tmp_path / "a", documents=rows))
    actual = result.collect()
    rows_by_source = defaultdict(list)
    for row in actual:
        rows_by_source[row.source].append(row)
        assert (row.size, row.source_size) == (
            len(words(rows[row.doc_id][1])),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.size * row.copies and 0 <= row.copies <= 2
    for source, source_rows in rows_by_source.items():
        assert (
            abs(sum(r.taken for r in source_rows) - targets[source])
            <= max(r.size for r in source_rows) / 2
        )
    assert len(actual) == len(rows) and not uses_python_workers(result)

    reversed_result = plans.source_mix(
        spark, write_corpus(tmp_path / "b", documents=rows[::-1])
    )
    assert set(reversed_result.collect()) == set(actual)


def test_sampling_rates_match_inclusion_probabilities(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'w' AS text", "'s' AS source"
    )
    config = mixing.MixConfig(
        mixing.named_weights({"s": 1}),
        total_share=0.4,
        preference=lambda _: col("doc_id") % 2,
    )
    sample_counts = Counter(
        row.doc_id % 2 for row in mixing.mix_sources(docs, config).collect()
    )
    assert sample_counts.total() == 8000 and sample_counts[1] == pytest.approx(
        6000, abs=150
    )


def test_preserves_columns_and_samples_duplicate_rows_identically(frame):
    rows = [
        (1, "a b", "x", 7),
        (1, "a b", "x", 7),
        (None, "c", "x", 8),
        (2, "d e f g h", None, 9),
    ]
    docs = frame(
        f"{SOURCE_DOCS_SCHEMA}, size int, row int, share int, traits int, copy_no string",
        rows,
    )
    mixed = mixing.mix_sources(
        docs, mixing.MixConfig(mixing.named_weights({"x": 1}), total_share=5)
    )
    assert mixed.columns == docs.columns
    actual = Counter((row.doc_id, row["size"], row.copy_no) for row in mixed.collect())
    assert actual == {(1, 7, 1): 2, (1, 7, 2): 2, (None, 8, 1): 1, (None, 8, 2): 1}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_allocates_no_copies_for_corpus_without_words(frame, rows):
    actual = mixing.allocate_copies(
        frame(SOURCE_DOCS_SCHEMA, rows), plans.MIX_CONFIG
    ).collect()
    assert list(map(tuple, actual)) == [(*row, 0, 0, 0.0, 0) for row in rows]
