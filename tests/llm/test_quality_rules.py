"""Tests for quality metrics against reference counts and the isolation forest on held-out labels."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from lexmill.llm import quality_rules
from lexmill.llm.isolation_forest import fit_forest
from lexmill.llm.tables import read_table
from tests.llm.corpus import DOCS_SCHEMA, make_low_quality_text, make_prose, words
from tests.rows import collect_dict, read_table_rows

LABELS_SCHEMA = "doc_id bigint, label int"


def _expected_quality_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    dup_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_dup_lines = sum(
        bool(words(line)) and line in lines[:i] for i, line in enumerate(lines)
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 10 or 100 * len(dup_positions) > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        len(dup_positions),
        failed,
    )


def test_falls_back_to_fixed_rules_without_labels(frame):
    texts = [
        None,
        "",
        " \n \n",
        "a\n\na\r\na\n a",
        "é😀\u00a0x <&>\x0b|",
        "w " * 5,
        "w " * 6,
    ]
    texts += [
        make_prose(1, 9),
        make_prose(1, 10),
        make_low_quality_text(1, 50),
        make_prose(2, 100_000),
    ]
    texts += [f"a b c d e {make_prose(3, n)} a b c d e" for n in (39, 40)]
    rows = [*enumerate(texts), (8, texts[8]), (None, texts[8])]
    docs = frame(f"{DOCS_SCHEMA}, kept int, n_words int, label int", rows)
    actual = quality_rules.apply_quality_rules(
        docs, frame(LABELS_SCHEMA, [(None, 0), (9, None)])
    ).collect()
    assert all(row.kept != row.base_failed for row in actual)
    expected = Counter((i, *_expected_quality_metrics(text)) for i, text in rows)
    assert Counter((*row[:6], row.base_failed) for row in actual) == expected
    assert (
        quality_rules.apply_quality_rules(
            frame(DOCS_SCHEMA, []), frame(LABELS_SCHEMA, [(1, 1)])
        ).collect()
        == []
    )


def test_rejects_low_quality_and_keeps_clean_held_out_documents(
    spark, frame, medium_dir
):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    train_labels = frame(
        LABELS_SCHEMA, [(i, label) for i, label in labels.items() if i % 3]
    )
    classified = quality_rules.apply_quality_rules(
        read_table(spark, medium_dir, "documents"), train_labels
    )
    kept_by_id = collect_dict(
        classified.filter("NOT base_failed").select("doc_id", "kept")
    )
    held_out_ids = [i for i in labels if i % 3 == 0 and i in kept_by_id]
    assert np.mean([kept_by_id[i] for i in held_out_ids if labels[i]]) >= 0.97
    assert np.mean([kept_by_id[i] for i in held_out_ids if not labels[i]]) <= 0.15


def test_outliers_have_highest_anomaly_scores():
    features = np.random.default_rng(0).normal(size=(1000, 3))
    forest = fit_forest(features, n_trees=100, tree_rows=128)
    inlier_score, outlier_score = forest.anomaly_scores(
        np.array([[0, 0, 0], [5, -5, 5]])
    )
    assert inlier_score < 0.45 and outlier_score > max(
        0.7, *forest.anomaly_scores(features)
    )


@pytest.mark.parametrize("n_rows", [0, 1, 2, 50])
def test_forest_fit_on_identical_rows_returns_neutral_scores(n_rows):
    forest = fit_forest(np.ones((n_rows, 2)), n_trees=3, tree_rows=16)
    assert forest.anomaly_scores(np.array([[1.0, 1.0], [9.0, 0.0]])) == pytest.approx(
        [0.5, 0.5]
    )


def test_calibrated_threshold_minimizes_classification_errors(frame):
    rows = [(0.3, 0), (0.4, 1), (0.5, 1), (0.7, 0), (0.75, 0), (0.8, 1)]
    scored = frame("anomaly double, label int", rows)
    assert quality_rules.calibrate_threshold(scored) == pytest.approx(0.6, abs=0.002)
    assert quality_rules.calibrate_threshold(scored.filter("label = 1")) == math.inf
