"""Tests for attention model invariants and for the unigram baseline against reference counts."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from lexmill.llm import attention, lm_scoring, subwords
from lexmill.llm.columns import is_held_out
from lexmill.llm.texts import split_words
from tests.llm.corpus import DOCS_SCHEMA, make_prose, words

SHAPE = attention.ModelConfig(
    context=6, stride=4, width=3, hidden=5, n_inputs=8, n_classes=4
)
N_IDS = 12


@pytest.fixture
def model() -> lm_scoring.LanguageModel:
    rng = np.random.default_rng(0)
    initial = lm_scoring.init_model(np.arange(N_IDS), np.arange(N_IDS) % 2 == 0, SHAPE)
    return initial._replace(
        weights={k: rng.normal(size=v.shape) for k, v in initial.weights.items()}
    )


def _score(model: lm_scoring.LanguageModel, *sequences: list[int]) -> np.ndarray:
    return model.log10_probabilities(
        np.concatenate(sequences), np.array(list(map(len, sequences)))
    )


@pytest.mark.parametrize("length", [0, 1, 3, 4, 5, 8, 13])
def test_next_token_probabilities_sum_to_one_at_any_position(model, length):
    """This holds only if attention is causal and each token is scored exactly once."""
    prefix = Random(length).choices(range(N_IDS), k=length)
    log_probs = _score(model, *([*prefix, token] for token in range(N_IDS)))
    assert (
        10 ** (log_probs - (_score(model, prefix) if prefix else 0))
    ).sum() == pytest.approx(1)


def test_windows_overlap_without_crossing_document_boundaries():
    tokens = np.arange(1, 9)
    inputs, targets, doc_indices = attention.build_windows(
        tokens, tokens, np.array([6, 2]), 0, SHAPE
    )
    assert inputs.tolist() == [
        [0, 0, 0, 1, 2, 3],
        [2, 3, 4, 5, 6, 0],
        [0, 0, 0, 7, 8, 0],
    ]
    assert targets.tolist() == [[1, 2, 3, 4], [5, 6, -1, -1], [7, 8, -1, -1]]
    assert doc_indices.tolist() == [0, 0, 1]


def test_gradients_match_finite_differences(model):
    inputs, targets, _ = model.windows(np.arange(19) * 5 % N_IDS, np.array([13, 6]))
    gradients = attention.ForwardPass(model.weights, inputs, targets).gradients()
    assert list(gradients) == list(model.weights)
    for name, values in model.weights.items():
        for idx in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[idx] += step
                perturbed = attention.ForwardPass(model.weights, inputs, targets)
                losses.append(-perturbed.log_likelihoods().sum())
            assert gradients[name][idx] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-5
            )


def test_subword_ids_decode_to_lowercased_words():
    vocabulary = subwords.read_vocabulary()
    token_by_id = {i: token for token, i in vocabulary.items()}
    encoder = subwords.SubwordEncoder(vocabulary)
    for texts in (
        ["", " "],
        ["The\tcat \u00a0 É😀 <|endoftext|> the", "", "x" * 5000 + " \0"],
    ):
        encoded = encoder.encode(
            split_words(pa.array(texts).cast(pa.binary()), lowercase=True)
        )
        for text, ids in zip(texts, encoded.to_pylist(), strict=True):
            decoded = b"".join(
                token_by_id[i] for i in np.frombuffer(ids, subwords.ID_TYPE)
            ).decode()
            assert decoded == "".join(
                f" {word}" for word in words(text, lowercase=True)
            )


def test_unigram_scores_match_reference_with_small_broadcast_vocabulary(frame):
    texts = [None, "", " \n", "É é E e\u00a0x", make_prose(0, 30_000)]
    texts += [make_prose(i, 40) for i in range(60)]
    rows = [*enumerate(texts), (7, texts[7]), (7, "same id"), (None, "no id")]
    holdout_mask = [
        i is not None and zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in rows
    ]
    tokenized = [[*words(text, lowercase=True), None] for _, text in rows]
    counts = Counter(
        token
        for tokens, held_out in zip(tokenized, holdout_mask)
        if not held_out
        for token in tokens
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            i,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (
            round(
                sum(math.log10((counts[token] + 0.1) / total) for token in tokens), 4
            ),
        )
        for (i, _), held_out, tokens in zip(rows, holdout_mask, tokenized)
    ]
    docs = frame(f"{DOCS_SCHEMA}, held_out int, score int, ids int", rows)
    actual = lm_scoring.score_documents(
        docs, is_held_out(10), n_common_words=20
    ).collect()
    assert Counter((*row[:5], round(row.base_score, 4)) for row in actual) == Counter(
        expected
    )
    assert all(-10 * row.n_subwords < row.score < 0 for row in actual)


def test_model_learns_word_order_without_holdout_leakage(frame):
    sentences = [
        "the cat sat on the mat",
        "a dog ran to a house",
        "we like to eat warm bread",
    ]
    rng = Random(1)
    train_rows = [(i, " ".join(rng.choices(sentences, k=60))) for i in range(2, 600)]
    ordered = " ".join(sentences * 5)
    shuffled = " ".join(rng.sample(ordered.split(), 90))

    def score_rows(rows: list[tuple]) -> dict:
        scored = lm_scoring.score_documents(frame(DOCS_SCHEMA, rows), col("doc_id") < 2)
        return {row.doc_id: row for row in scored.collect()}

    scores = score_rows([(0, ordered), (1, shuffled), *train_rows])
    train_only_scores = score_rows(train_rows[::-1])
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert scores[1].score < scores[1].base_score < 2 * scores[0].score
    assert scores[2].score == pytest.approx(train_only_scores[2].score, rel=1e-5)


def test_handles_empty_training_set(frame):
    (row,) = lm_scoring.score_documents(
        frame(DOCS_SCHEMA, [(1, "a")]), lit(True)
    ).collect()
    vocab_size = len(subwords.word_start_mask(subwords.read_vocabulary()))
    assert tuple(row) == pytest.approx(
        (1, True, 2, 0, 0, 0.0, -2 * math.log10(vocab_size), 2)
    )
    assert lm_scoring.score_documents(frame(DOCS_SCHEMA, []), lit(None)).collect() == []
