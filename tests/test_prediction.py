"""Example-based tests for n-gram counting, model building and suggestions."""

from __future__ import annotations

import json

import numpy as np
import pytest

from lexmill.functions import text
from lexmill.operators import completion, language_model, ngrams, suggestions
from lexmill.plans import models
from tests import brute_force
from tests.rows import collect_dict, read_table_rows, collect_sorted

MODEL_SCHEMA = "context string, word string, probability double"
PROMPTS_SCHEMA = "prompt_id bigint, prompt string"

LINES = [
    "The cat sat.",
    "the cat sat",
    "THE CAT SAT!",
    "the cat ran",
    "Don't stop-2 café",
    "",
    None,
    "a b c d e f",
]
WORD_COUNTS_AFTER_WHEN = {
    "i": 8,
    "he": 6,
    "we": 6,
    "it": 5,
    "you": 4,
    "she": 4,
    "the": 3,
    "a": 2,
}
PROMPT_TEXTS = [
    "\tThe Cat ",
    "the",
    "the ",
    "the  cat",
    "the cat!",
    "see the cat",
    None,
]


@pytest.fixture
def counts(frame):
    rows = [("when", 40), ("a b c d", 4), ("a b c d e", 3), ("lost word", 3)]
    rows += [(f"when {word}", n) for word, n in WORD_COUNTS_AFTER_WHEN.items()]
    return frame("phrase string, cnt bigint", rows).withColumn(
        "n", text.phrase_order("phrase")
    )


@pytest.fixture
def model(frame):
    after_the_cat = [
        ("the cat", "sat", 0.4),
        ("the cat", "ran", 0.4),
        ("the cat", "hid", 1e-4),
    ]
    return frame(MODEL_SCHEMA, [("the", "cat", 1.0), *after_the_cat])


def test_ngrams_span_punctuation_but_not_lines(frame):
    actual = collect_dict(ngrams.count_ngrams(frame("line string", LINES)).drop("n"))
    assert actual == brute_force.phrase_counts(LINES)
    assert (len(actual), sum(actual.values())) == (39, 54)


def test_count_ngrams_does_not_truncate_long_lines(frame):
    actual = collect_dict(
        ngrams.count_ngrams(frame("line string", ["a " * 200_000 + "z"])).drop("n")
    )
    assert (actual["a a a a a"], actual["a a a a z"]) == (199_996, 1)


def test_probability_is_normalized_by_context_count(frame):
    assert collect_sorted(
        language_model.language_model(frame("line string", LINES))
    ) == [
        ("cat", "sat", 0.75, 1),
        ("the", "cat", 1.0, 1),
        ("the cat", "sat", 0.75, 1),
    ]


def test_model_keeps_top_words_for_known_contexts(counts):
    assert collect_sorted(language_model.model_from_counts(counts)) == [
        ("a b c d", "e", 0.75, 1),
        ("when", "he", 0.15, 2),
        ("when", "i", 0.2, 1),
        ("when", "it", 0.125, 4),
        ("when", "she", 0.1, 5),
        ("when", "we", 0.15, 3),
    ]


@pytest.mark.parametrize(
    ("settings", "words"),
    [
        ({"top_n": 6, "max_order": 4}, "he i it she we you"),
        ({"threshold": 5}, "he i we"),
        ({"top_n": 5000, "threshold": 0}, "a e he i it she the we you"),
    ],
)
def test_model_settings(counts, settings, words):
    model = language_model.model_from_counts(counts, **settings)
    assert sorted(row.word for row in model.collect()) == words.split()


@pytest.mark.parametrize(("min_length", "answered"), [(0, [0, 1, 2]), (4, [0, 2])])
def test_autocomplete_requires_exact_context_match(frame, model, min_length, answered):
    answers = suggestions.autocomplete(
        model, frame(PROMPTS_SCHEMA, enumerate(PROMPT_TEXTS)), min_length
    )
    ranked = collect_sorted(answers.select("prompt_id", "pos", "word"))
    assert sorted({prompt_id for prompt_id, _, _ in ranked}) == answered
    assert ranked[:3] == [(0, 1, "ran"), (0, 2, "sat"), (0, 3, "hid")]


def test_json_lists_hits_in_order_and_misses_as_empty(frame, model):
    answers = suggestions.suggestions_json(
        model, frame(PROMPTS_SCHEMA, enumerate(PROMPT_TEXTS))
    )
    answers = collect_dict(answers.select("prompt_id", "json"))
    assert sorted(answers) == [0, 2, 3, 4, 5]
    assert answers[3] == "[]"
    assert json.loads(answers[0]) == [
        {"label": "ran", "probability": 0.4},
        {"label": "sat", "probability": 0.4},
        {"label": "hid", "probability": 1e-4},
    ]


def test_completion_extends_context_with_predicted_words(frame, model):
    prompts = frame(PROMPTS_SCHEMA, [(1, "See: THE!"), (2, "nothing known")])
    assert collect_sorted(completion.complete_phrases(model, prompts)) == [
        (1, "cat ran", 2, 0.4)
    ]


def _held_out_predictions(data_dir: str) -> np.ndarray:
    rows = read_table_rows(data_dir, "book_lines")
    train_counts = brute_force.phrase_counts(
        row["line"] for row in rows if row["line_no"] % 10
    )
    train_counts[""] = sum(
        n for phrase, n in train_counts.items() if brute_force.order(phrase) == 1
    )

    def ngram_probability(history: list[str], n: int) -> float:
        count = train_counts[" ".join(history[-n:])] if n <= len(history) else 0
        return count and count / train_counts[" ".join(history[-n:-1])]

    held_out = [
        brute_force.words(row["line"]) for row in rows if row["line_no"] % 10 == 0
    ]
    histories = [
        line[: i + 1]
        for line in held_out
        for i in range(len(line))
        if train_counts[line[i]]
    ]
    return np.array(
        [[ngram_probability(history, n) for n in range(1, 6)] for history in histories]
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_interpolation_weights_maximize_likelihood(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    weights_by_order = collect_dict(models.interpolation_weights(spark, data_dir))
    weights = np.array([weights_by_order[n] for n in range(1, 6)])
    probs = _held_out_predictions(data_dir)
    em_weights = np.full(5, 0.2)
    for _ in range(3000):
        em_weights *= (probs / (probs @ em_weights)[:, None]).mean(axis=0)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert np.log(probs @ weights).mean() >= np.log(probs @ em_weights).mean() - 5e-4


def test_interpolation_returns_no_rows_for_empty_input(spark, empty_dir):
    assert models.interpolation_weights(spark, empty_dir).collect() == []
