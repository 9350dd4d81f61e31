"""Batch autocomplete for prompts using a next-word model.

``prompts`` has ``prompt_id`` and ``prompt`` and may contain duplicates; ``model`` has one row per
``(context, word)``. Suggestions are computed once per context and then joined to the prompts, so a
frequent prompt is ranked only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from lexmill.functions import text
from lexmill.operators.partitioning import many_to_many_join, skew_join
from lexmill.operators.ranking import Order, add_row_numbers

# Minimum number of characters before the autocomplete box requests suggestions.
BOX_MIN_LENGTH = 4


def likeliest_first() -> Order:
    """Return the suggestion sort order: descending probability, then word."""
    return [desc("probability"), "word"]


def classify_prompts(
    prompts: DataFrame, min_length: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``prompt_id``, the ``keep`` columns and ``context`` (null for rejected prompts)."""
    context = when(
        text.is_accepted("prompt", min_length), text.prompt_context("prompt")
    )
    return prompts.select("prompt_id", *keep, context.alias("context"))


def normalize_prompts(
    prompts: DataFrame, min_length: int = 0, keep: Sequence[str] = ()
) -> DataFrame:
    """Return distinct accepted prompts as ``prompt_id``, the ``keep`` columns and ``context``."""
    accepted = prompts.filter(text.is_accepted("prompt", min_length))
    return classify_prompts(accepted, min_length, keep).distinct()


def lookup_contexts(
    model: DataFrame, prompts: DataFrame, min_length: int = 0
) -> DataFrame:
    """Return ``(prompt_id, context, word, probability)`` for every exact context match."""
    matches = many_to_many_join(
        normalize_prompts(prompts, min_length), model, ["context"]
    )
    return matches.select("prompt_id", "context", "word", "probability")


def rank_suggestions(matches: DataFrame) -> DataFrame:
    """Add ``pos``, the rank of each matched word within its prompt."""
    return add_row_numbers(matches, ["prompt_id"], likeliest_first())


def rank_cells(model: DataFrame) -> DataFrame:
    """Rank words within each context, returning ``(context, word, probability, pos)``."""
    entries = model.select("context", "word", "probability")
    return add_row_numbers(entries, ["context"], likeliest_first())


def autocomplete(
    model: DataFrame, prompts: DataFrame, min_length: int = 0
) -> DataFrame:
    """Return ranked next words as ``(prompt_id, word, probability, pos)``.

    Unmatched prompts produce no rows.
    """
    normalized = normalize_prompts(prompts, min_length)
    matches = many_to_many_join(
        normalized, rank_cells(model), ["context"], partner_keys=model
    )
    return matches.select("prompt_id", "word", "probability", "pos")


def suggest(model: DataFrame, prompt: str) -> DataFrame:
    """Return ``(word, probability, pos)`` for one prompt, with predicate pushdown on context."""
    matches = model.filter(col("context") == text.prompt_context(lit(prompt)))
    return rank_cells(matches).drop("context")


def suggestion_lists(model: DataFrame) -> DataFrame:
    """Return ``(context, suggestions)`` with ``(label, probability)`` structs in rank order."""
    entries = sort_array(
        collect_list(struct((-col("probability")).alias("key"), "word"))
    )
    suggestions = transform(
        entries, lambda x: struct(x.word.alias("label"), (-x.key).alias("probability"))
    )
    return model.groupBy("context").agg(suggestions.alias("suggestions"))


def suggestions_json(
    model: DataFrame, prompts: DataFrame, min_length: int = BOX_MIN_LENGTH
) -> DataFrame:
    """Return autocomplete responses as ``(prompt_id, n_suggestions, json)``.

    Unmatched prompts get ``[]``.
    """
    responses = suggestion_lists(model).select(
        "context",
        size("suggestions").alias("n_suggestions"),
        to_json("suggestions").alias("json"),
    )
    joined = skew_join(
        normalize_prompts(prompts, min_length), responses, "context", "left"
    )
    return joined.drop("context").fillna({"n_suggestions": 0, "json": "[]"})
