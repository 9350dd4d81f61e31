"""Autocomplete suggestions and reports for the prompt log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexmill.jobs import prediction
from lexmill.operators import completion, prompt_reports, suggestions
from lexmill.operators.suggestions import BOX_MIN_LENGTH
from lexmill.plans import inputs
from lexmill.sources.landing import export_text
from lexmill.sources.scratch import scratch_folder
from lexmill.sources.tables import read_table, table_path


def _load_model_and_prompts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.load_current_model(spark, data_dir), inputs.prompts(spark, data_dir)


def prompt_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model lookup key for each prompt that meets the input box's minimum length."""
    return suggestions.normalize_prompts(
        inputs.prompts(spark, data_dir), BOX_MIN_LENGTH
    )


def matching_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current model cells for each prompt's context."""
    return suggestions.lookup_contexts(*_load_model_and_prompts(spark, data_dir))


def ranked_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the matching model cells for each prompt."""
    return suggestions.rank_suggestions(matching_cells(spark, data_dir))


def autocomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked next words for every prompt."""
    store_path = table_path(data_dir, "model_cells")
    prompts_path = table_path(data_dir, "prompt_log")
    return prediction.answer_prompts(spark, store_path, prompts_path)


def box_autocomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked next words for prompts that meet the input box's minimum length."""
    return suggestions.autocomplete(
        *_load_model_and_prompts(spark, data_dir), BOX_MIN_LENGTH
    )


def answers_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON response for every prompt, regardless of length."""
    return suggestions.suggestions_json(
        *_load_model_and_prompts(spark, data_dir), min_length=0
    )


def box_answers_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON response for each prompt that meets the input box's minimum length."""
    return suggestions.suggestions_json(*_load_model_and_prompts(spark, data_dir))


def suggestions_from_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count n-grams in the books, store the model and generate suggestions for the prompts."""
    books_dir = export_text(spark, data_dir, "book_lines")
    prompts_path = table_path(data_dir, "prompt_log")
    return prediction.text_to_suggestions(
        spark, books_dir, prompts_path, scratch_folder(spark)
    )


def backoff_autocomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest next words, backing off to the longest prompt suffix found in the model."""
    return completion.backoff_autocomplete(*_load_model_and_prompts(spark, data_dir))


def word_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete each prompt's partial last word, ranking by bigram count, then unigram count."""
    books = inputs.books(spark, data_dir)
    prompts = inputs.prompts(spark, data_dir)
    return completion.complete_partial_words(books, prompts)


def phrase_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each prompt by up to five predicted words."""
    return completion.complete_phrases(*_load_model_and_prompts(spark, data_dir))


def daily_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily hit rate of prompts against the model store."""
    cells = read_table(spark, data_dir, "model_cells")
    return prompt_reports.daily_hit_rate(cells, inputs.prompts(spark, data_dir))


def missed_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most requested contexts missing from the model store."""
    cells = read_table(spark, data_dir, "model_cells")
    return prompt_reports.missed_contexts(cells, inputs.prompts(spark, data_dir))


def suggestion_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the suggestion acceptance rate at each list position."""
    return prompt_reports.suggestion_uptake(*_load_model_and_prompts(spark, data_dir))


def build_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count served cells, stale cells and their impressions for each build."""
    return prompt_reports.build_exposure(*_load_model_and_prompts(spark, data_dir))
