"""Plans for approximate queries using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexmill.jobs import summaries
from lexmill.operators import sketches
from lexmill.plans import inputs
from lexmill.sources.scratch import scratch_folder
from lexmill.sources.tables import table_path


def phrase_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily growth in the number of distinct phrases."""
    books_table = table_path(data_dir, "book_lines")
    return summaries.summarize_days(spark, books_table, scratch_folder(spark))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent phrases of each length."""
    return sketches.frequent_phrases(inputs.books(spark, data_dir))


def typed_phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each prompt phrase's frequency in the books from a saved sketch."""
    sketch_dir = scratch_folder(spark)
    summaries.summarize_counts(spark, table_path(data_dir, "book_lines"), sketch_dir)
    return summaries.estimate_prompt_counts(
        spark, sketch_dir, table_path(data_dir, "prompt_log")
    )


def screened_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which prompt contexts may be in the model store, using a saved membership filter."""
    filter_dir = scratch_folder(spark)
    summaries.build_context_filter(
        spark, table_path(data_dir, "model_cells"), filter_dir
    )
    return summaries.screen_prompts(
        spark, filter_dir, table_path(data_dir, "prompt_log")
    )


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the TF-IDF scores."""
    return sketches.score_quantiles(inputs.articles(spark, data_dir))


def link_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many pages can reach each page within one, two and three hops."""
    return sketches.link_reach(inputs.edges(spark, data_dir))
