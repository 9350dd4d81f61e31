"""Load input tables with the schemas the operators expect, dropping malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexmill.functions import formats
from lexmill.operators.language_model import latest_model
from lexmill.operators.ngrams import merge_runs
from lexmill.sources.tables import read_article_table, read_table, table_path
from lexmill.sources.text_files import parse_count_lines, parse_lines


def books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the book lines."""
    return read_table(spark, data_dir, "book_lines")


def stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``(phrase, n, cnt)``, summed across previous counting runs."""
    runs = parse_count_lines(read_table(spark, data_dir, "count_lines"), "drop")
    return merge_runs(runs).drop("n_runs")


def load_current_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of each ``(context, word)`` model entry."""
    return latest_model(read_table(spark, data_dir, "model_cells"))


def prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the autocomplete request log."""
    return read_table(spark, data_dir, "prompt_log")


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the articles from the dump."""
    return read_article_table(spark, table_path(data_dir, "article_lines"))


def searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the search log."""
    return read_table(spark, data_dir, "search_log")


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crawled edges, one row per input line."""
    return parse_lines(read_table(spark, data_dir, "arc_lines"), formats.ARCS, "drop")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vertex titles and topics."""
    return read_table(spark, data_dir, "page_titles")


def load_link_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the link graph as ``(edges, pages)``."""
    return edges(spark, data_dir), pages(spark, data_dir)
