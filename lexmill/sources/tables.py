"""Schemas and readers for the Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexmill.functions import formats
from lexmill.sources.text_files import parse_lines

SCHEMAS = {
    "book_lines": "book_id bigint, line_no bigint, line string, loaded_at timestamp",
    "count_lines": "run_id bigint, line string",
    "model_cells": "context string, word string, build_no bigint, probability double",
    "staged_lines": "build_no bigint, line string",
    "prompt_log": (
        "prompt_id bigint, visitor_id bigint, prompt string, "
        "requested_at timestamp, received_at timestamp"
    ),
    "article_lines": "record_id bigint, line string, fetched_at timestamp",
    "arc_lines": "file_id bigint, line string, crawled_at timestamp",
    "page_titles": "vertex string, title string, topic string",
    "search_log": (
        "search_id bigint, visitor_id bigint, search_text string, "
        "searched_at timestamp, received_at timestamp"
    ),
    "relevance_labels": "label_id bigint, term string, title string, grade int",
    "documents": "doc_id bigint, text string, lang string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files at ``path`` using the named table's schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_article_table(spark: SparkSession, path: str) -> DataFrame:
    """Parse article lines into ``(record_id, fetched_at, title, body)``, dropping invalid lines."""
    return parse_lines(
        read_with_schema(spark, path, "article_lines"), formats.ARTICLES, "drop"
    )
