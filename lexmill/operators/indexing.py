"""Positional and anchor text indexes over article bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
)

from lexmill.functions import text
from lexmill.operators.partitioning import ensure_parallelism
from lexmill.operators.relevance import extract_term_positions

# Matches a link in a raw article body, capturing the target title and the label.
LINK_PATTERN = r'<link to="([^"]*+)">([^<]*+)</link>'


def positional_index(articles: DataFrame) -> DataFrame:
    """Return ``(term, record_id, title, occurrences, positions)`` with 1-based positions.

    Rows are grouped by term and article, so each collected list is bounded by the article length.
    """
    positions = sort_array(collect_list(col("place") + 1)).alias("positions")
    term_positions = extract_term_positions(articles, "record_id", "title").dropna(
        subset="term"
    )
    postings = term_positions.groupBy("term", "record_id", "title").agg(positions)
    occurrences = size("positions").alias("occurrences")
    return postings.select("term", "record_id", "title", occurrences, "positions")


def body_links(articles: DataFrame) -> DataFrame:
    """Extract ``(title, target, label)`` for each link in an article body, excluding self-links."""
    matches = explode(regexp_extract_all("body", lit(LINK_PATTERN), 0)).alias("link")
    links = ensure_parallelism(articles.select("title", "body")).select(
        "title", matches
    )
    return links.select(
        "title",
        regexp_extract("link", LINK_PATTERN, 1).alias("target"),
        regexp_extract("link", LINK_PATTERN, 2).alias("label"),
    ).filter(col("target") != col("title"))


def anchor_text_index(articles: DataFrame) -> DataFrame:
    """Return ``(target, term, occurrences, n_sources)`` for the anchor text of inbound links."""
    label_terms = explode(text.terms("label")).alias("term")
    return (
        body_links(articles)
        .select("title", "target", label_terms)
        .groupBy("target", "term")
        .agg(
            count("*").alias("occurrences"), count_distinct("title").alias("n_sources")
        )
    )
