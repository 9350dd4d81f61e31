"""Query plans for article terms, term statistics and search indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexmill.jobs import search
from lexmill.operators import indexing, relevance, similar_articles
from lexmill.plans import inputs
from lexmill.sources import text_files
from lexmill.sources.landing import export_text
from lexmill.sources.scratch import scratch_folder
from lexmill.sources.tables import table_path

# Search term used by the single-term plans.
DEFAULT_TERM = "cloud"


def articles_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the article dump to text files and read back the titles and bodies."""
    return text_files.read_articles(
        spark, export_text(spark, data_dir, "article_lines"), "drop"
    )


def plain_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's body with markup removed."""
    return relevance.clean_markup(inputs.articles(spark, data_dir)).select(
        "record_id", "text"
    )


def clean_article_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dump as a table of titles and plain lowercase text."""
    articles_path = table_path(data_dir, "article_lines")
    return search.clean_articles(spark, articles_path, scratch_folder(spark))


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles in the corpus."""
    return relevance.corpus_size(inputs.articles(spark, data_dir))


def term_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per term occurrence, with the article title."""
    return relevance.term_occurrences(inputs.articles(spark, data_dir))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term per title."""
    return relevance.term_frequency(inputs.articles(spark, data_dir))


def term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings for the default search term."""
    return relevance.term_postings(term_frequency(spark, data_dir), DEFAULT_TERM)


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct titles whose articles contain each term."""
    return relevance.document_frequency(inputs.articles(spark, data_dir))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's occurrence count, document frequency and inverse document frequency."""
    return relevance.inverse_document_frequency(inputs.articles(spark, data_dir))


def tfidf_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the TF-IDF score of each (term, title) pair."""
    articles_path = table_path(data_dir, "article_lines")
    return search.build_tfidf_matrix(spark, articles_path, scratch_folder(spark))


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a positional inverted index of the articles."""
    articles_path = table_path(data_dir, "article_lines")
    return search.build_inverted_index(spark, articles_path, scratch_folder(spark))


def anchor_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anchor text terms for each link target."""
    return indexing.anchor_text_index(inputs.articles(spark, data_dir))


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms per title by TF-IDF score."""
    return relevance.article_keywords(inputs.articles(spark, data_dir))


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all title pairs whose TF-IDF vectors have a cosine similarity of at least 0.5."""
    index = relevance.TermIndex(inputs.articles(spark, data_dir))
    return similar_articles.find_similar_titles(index.unit_vectors)
