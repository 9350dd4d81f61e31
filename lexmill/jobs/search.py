"""Jobs that build search rankings, tables and indexes from an article dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexmill.operators import indexing, relevance
from lexmill.sources import text_files
from lexmill.sources.editions import VersionStore, load_table, save_table
from lexmill.sources.scratch import materialize
from lexmill.sources.tables import read_article_table
from lexmill.sources.text_files import OnMalformed


def rank_articles(
    spark: SparkSession,
    dump_dir: str,
    output_dir: str,
    term: str,
    *,
    k: int = relevance.RESULT_COUNT,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Write the most relevant titles for one term as ``title<TAB>score`` lines."""
    ranking = relevance.search(
        text_files.read_articles(spark, dump_dir, on_malformed), term, k
    )
    VersionStore(spark, output_dir).publish(
        lambda version: text_files.write_ranking(
            ranking, version.path, "title", "score"
        ),
        term=term,
    )
    return ranking


def clean_articles(
    spark: SparkSession, articles_table: str, output_dir: str
) -> DataFrame:
    """Strip markup from a Parquet table of article lines and publish titles and lowercase text."""
    cleaned = relevance.clean_markup(read_article_table(spark, articles_table))
    return save_table(
        cleaned.select("record_id", "title", "text", "n_terms"), output_dir
    )


def _partition_by_term(postings: DataFrame, secondary_key: str) -> DataFrame:
    """Range-partition and sort by term for data skipping; the secondary key splits skewed terms."""
    return postings.orderBy("term", secondary_key)


def build_tfidf_matrix(
    spark: SparkSession, articles_table: str, output_dir: str
) -> DataFrame:
    """Publish the TF-IDF score of every term and title, keyed by term."""
    scores = relevance.tfidf_scores(read_article_table(spark, articles_table))
    return save_table(_partition_by_term(scores, "title"), output_dir)


def build_inverted_index(
    spark: SparkSession, articles_table: str, output_dir: str
) -> DataFrame:
    """Publish a positional inverted index of the articles, keyed by term."""
    postings = indexing.positional_index(read_article_table(spark, articles_table))
    return save_table(
        _partition_by_term(materialize(postings), "record_id"), output_dir
    )


def look_up_term(spark: SparkSession, index_dir: str, term: str) -> DataFrame:
    """Read one term's postings from a published index or matrix, skipping unrelated files."""
    return relevance.term_postings(load_table(spark, index_dir), term)
