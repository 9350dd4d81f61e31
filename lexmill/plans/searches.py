"""Running search queries and evaluating ranking quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexmill.jobs import search
from lexmill.operators import (
    pagerank,
    relevance,
    search_quality,
    spelling,
    term_search,
    text_search,
)
from lexmill.plans import inputs
from lexmill.plans.terms import DEFAULT_TERM
from lexmill.sources import text_files
from lexmill.sources.landing import export_text
from lexmill.sources.scratch import scratch_folder
from lexmill.sources.tables import read_table


def _load_articles_and_searches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.articles(spark, data_dir), inputs.searches(spark, data_dir)


def best_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 titles by TF-IDF for the default search term."""
    return relevance.search(inputs.articles(spark, data_dir), DEFAULT_TERM)


def published_best_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the articles in the text dump for the default search term and write the ranking."""
    dump_dir = export_text(spark, data_dir, "article_lines")
    output_dir = scratch_folder(spark)
    return search.rank_articles(
        spark, dump_dir, output_dir, DEFAULT_TERM, on_malformed="drop"
    )


def ranking_through_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the default search term's ranking through text files."""
    ranking_dir = scratch_folder(spark)
    text_files.write_ranking(
        best_titles(spark, data_dir), ranking_dir, "title", "score"
    )
    return text_files.read_pairs(spark, ranking_dir, "title", "score", "double")


def searched_term_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-title TF-IDF scores for every searched term."""
    articles, searches = _load_articles_and_searches(spark, data_dir)
    return relevance.tfidf_scores(articles, term_search.searched_terms(searches))


def best_titles_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 titles by TF-IDF for each vocabulary term."""
    return relevance.top_documents(
        relevance.tfidf_scores(inputs.articles(spark, data_dir))
    )


def batch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 titles for each logged single-term query."""
    return term_search.batch_search(*_load_articles_and_searches(spark, data_dir))


def snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a snippet around the first match in each top hit of a single-term query."""
    return term_search.snippets(*_load_articles_and_searches(spark, data_dir))


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five related terms from the top hits of each single-term query."""
    return term_search.related_terms(*_load_articles_and_searches(spark, data_dir))


def all_terms_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 titles that match all terms of each query."""
    return text_search.all_terms_search(*_load_articles_and_searches(spark, data_dir))


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 titles per query by BM25."""
    return text_search.bm25_search(*_load_articles_and_searches(spark, data_dir))


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 titles per query by number of exact phrase matches."""
    return text_search.phrase_search(*_load_articles_and_searches(spark, data_dir))


def importance_weighted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 titles per query by PageRank-weighted text relevance."""
    pages = inputs.pages(spark, data_dir)
    ranks = pagerank.pagerank_dangling(inputs.edges(spark, data_dir), pages)
    return text_search.importance_weighted_search(
        *_load_articles_and_searches(spark, data_dir),
        title_ranks=pagerank.title_ranks(ranks, pages),
        default_rank=pagerank.base_rank(),
    )


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a spelling correction for each out-of-vocabulary query term."""
    articles, searches = _load_articles_and_searches(spark, data_dir)
    return spelling.spelling_suggestions(
        relevance.document_frequency(articles), searches
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the NDCG of each term's ranking against the relevance labels."""
    labels = read_table(spark, data_dir, "relevance_labels")
    return search_quality.ndcg(inputs.articles(spark, data_dir), labels)
