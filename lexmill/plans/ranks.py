"""Ranking pages with PageRank and HITS."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from lexmill.functions.dates import MICROS_PER_DAY
from lexmill.jobs import links
from lexmill.operators import graph, hubs, pagerank
from lexmill.plans import inputs
from lexmill.sources.landing import export_text
from lexmill.sources.scratch import materialize, scratch_folder
from lexmill.sources.tables import read_table, table_path

# Links crawled within this window of the latest crawl time count as new when ranks are refreshed.
LATEST_CRAWL = 7 * MICROS_PER_DAY


def _job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    """Return paths to the exported link files, the pages table and a scratch output directory."""
    arcs_dir = export_text(spark, data_dir, "arc_lines")
    return arcs_dir, table_path(data_dir, "page_titles"), scratch_folder(spark)


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial ranks for plain PageRank."""
    return pagerank.initial_ranks(inputs.edges(spark, data_dir))


def ranks_after_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one iteration of plain PageRank."""
    edges = inputs.edges(spark, data_dir)
    return pagerank.update_ranks(
        pagerank.rank_contributions(edges, pagerank.initial_ranks(edges))
    )


def plain_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten iterations of plain PageRank."""
    return pagerank.pagerank(inputs.edges(spark, data_dir))


def published_plain_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plain PageRank from the link files and publish the ranks."""
    arcs_dir, _, output_dir = _job_paths(spark, data_dir)
    return links.rank_linked_pages(spark, arcs_dir, output_dir, on_malformed="drop")


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's contribution from the final plain PageRank scores."""
    return pagerank.rank_contributions(inputs.edges(spark, data_dir))


def rank_leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vertex count and total rank remaining after each plain PageRank iteration."""
    return pagerank.rank_leak_report(inputs.edges(spark, data_dir))


def full_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for all pages, redistributing the rank of dangling nodes uniformly."""
    return pagerank.pagerank_dangling(*inputs.load_link_graph(spark, data_dir))


def published_full_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for all pages from the link files and publish the ranks."""
    return links.rank_all_pages(
        spark, *_job_paths(spark, data_dir), on_malformed="drop"
    )


def top_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 vertices by PageRank."""
    return pagerank.top_vertices(full_ranks(spark, data_dir))


def important_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank from the link files and publish the top 100 pages."""
    return links.publish_important_pages(
        spark, *_job_paths(spark, data_dir), on_malformed="drop"
    )


def settled_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank until the ranks converge to within 0.001 of their limit, and publish them."""
    return links.rank_until_settled(
        spark, *_job_paths(spark, data_dir), on_malformed="drop"
    )


def refreshed_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's rank before and after an incremental update with the last crawl week."""
    edges, pages = inputs.load_link_graph(spark, data_dir)
    vertices = materialize(graph.vertex_degrees(edges, pages).select("vertex"))
    crawled_at = unix_micros("crawled_at")
    max_crawled_at = (
        read_table(spark, data_dir, "arc_lines").agg(F.max(crawled_at)).first()[0] or 0
    )
    is_old = crawled_at < max_crawled_at - LATEST_CRAWL
    graph_dir = scratch_folder(spark)
    old_ranks = links.add_crawl(
        edges.filter(is_old), vertices, graph_dir, "earlier weeks"
    )
    new_ranks = links.add_crawl(edges.filter(~is_old), vertices, graph_dir, "last week")
    return old_ranks.withColumnRenamed("rank", "old_rank").join(new_ranks, "vertex")


def topic_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic-sensitive PageRank for each topic."""
    return pagerank.topic_pagerank(*inputs.load_link_graph(spark, data_dir))


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for each page."""
    return hubs.hubs_and_authorities(inputs.edges(spark, data_dir))
