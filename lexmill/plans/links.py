"""Plans for structural analysis of the link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexmill.operators import (
    cocitation,
    communities,
    components,
    graph,
    indexing,
    link_depth,
)
from lexmill.plans import inputs
from lexmill.sources import text_files
from lexmill.sources.landing import export_text


def edges_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled edges from text files."""
    return text_files.read_edges(
        spark, export_text(spark, data_dir, "arc_lines"), "drop"
    )


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated edges."""
    return graph.distinct_edges(inputs.edges(spark, data_dir))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each page's distinct out-links into one row."""
    return graph.adjacency_lists(inputs.edges(spark, data_dir))


def adjacency_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate adjacency lists at 100 distinct out-links per row to support any list length."""
    return graph.adjacency_pages(inputs.edges(spark, data_dir))


def dangling_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages with no out-links."""
    edges, pages = inputs.load_link_graph(spark, data_dir)
    with_titles = graph.dangling_vertices(edges, pages).join(pages, "vertex", "left")
    return with_titles.select("vertex", "title", "in_degree")


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph's edge and vertex counts."""
    return graph.graph_counts(*inputs.load_link_graph(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions."""
    return graph.degree_distribution(*inputs.load_link_graph(spark, data_dir))


def link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted vertices, orphan pages and pages without an article."""
    return graph.link_audit(
        *inputs.load_link_graph(spark, data_dir), inputs.articles(spark, data_dir)
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the crawled, missed and broken links in each article."""
    body_links = indexing.body_links(inputs.articles(spark, data_dir))
    return graph.crawl_coverage(*inputs.load_link_graph(spark, data_dir), body_links)


def cocited_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five pages most often co-cited with each page."""
    return cocitation.cocited_pages(inputs.edges(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the graph's weakly connected components."""
    return components.connected_components(*inputs.load_link_graph(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components and flag those that are rank sinks."""
    return components.strongly_connected_components(
        *inputs.load_link_graph(spark, data_dir)
    )


def click_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's shortest-path depth and parent from the page with the most in-links."""
    return link_depth.link_depth(*inputs.load_link_graph(spark, data_dir))


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each page to a densely linked community, with metrics for detecting link farms."""
    return communities.detect_communities(*inputs.load_link_graph(spark, data_dir))
