"""Jobs that compute PageRank from edge list files.

Final ranks are published as versions of the output directory, with iteration checkpoints under
``progress``. An interrupted run resumes from there if its inputs and settings are unchanged.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lexmill.operators import pagerank
from lexmill.operators.graph import distinct_edges
from lexmill.operators.pagerank import DAMPING, ITERATIONS
from lexmill.sources import text_files
from lexmill.sources.editions import VersionStore, fingerprint_inputs, save_table
from lexmill.sources.ledgers import AppendOnlyTable
from lexmill.sources.progress import DurableStateStore
from lexmill.sources.scratch import materialize
from lexmill.sources.tables import read_with_schema
from lexmill.sources.text_files import OnMalformed

log = logging.getLogger(__name__)


def _create_progress_tracker(
    spark: SparkSession, output_dir: str, *input_paths: str, **settings
) -> DurableStateStore:
    run_key = f"{fingerprint_inputs(spark, *input_paths)} {sorted(settings.items())}"
    return DurableStateStore(spark, f"{output_dir}/progress", run_key)


def rank_linked_pages(
    spark: SparkSession,
    arcs_dir: str,
    output_dir: str,
    *,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Publish basic PageRank, without redistributing the rank of dangling nodes."""
    edges = text_files.read_edges(spark, arcs_dir, on_malformed)
    progress = _create_progress_tracker(
        spark, output_dir, arcs_dir, iterations=iterations, damping=damping
    )
    return save_table(
        pagerank.pagerank(edges, iterations, damping, progress), output_dir
    )


def rank_all_pages(
    spark: SparkSession,
    arcs_dir: str,
    pages_table: str,
    output_dir: str,
    *,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Publish PageRank for every page, redistributing the rank of dangling nodes uniformly."""
    ranks = pagerank.pagerank_dangling(
        text_files.read_edges(spark, arcs_dir, on_malformed),
        read_with_schema(spark, pages_table, "page_titles"),
        iterations,
        damping,
        progress=_create_progress_tracker(
            spark,
            output_dir,
            arcs_dir,
            pages_table,
            iterations=iterations,
            damping=damping,
        ),
    )
    return save_table(ranks, output_dir)


def rank_until_settled(
    spark: SparkSession,
    arcs_dir: str,
    pages_table: str,
    output_dir: str,
    *,
    tolerance: float = pagerank.TOLERANCE,
    damping: float = DAMPING,
    max_iterations: int = pagerank.MAX_ITERATIONS,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Publish PageRank with a guaranteed relative error bound, or fail if it does not converge."""
    result = pagerank.pagerank_converged(
        text_files.read_edges(spark, arcs_dir, on_malformed),
        read_with_schema(spark, pages_table, "page_titles"),
        tolerance,
        damping,
        max_iterations,
        _create_progress_tracker(
            spark, output_dir, arcs_dir, pages_table, damping=damping
        ),
    )
    metrics = {"iterations": result.iterations, "last_change": result.last_change}
    log.info("ranks settled: %s", metrics)
    return save_table(result.ranks, output_dir, **metrics)


def publish_important_pages(
    spark: SparkSession,
    arcs_dir: str,
    pages_table: str,
    output_dir: str,
    *,
    k: int = 100,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Write the top ``k`` pages as ``vertex<TAB>rank`` lines and return them with titles."""
    pages = read_with_schema(spark, pages_table, "page_titles")
    ranks = pagerank.pagerank_dangling(
        text_files.read_edges(spark, arcs_dir, on_malformed), pages
    )
    top_ranks = materialize(pagerank.top_vertices(ranks, k))
    VersionStore(spark, output_dir).publish(
        lambda version: text_files.write_ranking(
            top_ranks, version.path, "vertex", "rank"
        )
    )
    top_titles = pages.join(top_ranks, "vertex", "semi")
    return top_ranks.join(top_titles, "vertex", "left").select(
        "vertex", "title", "rank", "pos"
    )


def add_crawl(
    edges: DataFrame, pages: DataFrame, graph_dir: str, crawl_id: str
) -> DataFrame:
    """Append a crawl's new edges to a stored graph and warm-start PageRank from its stored ranks.

    Edges are stored under ``arcs`` and ranks under ``ranks``. Idempotent per ``crawl_id``.
    """
    spark = edges.sparkSession
    edge_table = AppendOnlyTable(spark, f"{graph_dir}/arcs", "src string, dst string")
    rank_store = VersionStore(spark, f"{graph_dir}/ranks")
    edge_table.commit(
        crawl_id,
        lambda: distinct_edges(edges).join(edge_table.read(), ["src", "dst"], "anti"),
    )
    edge_table.merge_small_commits()
    version = rank_store.find(crawl=crawl_id)
    if version is None:
        updated_ranks = pagerank.pagerank_dangling(
            edge_table.read(),
            pages,
            start=rank_store.read_table() if rank_store.find() else None,
            progress=_create_progress_tracker(
                spark, graph_dir, edge_table.editions.path, crawl=crawl_id
            ),
        )
        version = rank_store.publish_table(updated_ranks, crawl=crawl_id)
    return rank_store.read_table(version)


def refresh_ranks(
    spark: SparkSession,
    arcs_dir: str,
    pages_table: str,
    graph_dir: str,
    *,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Merge newly crawled edge lists into a stored graph and refresh its ranks."""
    edges = text_files.read_edges(spark, arcs_dir, on_malformed)
    pages = read_with_schema(spark, pages_table, "page_titles")
    return add_crawl(
        edges, pages, graph_dir, fingerprint_inputs(spark, arcs_dir, pages_table)
    )
