"""Structural statistics and audits for a directed link graph.

``edges`` is a table of ``(src, dst)`` rows that may contain duplicates; an *arc* is a deduplicated
edge. Self-loops are retained. ``pages`` is an optional table with one row per ``vertex``, used to
include isolated vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from lexmill.operators.partitioning import skew_join, union_all
from lexmill.operators.ranking import add_running_sums
from lexmill.sources.scratch import materialize

_DEGREE_COLUMNS = ("out_degree", "in_degree", "self_loops", "out_rows")


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Return the deduplicated ``(src, dst)`` edges."""
    return edges.select("src", "dst").distinct()


def with_reverse_arcs(arcs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each arc in both directions, with ``is_forward`` marking the original."""
    forward = struct("src", "dst", lit(True).alias("is_forward"))
    backward = struct(
        col("dst").alias("src"), col("src").alias("dst"), lit(False).alias("is_forward")
    )
    return arcs.select(*passthrough_cols, inline(array(forward, backward)))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return one ``(src, dsts, out_degree)`` row per source, with sorted targets.

    Use :func:`adjacency_pages` if an adjacency list may be too large for a single row.
    """
    targets = sort_array(collect_list("dst")).alias("dsts")
    return (
        distinct_edges(edges)
        .groupBy("src")
        .agg(targets, count("*").alias("out_degree"))
    )


def adjacency_pages(edges: DataFrame, page_size: int = 100) -> DataFrame:
    """Return ``(src, page_no, dsts)`` with up to ``page_size`` sorted targets per row."""
    numbered = add_running_sums(distinct_edges(edges), ["src"], ["dst"], pos=lit(1))
    page_no = call_function("div", col("pos") - 1, lit(page_size)) + 1
    targets = sort_array(collect_list("dst")).alias("dsts")
    return numbered.groupBy("src", page_no.alias("page_no")).agg(targets)


def arc_degrees(arcs: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Compute ``(vertex, out_degree, in_degree, self_loops, out_rows)`` per vertex in one shuffle.

    ``out_rows`` sums the ``n_rows`` column, if present, over the vertex's outgoing arcs.
    """
    n_rows = "n_rows" if "n_rows" in arcs.columns else "1L"
    endpoints = arcs.selectExpr(
        f"stack(2, src, 1, 0, int(src = dst), {n_rows}, dst, 0, 1, 0, 0L)"
    ).toDF("vertex", *_DEGREE_COLUMNS)
    if pages is not None:
        endpoints = union_all(endpoints, pages.select("vertex"))
    agg_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in _DEGREE_COLUMNS]
    return endpoints.groupBy("vertex").agg(*agg_exprs)


def vertex_degrees(edges: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Deduplicate edges and compute :func:`arc_degrees`; only ``out_rows`` counts duplicates."""
    return arc_degrees(
        edges.groupBy("src", "dst").agg(count("*").alias("n_rows")), pages
    )


def dangling_vertices(edges: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Return ``(vertex, in_degree)`` for vertices with no outgoing edges."""
    dangling = vertex_degrees(edges, pages).filter(col("out_degree") == 0)
    return dangling.select("vertex", "in_degree")


def graph_counts(edges: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Return one summary row: ``(n_arc_rows, n_arcs, n_self_loops, n_vertices, n_dangling)``."""
    return (
        vertex_degrees(edges, pages)
        .agg(
            F.sum("out_rows").alias("n_arc_rows"),
            F.sum("out_degree").alias("n_arcs"),
            F.sum("self_loops").alias("n_self_loops"),
            count("*").alias("n_vertices"),
            count_if(col("out_degree") == 0).alias("n_dangling"),
        )
        .fillna(0)
    )


def degree_distribution(edges: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Return ``(direction, degree, n_vertices)``, where ``direction`` is ``in`` or ``out``."""
    degrees = vertex_degrees(edges, pages).selectExpr(
        "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
    )
    return degrees.groupBy("direction", "degree").agg(count("*").alias("n_vertices"))


def link_audit(edges: DataFrame, pages: DataFrame, articles: DataFrame) -> DataFrame:
    """Return ``(vertex, finding, in_degree)`` for mismatches between links, pages and articles.

    The findings are ``unlisted`` (linked, but not a page), ``orphan`` (no other vertex links to the
    page) and ``no_article`` (no article has the page's title). Self-loops are not counted.
    """
    article_titles = materialize(
        articles.select("title", lit(True).alias("has_article")).distinct()
    )
    page_status = skew_join(
        pages.select("vertex", "title"), article_titles, "title", "left"
    )
    page_status = page_status.select(
        "vertex", col("has_article").isNotNull().alias("has_article")
    )
    in_degree = (col("in_degree") - col("self_loops")).alias("in_degree")
    vertices = vertex_degrees(edges, pages).select("vertex", in_degree)
    vertices = vertices.join(page_status, "vertex", "left")
    is_listed = col("has_article").isNotNull()
    findings = array(
        when(~is_listed, "unlisted"),
        when(is_listed & (col("in_degree") == 0), "orphan"),
        when(~col("has_article"), "no_article"),
    )
    return vertices.select(
        "vertex", explode(findings).alias("finding"), "in_degree"
    ).dropna()


def crawl_coverage(
    edges: DataFrame, pages: DataFrame, body_links: DataFrame
) -> DataFrame:
    """Return crawl coverage of body links as ``(title, n_targets, n_crawled, n_missed, n_broken)``.

    ``body_links`` has one ``(title, target)`` row per link in an article body. A target is broken
    if no page has that title, and missed if the page exists but no arc connects the two titles.
    """
    arcs = materialize(distinct_edges(edges))
    titles = pages.select("vertex", "title").dropna()
    crawled = skew_join(arcs, titles.toDF("src", "title"), "src")
    crawled = skew_join(crawled, titles.toDF("dst", "target"), "dst", load=arcs)
    crawled = crawled.select(
        "title", "target", lit(True).alias("is_crawled")
    ).distinct()
    valid_targets = titles.select(
        col("title").alias("target"), lit(True).alias("exists")
    ).distinct()
    distinct_links = materialize(body_links.select("title", "target").distinct())
    return (
        skew_join(distinct_links, valid_targets, "target", "left")
        .join(crawled, ["title", "target"], "left")
        .groupBy("title")
        .agg(
            count("*").alias("n_targets"),
            count("is_crawled").alias("n_crawled"),
            (count("exists") - count("is_crawled")).alias("n_missed"),
            (count("*") - count("exists")).alias("n_broken"),
        )
    )
