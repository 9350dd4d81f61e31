"""Community detection: finds densely linked groups of pages by label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lexmill.operators.components import with_group_stats
from lexmill.operators.graph import with_reverse_arcs, distinct_edges
from lexmill.operators.partitioning import PrepartitionedTable, skew_join, union_all
from lexmill.sources.scratch import LoopState, materialize, materialize_with_metrics

# One in this many vertices skips each update, to stop labels oscillating between neighbours.
SKIP_MOVE_MODULUS = 5


def _find_best_communities(
    links: PrepartitionedTable, members: DataFrame, total_degree: int
) -> DataFrame:
    """Return each vertex's ``label``, intra-community link count and ``best`` community."""
    labelled = members.select(col("vertex").alias("src"), "label")
    votes = links.join(labelled).selectExpr(
        "dst AS vertex", "degree", "label", "1 AS n_links"
    )
    candidates = (
        union_all(
            votes, members.selectExpr("vertex", "degree", "label", "0 AS n_links")
        )
        .groupBy("vertex", "degree", "label")
        .agg(F.sum("n_links").alias("n_links"), (F.min("n_links") == 0).alias("is_own"))
    )
    volumes = members.groupBy("label").agg(F.sum("degree").alias("volume"))
    volume_without_self = col("volume") - when(col("is_own"), col("degree")).otherwise(
        0
    )
    modularity_gain = col("n_links") - col("degree") * (
        volume_without_self / total_degree
    )
    sort_key = struct(modularity_gain, "is_own", xxhash64("label"), "label")
    return (
        skew_join(candidates, volumes, "label", load=volumes, weight="volume")
        .groupBy("vertex", "degree")
        .agg(
            F.max(when(col("is_own"), col("label"))).alias("label"),
            F.max(when(col("is_own"), col("n_links"))).alias("inner_links"),
            F.max(sort_key)["label"].alias("best"),
        )
    )


def detect_communities(
    edges: DataFrame,
    pages: DataFrame | None = None,
    max_iterations: int = 500,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return ``(vertex, community, n_vertices, inner_share, density)``, ignoring link direction.

    Vertices repeatedly move to the neighbouring community with the highest modularity gain (Barber
    and Clark, 2009), until the fraction of linked vertices that would move is at most
    ``tolerance``. Unlike majority voting, this stops a hub such as the front page from merging
    everything into one community. Raises ``RuntimeError`` if it does not converge within
    ``max_iterations``.

    A community is identified by its smallest vertex. ``inner_share`` is the fraction of its
    members' links that are internal, and ``density`` is the fraction of member pairs that are
    linked. Link farms score high on both.
    """
    arcs = materialize(distinct_edges(with_reverse_arcs(edges)))
    endpoints = (
        arcs
        if pages is None
        else union_all(arcs, pages.select(col("vertex").alias("src")))
    )
    not_self_loop = col("src") != col("dst")
    vertices, graph_metrics = materialize_with_metrics(
        endpoints.groupBy(col("src").alias("vertex")).agg(
            count_if(not_self_loop).alias("degree")
        ),
        n_ends=F.sum("degree"),
        n_linked=count_if(col("degree") > 0),
    )
    total_degree = graph_metrics["n_ends"] or 1
    members = vertices.withColumn("label", col("vertex"))
    links = skew_join(arcs.filter(not_self_loop), vertices.toDF("dst", "degree"), "dst")
    loop_state = LoopState()
    with PrepartitionedTable(links, "src", load=arcs) as links_by_src:
        for iteration in range(max_iterations + 1):
            assignments, metrics = loop_state.store(
                _find_best_communities(links_by_src, members, total_degree),
                n_restless=count_if(col("best") != col("label")),
            )
            if metrics["n_restless"] <= tolerance * graph_metrics["n_linked"]:
                break
            skip_move = (
                pmod(xxhash64("vertex", lit(iteration)), lit(SKIP_MOVE_MODULUS)) == 0
            )
            label = when(skip_move, col("label")).otherwise(col("best"))
            members = assignments.select("vertex", "degree", label.alias("label"))
        else:
            raise RuntimeError(
                f"the communities did not settle in {max_iterations} iterations"
            )
    size = count("*").cast("double")
    return with_group_stats(
        assignments,
        "label",
        "community",
        try_divide(F.sum("inner_links"), F.sum("degree")).alias("inner_share"),
        try_divide(F.sum("inner_links"), size * (size - 1)).alias("density"),
    )
