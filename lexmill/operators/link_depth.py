"""Single-source shortest paths (click depth) from the page with the highest in-degree."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lit,
    size,
    struct,
    when,
)

from lexmill.operators.graph import arc_degrees, distinct_edges
from lexmill.operators.partitioning import PrepartitionedTable, skew_join, union_all
from lexmill.sources.scratch import (
    LoopState,
    materialize,
    scratch_folder,
    write_measured,
)

_EDGE_COLUMNS = ["src", "dst"]


def _add_chain_shortcuts(chain_arcs: DataFrame) -> DataFrame:
    """Replace each arc with a shortcut from the start of its chain, weighted by ``hops``.

    ``chain_arcs`` holds arcs that a shortest path can only take directly after the arc ``before``.
    Each iteration doubles their span (pointer jumping). The loop stops when no further arc is
    resolved, which leaves only cycles with no entry point.
    """
    arcs = chain_arcs.withColumn("hops", lit(1))
    loop_state, n_unresolved = LoopState(), None
    while True:
        predecessors = arcs.select(struct(*_EDGE_COLUMNS), "before", "hops").toDF(
            "before", "earlier", "more"
        )
        joined = skew_join(arcs, predecessors, "before", "left")
        is_extended = col("earlier").isNotNull()
        arcs, metrics = loop_state.store(
            joined.select(
                *_EDGE_COLUMNS,
                coalesce("earlier", "before").alias("before"),
                (col("hops") + coalesce("more", lit(0))).alias("hops"),
                is_extended.alias("has_grown"),
            ),
            n_grown=count_if("has_grown"),
        )
        arcs = arcs.drop("has_grown")
        if metrics["n_grown"] in (0, n_unresolved):
            return arcs.select("before.src", "dst", (col("hops") + 1).alias("hops"))
        n_unresolved = metrics["n_grown"]


def _with_shortcuts(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return ``(src, dst, hops)`` arcs that shortcut chains of pages while preserving distances.

    A shortest path never backtracks. If an arc's source has exactly one in-neighbor other than the
    arc's target, the path must come from that neighbor. This covers both one-way and bidirectional
    (previous/next) chains.
    """
    chain_candidates = vertices.filter(col("in_degree") - col("self_loops") <= 2)
    in_neighbors = skew_join(
        links, chain_candidates.select(col("vertex").alias("dst")), "dst", "semi"
    )
    in_neighbors = materialize(
        in_neighbors.groupBy("dst").agg(collect_list("src")).toDF("src", "ways_in")
    )
    other_neighbors = array_remove("ways_in", col("dst"))
    incoming_arc = struct(other_neighbors[0].alias("src"), col("src").alias("dst"))
    predecessor = when(size(other_neighbors) == 1, incoming_arc).alias("before")
    arcs = materialize(
        skew_join(links, in_neighbors, "src", "left").select(
            *_EDGE_COLUMNS, predecessor
        )
    )
    direct_arcs = arcs.filter(col("before").isNull()).select(
        *_EDGE_COLUMNS, lit(1).alias("hops")
    )
    return union_all(direct_arcs, _add_chain_shortcuts(arcs.dropna()))


def _distances(arcs: DataFrame, source: DataFrame) -> DataFrame:
    """Return ``(vertex, depth)`` for every vertex reachable from ``source``.

    Each iteration writes only the vertices whose depth improved, which form the next frontier.
    """
    spark = arcs.sparkSession
    frontier = source.select("vertex", lit(0).alias("depth"))
    folder = scratch_folder(spark)
    reader = spark.read.schema(frontier.schema)
    with PrepartitionedTable(arcs, "src") as partitioned_arcs:
        for step in count():
            n_improved = write_measured(frontier, f"{folder}/{step}", n=F.count("*"))[
                "n"
            ]
            visited = reader.parquet(folder, recursiveFileLookup=True)
            if not n_improved:
                return materialize(
                    visited.groupBy("vertex").agg(F.min("depth").alias("depth"))
                )
            active_vertices = reader.parquet(f"{folder}/{step}").toDF("src", "depth")
            candidates = partitioned_arcs.join(active_vertices).groupBy(
                col("dst").alias("vertex")
            )
            candidates = candidates.agg(
                F.min(col("depth") + col("hops")).alias("depth")
            )
            is_not_improved = expr("vertex = known AND depth >= known_depth")
            frontier = candidates.join(
                visited.toDF("known", "known_depth"), is_not_improved, "anti"
            )


def link_depth(edges: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Return ``(vertex, depth, parent)`` for shortest paths from the highest in-degree vertex.

    ``depth`` is the hop count and ``parent`` is the smallest predecessor on a shortest path. Both
    are null for unreachable vertices.
    """
    arcs = materialize(distinct_edges(edges))
    vertices = materialize(arc_degrees(arcs, pages))
    source = materialize(
        vertices.orderBy(desc("in_degree"), "vertex").limit(1).select("vertex")
    )

    links = arcs.filter(col("src") != col("dst"))
    links = materialize(links.join(broadcast(source.toDF("dst")), "dst", "anti"))
    depths = _distances(_with_shortcuts(links, vertices), source)

    parents = (
        skew_join(links, depths.toDF("src", "depth"), "src")
        .groupBy(col("dst").alias("vertex"))
        .agg(F.min(struct("depth", "src"))["src"].alias("parent"))
    )
    return (
        vertices.select("vertex")
        .join(depths, "vertex", "left")
        .join(parents, "vertex", "left")
    )
