"""Connected and strongly connected components of a link graph."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from lexmill.operators.graph import arc_degrees, with_reverse_arcs, distinct_edges
from lexmill.operators.partitioning import (
    PrepartitionedTable,
    is_broadcastable,
    shuffled_join,
    skew_join,
    union_all,
)
from lexmill.sources.scratch import LoopState, materialize, materialize_with_metrics

# Keep trimming while each pass removes at least this fraction of the arcs.
MIN_TRIM_FRACTION = 0.2

MIN_VERTEX_ID = -(2**63)


def _assign_vertex_ids(
    edges: DataFrame, pages: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the vertices with a numeric ``id`` and the arcs mapped to ids, without self-loops.

    The hash is a permutation of 64-bit integers, so ids are unique but unordered along any path.
    The best-connected vertex gets the lowest id. Its label then propagates fastest, and the giant
    component, which almost certainly contains it, is resolved first.
    """
    arcs = materialize(distinct_edges(edges))
    vertices = arc_degrees(arcs, pages).select("vertex", "out_degree", "in_degree")
    vertices, metrics = materialize_with_metrics(
        vertices.withColumn("id", xxhash64(monotonically_increasing_id())),
        hub=max_by("id", col("in_degree").cast("double") * col("out_degree")),
    )
    vertices = vertices.withColumn(
        "id", col("id").bitwiseXOR((metrics["hub"] or 0) ^ MIN_VERTEX_ID)
    )
    id_arcs = arcs.filter(col("src") != col("dst"))
    for key, degree in (("src", "out_degree"), ("dst", "in_degree")):
        lookup = vertices.withColumnRenamed("vertex", key)
        id_arcs = skew_join(
            id_arcs, lookup.select(key, "id"), key, load=lookup, weight=degree
        )
        id_arcs = id_arcs.drop(key).withColumnRenamed("id", key)
    return vertices, materialize(id_arcs)


def _propagate_min_labels(
    arcs: DataFrame, link_filters: Mapping[str, Column]
) -> DataFrame:
    """For each label, find the lowest id that reaches each vertex over links matching its filter.

    Only vertices whose labels just decreased send messages. Two optimizations (Shiloach and
    Vishkin, 1982) speed up convergence on long paths: a vertex adopts its label's own label
    (pointer jumping), and it sends updates directly to its previous label if the two are mutually
    reachable (hooking).
    """
    links = with_reverse_arcs(arcs)
    initial_labels = [
        least(F.min(when(link_filters[name], col("src"))), "dst")
        for name in link_filters
    ]
    labels = links.groupBy("dst").agg(*initial_labels).toDF("id", *link_filters)
    labels = labels.withColumns({f"old_{name}": col("id") for name in link_filters})
    has_decreased = expr(" OR ".join(f"{name} < old_{name}" for name in link_filters))
    min_aggs = [F.min(column).alias(column) for column in labels.columns[1:]]
    loop_state = LoopState()
    with PrepartitionedTable(
        links, "src", load=arcs if is_broadcastable(arcs) else links
    ) as links_by_src:
        while True:
            state, metrics = loop_state.store(labels, n_fallen=count_if(has_decreased))
            if not metrics["n_fallen"]:
                return state.select("id", *link_filters)
            candidates = union_all(
                state.withColumns({f"old_{name}": col(name) for name in link_filters}),
                _build_label_messages(
                    links_by_src, state.filter(has_decreased), link_filters
                ),
                *(_jump_pointers(state, name) for name in link_filters),
            )
            labels = candidates.groupBy("id").agg(*min_aggs)


def _build_label_messages(
    links: PrepartitionedTable, frontier: DataFrame, link_filters: Mapping[str, Column]
) -> DataFrame:
    """Build the label messages that vertices send to their neighbours and previous label."""
    label_cols = [
        when(link_filters[name], col(name)).alias(name) for name in link_filters
    ]
    senders = frontier.select(col("id").alias("src"), *link_filters)
    to_neighbours = links.join(senders).select(col("dst").alias("id"), *label_cols)
    # If a vertex had the same label in every direction, it and that label are mutually reachable.
    previous = array_distinct(array(*(f"old_{name}" for name in link_filters)))
    to_previous = frontier.filter(size(previous) == 1).select(
        previous[0].alias("id"), *link_filters
    )
    return union_all(to_neighbours, to_previous)


def _jump_pointers(state: DataFrame, label_col: str) -> DataFrame:
    pointers = state.filter(col(label_col) != col("id")).select("id", label_col)
    next_hops = pointers.toDF("via", label_col)
    return shuffled_join(pointers.toDF("id", "via"), next_hops, ["via"]).drop("via")


def _assign_components(vertices: DataFrame, roots: DataFrame) -> DataFrame:
    members = vertices.join(roots, "id", "left").withColumn(
        "root", coalesce("root", "id")
    )
    return materialize(members)


def with_group_stats(
    members: DataFrame, key: str, output_col: str, *aggs: Column
) -> DataFrame:
    """Return each vertex with its group's smallest vertex (``output_col``), size and ``aggs``."""
    groups = members.groupBy(key).agg(
        F.min("vertex").alias(output_col), count("*").alias("n_vertices"), *aggs
    )
    groups = materialize(groups)
    vertices = members.select("vertex", key)
    return skew_join(vertices, groups, key, load=groups, weight="n_vertices").drop(key)


def connected_components(edges: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Return ``(vertex, component, n_vertices)``, treating the graph as undirected."""
    vertices, arcs = _assign_vertex_ids(edges, pages)
    roots = _propagate_min_labels(arcs, {"root": lit(True)})
    return with_group_stats(_assign_components(vertices, roots), "root", "component")


def _trim_arcs(arcs: DataFrame) -> tuple[DataFrame, int]:
    """Prune arcs at source and sink vertices, and return the remaining arcs and their count.

    Trimming stops when a pass removes too few arcs, so some sources and sinks may remain.
    """
    loop_state = LoopState()
    arcs, metrics = loop_state.store(arcs, n=count("*"))
    while previous_count := metrics["n"]:
        internal = (
            arc_degrees(arcs)
            .filter("in_degree > 0 AND out_degree > 0")
            .select("vertex")
        )
        internal = materialize(internal)
        trimmed = shuffled_join(arcs, internal.toDF("src"), ["src"], "semi")
        trimmed = shuffled_join(
            trimmed, internal.toDF("dst"), ["dst"], "semi", load=arcs
        )
        arcs, metrics = loop_state.store(trimmed, n=count("*"))
        if metrics["n"] > (1 - MIN_TRIM_FRACTION) * previous_count:
            break
    return arcs, metrics["n"]


def _find_scc_roots(arcs: DataFrame) -> DataFrame:
    """Return ``(id, root)`` for strongly connected components; singletons may be omitted.

    A vertex whose lowest ancestor is also its lowest descendant belongs to that vertex's
    component. The rest are partitioned into subgraphs by those two labels, and no component spans
    two subgraphs (Slota, Rajamanickam and Madduri, 2014). All subgraphs are then trimmed and split
    again together, until no arcs remain.
    """
    label_cols = ["ancestor", "descendant"]
    link_filters = {"ancestor": col("is_forward"), "descendant": ~col("is_forward")}
    is_resolved = col("ancestor") == col("descendant")
    roots = []
    while True:
        labels = _propagate_min_labels(arcs, link_filters)
        roots.append(
            labels.filter(is_resolved).select("id", col("ancestor").alias("root"))
        )
        unresolved = labels.filter(~is_resolved)
        subgraphs = shuffled_join(arcs, unresolved.toDF("src", *label_cols), ["src"])
        subgraphs = shuffled_join(
            subgraphs, unresolved.toDF("dst", *label_cols), ["dst", *label_cols], "semi"
        )
        arcs, n_arcs = _trim_arcs(subgraphs.select("src", "dst"))
        if not n_arcs:
            return union_all(*roots)


def strongly_connected_components(
    edges: DataFrame, pages: DataFrame | None = None
) -> DataFrame:
    """Return strongly connected components as ``(vertex, component, n_vertices, is_closed)``.

    A component is closed (a rank sink) if its vertices have outgoing arcs but none of them leaves
    the component.
    """
    vertices, arcs = _assign_vertex_ids(edges, pages)
    members = _assign_components(vertices, _find_scc_roots(arcs))
    targets = members.withColumnRenamed("id", "dst")
    dst_roots = (
        skew_join(
            arcs, targets.select("dst", "root"), "dst", load=targets, weight="in_degree"
        )
        .groupBy(col("src").alias("id"))
        .agg(F.min("root").alias("lowest"), F.max("root").alias("highest"))
    )
    has_external_arc = (col("lowest") != col("root")) | (col("highest") != col("root"))
    is_closed = ((F.sum("out_degree") > 0) & (count_if(has_external_arc) == 0)).alias(
        "is_closed"
    )
    return with_group_stats(
        members.join(dst_roots, "id", "left"), "root", "component", is_closed
    )
