"""PageRank (Page, Brin, Motwani and Winograd, 1999) and its variants.

Ranks are ``(vertex, rank)`` DataFrames. Edges are stored one per row and pre-partitioned by source,
with high-degree sources salted, so an iteration shuffles only ranks and per-task partial sums.
Targets with a high in-degree do not cause skew, because contributions are aggregated map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, when

from lexmill.operators.graph import arc_degrees, distinct_edges
from lexmill.operators.partitioning import (
    PrepartitionedTable,
    integer_range,
    skew_join,
    union_all,
)
from lexmill.operators.ranking import by_score, top_k
from lexmill.sources.progress import CheckpointStateStore, IterationState
from lexmill.sources.scratch import materialize, materialize_with_metrics

# Default damping factor (the fraction of rank passed along links) and fixed iteration count.
DAMPING = 0.85
ITERATIONS = 10

# Relative error tolerance and iteration limit when running to convergence.
TOLERANCE = 1e-3
MAX_ITERATIONS = 500

# Iterations between checkpoints. Iterations that need no global aggregate run as a single query.
CHECKPOINT_INTERVAL = 5


def base_rank(damping: float = DAMPING) -> float:
    """Return the teleport term ``1 - damping``, rounded to remove floating-point noise."""
    if not 0 <= damping <= 1:
        raise ValueError("damping must lie between 0 and 1")
    return float(f"{1 - damping:.15g}")


def initial_ranks(edges: DataFrame) -> DataFrame:
    """Assign rank 1 to each vertex that has an outgoing edge."""
    return edges.select(col("src").alias("vertex"), lit(1.0).alias("rank")).distinct()


def update_ranks(contributions: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute the damped rank of each vertex that receives a ``(dst, contribution)`` row."""
    rank = base_rank(damping) + damping * F.sum("contribution")
    return contributions.groupBy(col("dst").alias("vertex")).agg(rank.alias("rank"))


def top_vertices(ranks: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` highest-ranked vertices with their position in ``pos``."""
    return top_k(ranks, by_score("rank", "vertex"), k)


def title_ranks(ranks: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``(title, rank)`` with the maximum rank per title, given ``(vertex, title)`` pages."""
    ranked_pages = ranks.join(pages.dropna(subset="title"), "vertex")
    return materialize(ranked_pages.groupBy("title").agg(F.max("rank").alias("rank")))


class _Graph:
    """Materialized edges and vertices, used to build the tables joined in each iteration."""

    def __init__(self, edges: DataFrame, pages: DataFrame | None = None) -> None:
        self.arcs = materialize(distinct_edges(edges))
        is_dead_end = (col("out_degree") == 0).alias("is_dead_end")
        degrees, metrics = materialize_with_metrics(
            arc_degrees(self.arcs, pages).select("vertex", "out_degree", is_dead_end),
            dead_end_share=avg(col("is_dead_end").cast("double")),
        )
        self.dead_end_share = metrics["dead_end_share"]
        self.vertices = degrees.select("vertex", "is_dead_end")
        self.sources = degrees.filter("NOT is_dead_end").selectExpr(
            "vertex AS src", "out_degree"
        )
        self.links = skew_join(self.arcs, self.sources, "src")

    def pinned(self) -> PrepartitionedTable:
        """Return the ``(src, dst, out_degree)`` links, pre-partitioned by source."""
        return PrepartitionedTable(self.links, "src", load=self.arcs)

    def pinned_with_vertices(self) -> PrepartitionedTable:
        """Like :meth:`pinned`, plus self-loops that carry no rank but retain every vertex."""
        self_loops = self.vertices.selectExpr(
            "vertex AS src", "vertex AS dst", "is_dead_end"
        )
        return PrepartitionedTable(
            union_all(self.links, self_loops),
            "src",
            load=union_all(self.arcs, self_loops),
        )


def _key_by_source(ranks: DataFrame) -> DataFrame:
    return ranks.withColumnRenamed("vertex", "src")


def _contributions(ranked_links: DataFrame) -> DataFrame:
    return ranked_links.selectExpr(
        "* EXCEPT (rank, out_degree)", "rank / out_degree contribution"
    )


def _sum_contributions(value_col: str) -> Column:
    """Sum incoming contributions, each being the source's ``value_col`` over its out-degree."""
    return expr(f"coalesce(sum({value_col} / out_degree), 0)")


def _aggregate_messages(
    links: PrepartitionedTable, vertex_values: DataFrame, *totals: Column
) -> DataFrame:
    """Send ``vertex_values`` along outgoing links and aggregate them by destination vertex."""
    return (
        links.join(_key_by_source(vertex_values))
        .groupBy(col("dst").alias("vertex"))
        .agg(*totals)
    )


def _run_plain_iteration(
    links: PrepartitionedTable, ranks: DataFrame, damping: float
) -> DataFrame:
    return update_ranks(_contributions(links.join(_key_by_source(ranks))), damping)


def _compute_plain_ranks(
    graph: _Graph, iterations: int, damping: float, progress: CheckpointStateStore
) -> DataFrame:
    state = progress.last() or IterationState(initial_ranks(graph.sources), 0, {})
    ranks = state.table
    with graph.pinned() as links:
        for iteration in range(state.iteration + 1, iterations + 1):
            ranks = _run_plain_iteration(links, ranks, damping)
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                ranks = progress.save(ranks, iteration).table
    return ranks


def pagerank(
    edges: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    progress: CheckpointStateStore | None = None,
) -> DataFrame:
    """Run plain PageRank for a fixed number of iterations.

    Dangling vertices leak rank, and vertices that receive no contributions are dropped.
    """
    return _compute_plain_ranks(
        _Graph(edges), iterations, damping, progress or CheckpointStateStore()
    )


def rank_contributions(edges: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    """Return ``(src, dst, contribution)`` for each edge whose source has a rank.

    ``ranks`` defaults to the result of plain PageRank.
    """
    graph = _Graph(edges)
    if ranks is None:
        ranks = _compute_plain_ranks(graph, ITERATIONS, DAMPING, CheckpointStateStore())
    ranked_sources = graph.sources.join(_key_by_source(ranks), "src")
    return _contributions(skew_join(graph.arcs, ranked_sources, "src"))


def rank_leak_report(
    edges: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return ``(round_no, n_vertices, total_rank, total_change)`` per plain PageRank iteration."""
    graph = _Graph(edges)
    history = [initial_ranks(graph.sources)]
    with graph.pinned() as links:
        for iteration in range(1, iterations + 1):
            ranks = _run_plain_iteration(links, history[-1], damping)
            history.append(CheckpointStateStore().save(ranks, iteration).table)
    ranks_by_step = [
        ranks.withColumn("step", lit(step)) for step, ranks in enumerate(history)
    ]
    # Emit each rank for its own iteration and negated for the next, so that summing gives the delta.
    signed_ranks = union_all(*ranks_by_step).selectExpr(
        "vertex",
        "stack(2, step, rank, rank, step + 1, NULL, -rank) AS (step, rank, change)",
    )
    changes = signed_ranks.groupBy("step", "vertex").agg(
        F.max("rank").alias("rank"), F.abs(F.sum("change")).alias("change")
    )
    all_steps = integer_range(edges.sparkSession, "step", 0, iterations)
    total_change = when(col("step") > 0, coalesce(F.sum("change"), lit(0.0)))
    return (
        union_all(changes.filter(col("step") <= iterations), all_steps)
        .groupBy("step")
        .agg(count("rank"), coalesce(F.sum("rank"), lit(0.0)), total_change)
        .toDF("round_no", "n_vertices", "total_rank", "total_change")
    )


def pagerank_dangling(
    edges: DataFrame,
    pages: DataFrame | None = None,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    start: DataFrame | None = None,
    progress: CheckpointStateStore | None = None,
) -> DataFrame:
    """Run PageRank over all vertices, redistributing dangling mass evenly so ranks average 1.

    Ranks are initialized from ``start`` where present, and to 1 otherwise. The dangling mass is
    collected as a metric while each iteration is checkpointed, so it needs no extra pass.
    """
    progress = progress or CheckpointStateStore()
    graph = _Graph(edges, pages)
    avg_dangling_mass = expr("avg(if(is_dead_end, rank, 0))")
    state = progress.last()
    if state is None and start is None:
        uniform_ranks = graph.vertices.withColumn("rank", lit(1.0))
        state = IterationState(uniform_ranks, 0, {"stranded": graph.dead_end_share})
    elif state is None:
        start_ranks = graph.vertices.join(start, "vertex", "left").fillna({"rank": 1.0})
        state = progress.save(start_ranks, 0, stranded=avg_dangling_mass)

    link_rank = damping * _sum_contributions("rank")
    is_dead_end = F.max("is_dead_end").alias("is_dead_end")
    with graph.pinned_with_vertices() as links:
        for iteration in range(state.iteration + 1, iterations + 1):
            teleport_rank = base_rank(damping) + damping * (
                state.measured["stranded"] or 0.0
            )
            rank = (link_rank + teleport_rank).alias("rank")
            ranks = _aggregate_messages(
                links, state.table.drop("is_dead_end"), rank, is_dead_end
            )
            state = progress.save(ranks, iteration, stranded=avg_dangling_mass)
    return state.table.select("vertex", "rank")


@dataclass(frozen=True)
class ConvergedRanks:
    """Converged ranks, the number of iterations run and the maximum change in the last one."""

    ranks: DataFrame
    iterations: int
    last_change: float


def pagerank_converged(
    edges: DataFrame,
    pages: DataFrame | None = None,
    tolerance: float = TOLERANCE,
    damping: float = DAMPING,
    max_iterations: int = MAX_ITERATIONS,
    progress: CheckpointStateStore | None = None,
) -> ConvergedRanks:
    """Compute the limit of :func:`pagerank_dangling` to within a relative ``tolerance`` per rank.

    The limit is proportional to the solution of ``y = 1 + damping * received(y)`` (Del Corso,
    Gulli and Romani, 2005), which needs no global sum per iteration. The iterates increase
    monotonically towards it. If no delta exceeds ``c``, all later deltas sum to at most ``c`` times
    the solution. The stopping criterion therefore guarantees the tolerance for every vertex,
    including those in closed cycles.
    """
    progress = progress or CheckpointStateStore()
    graph = _Graph(edges, pages)
    initial_values = graph.vertices.selectExpr("vertex", "1D AS rank", "1D AS rise")
    state = progress.last() or IterationState(
        initial_values, 0, {"change": 1.0, "mean": 1.0}
    )
    rank = (1 + damping * _sum_contributions("rank")).alias("rank")
    delta = (damping * _sum_contributions("rise")).alias("rise")
    metrics = {"change": expr("nvl(max(rise), 0)"), "mean": expr("nvl(avg(rank), 1)")}
    with graph.pinned_with_vertices() as links:
        while state.measured["change"] > tolerance / (1 + tolerance):
            n_steps = min(CHECKPOINT_INTERVAL, max_iterations - state.iteration)
            if n_steps <= 0:
                raise RuntimeError(
                    f"ranks still change by {state.measured['change']:.3g} "
                    f"after {state.iteration} iterations"
                )
            vertex_values = state.table
            for _ in range(n_steps):
                vertex_values = _aggregate_messages(links, vertex_values, rank, delta)
            state = progress.save(vertex_values, state.iteration + n_steps, **metrics)
    ranks = state.table.select(
        "vertex", (col("rank") / state.measured["mean"]).alias("rank")
    )
    return ConvergedRanks(ranks, state.iteration, state.measured["change"])


def topic_pagerank(
    edges: DataFrame,
    pages: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Run topic-sensitive PageRank (Haveliwala, 2002) and return ``(topic, vertex, rank)``.

    Teleportation is restricted to the ``pages`` of each ``topic``. All topics are computed
    together, and only vertices with nonzero rank have rows. Each topic's ranks sum to 1, so its
    teleport mass is 1 minus the rank propagated along edges.
    """
    topic_pages = pages.select("topic", "vertex").dropna()
    topic_sizes = materialize(
        topic_pages.groupBy("topic").agg(count("*").alias("n_members"))
    )
    teleport_rank = expr("(1 - nvl(sum(rank), 0)) / max(n_members) AS rank")
    link_rank = (damping * _sum_contributions("rank")).alias("rank")

    def compute_teleport_ranks(propagated: DataFrame) -> DataFrame:
        teleport_by_topic = (
            union_all(topic_sizes, propagated).groupBy("topic").agg(teleport_rank)
        )
        return skew_join(topic_pages, teleport_by_topic, "topic")

    ranks = compute_teleport_ranks(topic_sizes.selectExpr("topic", "0D AS rank"))
    with _Graph(edges).pinned() as links:
        for _ in range(iterations):
            by_target = links.join(_key_by_source(ranks)).groupBy(
                "topic", col("dst").alias("vertex")
            )
            propagated = materialize(by_target.agg(link_rank))
            ranks = union_all(propagated, compute_teleport_ranks(propagated))
    totals = ranks.groupBy("topic", "vertex").agg(F.sum("rank").alias("rank"))
    return totals.filter(col("rank") > 0)
