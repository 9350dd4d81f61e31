"""Check PageRank and other graph algorithms against worked examples and brute-force results."""

from __future__ import annotations

from collections import Counter
from itertools import permutations
from random import Random

import pytest

from lexmill.operators import components, graph, pagerank
from lexmill.operators.cocitation import cocited_pages
from lexmill.operators.communities import detect_communities
from lexmill.operators.link_depth import link_depth
from lexmill.plans import links, ranks
from lexmill.sources import scratch
from tests import brute_force
from tests.rows import collect_dict, read_table_rows, collect_sorted

EDGES_SCHEMA = "src string, dst string"


@pytest.fixture
def edges(frame):
    """Build a graph with a duplicate edge, a self-loop, dangling vertex d and source vertex e."""
    return frame(
        EDGES_SCHEMA, map(tuple, ["ab", "ab", "ac", "ba", "bd", "ca", "cc", "ea"])
    )


@pytest.fixture
def pages(frame):
    return frame("vertex string", "abcdef")


def test_graph_counts(edges, pages):
    assert collect_sorted(graph.graph_counts(edges, pages)) == [(8, 7, 1, 6, 2)]
    assert collect_sorted(graph.dangling_vertices(edges)) == [("d", 1)]


@pytest.mark.parametrize(
    ("iterations", "expected"),
    [(1, [1.85, 0.575, 1.0, 0.575]), (10, [0.692078, 0.452929, 0.800517, 0.344489])],
)
def test_basic_pagerank(edges, iterations, expected):
    actual = collect_dict(pagerank.pagerank(edges, iterations))
    assert actual == pytest.approx(dict(zip("abcd", expected)), abs=1e-6)


@pytest.mark.parametrize(("iterations", "left"), [(2, {3}), (3, set())])
def test_basic_pagerank_drops_vertices_without_contributions(frame, iterations, left):
    chain = frame("src bigint, dst bigint", [(1, 2), (2, 3)])
    assert set(collect_dict(pagerank.pagerank(chain, iterations))) == left


def test_dangling_vertex_rank_is_redistributed(edges, pages):
    expected = [1.773967, 1.054459, 1.831649, 0.743993, 0.297966, 0.297966]
    actual = collect_dict(pagerank.pagerank_dangling(edges, pages))
    assert actual == pytest.approx(dict(zip("abcdef", expected)), abs=1e-6)


def test_pagerank_converges_within_tolerance_with_cycles(spark, awkward_dir):
    edge_pairs = brute_force.read_edges(awkward_dir)
    vertices = {
        row["vertex"] for row in read_table_rows(awkward_dir, "page_titles")
    }.union(*edge_pairs)
    actual = collect_dict(ranks.settled_ranks(spark, awkward_dir))
    assert actual == pytest.approx(
        brute_force.solve_pagerank(edge_pairs, vertices), rel=1e-3
    )


def test_pagerank_raises_if_not_converged(edges):
    with pytest.raises(RuntimeError, match="after 2 iterations"):
        pagerank.pagerank_converged(edges, max_iterations=2)


@pytest.mark.parametrize("plan", [ranks.settled_ranks, links.link_communities])
def test_empty_graph_returns_no_rows(spark, empty_dir, plan):
    assert plan(spark, empty_dir).collect() == []


def test_chained_strongly_connected_components_match_brute_force(frame):
    rng = Random(3)
    edge_pairs = {
        (f"v{i}", f"v{i + rng.randint(-3, 5)}") for i in range(50) for _ in range(2)
    }
    reachable_from = {
        vertex: set(brute_force.shortest_path_lengths(edge_pairs, vertex))
        for vertex in set().union(*edge_pairs)
    }
    expected = []
    for vertex, reachable in sorted(reachable_from.items()):
        component = {other for other in reachable if vertex in reachable_from[other]}
        is_closed = reachable == component and any(
            src == vertex for src, _ in edge_pairs
        )
        expected.append((vertex, min(component), len(component), is_closed))
    actual = components.strongly_connected_components(frame(EDGES_SCHEMA, edge_pairs))
    assert collect_sorted(actual) == expected


@pytest.fixture
def long_chain(frame):
    """Build a chain too long to traverse one edge per iteration. Vertex 0 has the max in-degree."""
    return frame(
        "src int, dst int", [(-1, 0), (-2, 0), *((i, i + 1) for i in range(3000))]
    )


def test_long_chain_is_one_connected_component(long_chain):
    actual = components.connected_components(long_chain).drop("vertex").distinct()
    assert collect_sorted(actual) == [(-2, 3003)]


def test_link_depth_is_unbounded(long_chain):
    unreachable = [(-2, None, None), (-1, None, None)]
    expected = [*unreachable, (0, 0, None), *((i, i, i - 1) for i in range(1, 3001))]
    assert collect_sorted(link_depth(long_chain)) == expected


def test_link_depth_needs_few_passes_on_bidirectional_chain(frame, monkeypatch):
    edge_pairs = [edge for i in range(3000) for edge in ((i, i + 1), (i + 1, i))]
    edge_pairs += [(-1, 0), (-2, 0), (-3, 0), (0, 2000), (-5, -6), (-6, -7), (-7, -5)]
    write_calls = []
    original_write = scratch.write_measured

    def record_write(*args, **metrics) -> dict:
        write_calls.append(args)
        return original_write(*args, **metrics)

    for module in ("lexmill.sources.scratch", "lexmill.operators.link_depth"):
        monkeypatch.setattr(f"{module}.write_measured", record_write)
    actual = collect_dict(
        link_depth(frame("src int, dst int", edge_pairs))
        .dropna(subset="depth")
        .drop("parent")
    )
    assert (
        actual == {i: min(i, 1 + abs(i - 2000)) for i in range(3001)}
        and len(write_calls) < 36
    )


@pytest.mark.parametrize("long_list", [0, 8])
def test_cocitation_is_exact_regardless_of_long_list_threshold(frame, long_list):
    rng = Random(long_list)
    adjacency = {
        src: rng.sample(range(70), rng.choice([1, 2, 3, 5])) for src in range(80)
    }
    adjacency |= {src: rng.sample(range(90), 60) for src in range(80, 84)}
    pair_counts = Counter(
        pair for targets in adjacency.values() for pair in permutations(targets, 2)
    )
    expected = []
    for vertex in range(90):
        cocited = sorted(
            (-n, b) for (a, b), n in pair_counts.items() if a == vertex and n >= 2
        )
        expected += [(vertex, b, -n, pos) for pos, (n, b) in enumerate(cocited[:5], 1)]
    edges = frame(
        "src int, dst int", [(src, dst) for src in adjacency for dst in adjacency[src]]
    )
    assert collect_sorted(cocited_pages(edges, long_list=long_list)) == sorted(expected)


@pytest.mark.parametrize(("n_lists", "length"), [(2, 100_000), (200, 20_000)])
def test_cocitation_avoids_pair_explosion_for_high_out_degree(spark, n_lists, length):
    edge_exprs = f"id % {n_lists} AS src", f"id div {n_lists} AS dst"
    actual = cocited_pages(spark.range(n_lists * length).selectExpr(*edge_exprs))
    cocited_counts = collect_dict(actual.groupBy("other_vertex").count())
    assert cocited_counts == {**dict.fromkeys(range(5), length - 1), 5: 5}


def test_community_detection_raises_if_not_converged(edges):
    with pytest.raises(RuntimeError, match="did not settle"):
        detect_communities(edges, max_iterations=0)


def test_crawl_communities_have_high_modularity(spark, medium_dir):
    community = collect_dict(
        links.link_communities(spark, medium_dir).select("vertex", "community")
    )
    undirected_edges = {
        frozenset(edge)
        for edge in brute_force.read_edges(medium_dir)
        if edge[0] != edge[1]
    }
    volumes = Counter(community[vertex] for edge in undirected_edges for vertex in edge)
    internal_fraction = sum(
        community[a] == community[b] for a, b in undirected_edges
    ) / len(undirected_edges)
    assert (
        internal_fraction - sum((n / volumes.total()) ** 2 for n in volumes.values())
        >= 0.45
    )


def test_community_detection_separates_cliques_sharing_a_hub(frame):
    cliques = {
        name: [f"{name}{i}" for i in range(7)] for name in ("a", "b", "c", "farm")
    }
    edge_pairs = [
        edge for members in cliques.values() for edge in permutations(members, 2)
    ]
    edge_pairs += [(vertex, "front") for name in "abc" for vertex in cliques[name]]
    edge_pairs += [("a0", "b0"), ("a0", "b0"), ("loop", "loop")]
    actual = detect_communities(
        frame(EDGES_SCHEMA, edge_pairs), frame("vertex string", ["alone", "a1"])
    )
    actual = {row.vertex: row for row in actual.collect()}
    for name, members in cliques.items():
        assert {actual[vertex].community for vertex in members} == {f"{name}0"}
    assert tuple(actual["farm3"]) == ("farm3", "farm0", 7, 1.0, 1.0)
    assert tuple(actual["alone"]) == ("alone", "alone", 1, None, None)
    assert actual["loop"].n_vertices == 1
