"""Co-citation analysis: finds pages that are linked from the same sources.

Enumerating pairs of a source's targets is quadratic in its out-degree, which is too expensive for
hubs such as site indexes, so pairs are only enumerated for short adjacency lists. Targets on the
same set of long lists share a *signature* (the ``kind`` column) and differ there only by name, so
only the first few per signature can be in any vertex's top k based on long lists alone.

For each signature, a few likely candidates give a lower bound on the count needed to make the top
k. A better candidate must appear on one of the signature's shorter lists, so the longest lists are
skipped when generating candidates (prefix filtering). The result is exact regardless of how many
lists are long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    format_string,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    substring_index,
    when,
    xxhash64,
)

from lexmill.operators.graph import distinct_edges
from lexmill.operators.partitioning import (
    materialized_skew_join,
    many_to_many_join,
    skew_join,
    ensure_parallelism,
    union_all,
)
from lexmill.operators.ranking import Order, add_row_numbers, top_k_per_group
from lexmill.sources.scratch import materialize

# Adjacency lists with more targets than this are treated as long.
LONG_LIST_THRESHOLD = 200

_SIGNATURE_PAIR_KEYS = ["kind", "other_kind"]


def _shared_count_order() -> Order:
    return [desc("n_shared"), "other_vertex"]


def _long_list_signature() -> Column:
    """Build a signature from the count and hashes of a target's long lists; null if it has none."""
    n_lists = count("list_hash")
    second_hash = when(isnotnull("list_hash"), F.hash("src"))
    signature = format_string(
        "%012d %x %x", n_lists, bit_xor("list_hash"), bit_xor(second_hash)
    )
    return when(n_lists > 0, signature)


def _count_shared_long_lists(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``(kind, other_kind, n_long)`` for pairs that share a list in ``(src, kind)`` entries.

    Signatures are prefixed with their list count, so the smaller of the two needs fewer lookups.
    """
    unique_pairs = pairs.select(*_SIGNATURE_PAIR_KEYS).dropna().distinct()
    join_keys = {
        "fewer": least(*_SIGNATURE_PAIR_KEYS),
        "more": greatest(*_SIGNATURE_PAIR_KEYS),
    }
    unique_pairs = materialize(unique_pairs.withColumns(join_keys))
    probes = many_to_many_join(
        ensure_parallelism(unique_pairs), entries.toDF("src", "fewer"), ["fewer"]
    )
    shared = materialized_skew_join(
        probes, entries.toDF("src", "more"), ["src", "more"], "semi"
    )
    return materialize(
        shared.groupBy(*_SIGNATURE_PAIR_KEYS).agg(count("*").alias("n_long"))
    )


def _short_list_cocitations(
    arcs: DataFrame, entries: DataFrame, min_shared: int
) -> DataFrame:
    """Count all co-citations for pairs that share a source in the ``(src, vertex, kind)`` arcs."""
    targets = sort_array(collect_list(struct("vertex", "kind"))).alias("targets")
    adjacency = ensure_parallelism(
        materialize(arcs.groupBy("src").agg(targets).filter(size("targets") > 1))
    )
    remaining_targets = F.slice("targets", col("place") + 2, size("targets"))
    has_signatures = col("kind").isNotNull() & col("other_kind").isNotNull()
    pairs = materialize(
        adjacency.select("targets", posexplode("targets").alias("place", "first"))
        .select(
            "first.*", inline(remaining_targets).alias("other_vertex", "other_kind")
        )
        .groupBy("vertex", "other_vertex", *_SIGNATURE_PAIR_KEYS)
        .agg(count("*").alias("n_short"))
        .filter(has_signatures | (col("n_short") >= min_shared))
    )
    counts = skew_join(
        pairs, _count_shared_long_lists(pairs, entries), _SIGNATURE_PAIR_KEYS, "left"
    )
    return counts.selectExpr(
        "stack(2, vertex, other_vertex, other_vertex, vertex) AS (vertex, other_vertex)",
        "n_short + coalesce(n_long, 0) AS n_shared",
    )


def _long_list_cocitations(
    signatures: DataFrame, entries: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Return at least the top ``k`` co-cited pages per vertex, counting only long lists."""
    representatives = top_k_per_group(signatures, ["kind"], ["vertex"], k + 1).select(
        "kind", "vertex"
    )
    representatives = materialize(representatives.toDF("other_kind", "other_vertex"))
    other_entries = entries.toDF("src", "other_kind")

    def rank_candidates(lists: DataFrame, members: DataFrame) -> DataFrame:
        shared = _count_shared_long_lists(
            many_to_many_join(ensure_parallelism(lists), members, ["src"]), entries
        )
        candidates = skew_join(
            shared.withColumnRenamed("n_long", "n_shared"),
            representatives,
            "other_kind",
        )
        return materialize(
            top_k_per_group(candidates, ["kind"], _shared_count_order(), k + 1)
        )

    with_sizes = skew_join(entries, materialize(entries.groupBy("src").count()), "src")
    shortest_first = materialize(
        add_row_numbers(materialize(with_sizes), ["kind"], ["count", "src"])
    )
    seeds = materialize(
        top_k_per_group(other_entries, ["src"], [desc("other_kind")], k + 1)
    )
    lower_bounds = rank_candidates(shortest_first.filter("pos = 1").drop("pos"), seeds)
    lower_bounds = lower_bounds.filter(col("pos") == k + 1).select("kind", "n_shared")

    n_lists = substring_index("kind", " ", 1).cast("long")
    in_prefix = col("pos") <= n_lists - greatest("n_shared", lit(min_shared)) + 1
    prefix_entries = skew_join(shortest_first, lower_bounds, "kind", "left").filter(
        in_prefix
    )
    ranked = rank_candidates(
        materialize(prefix_entries.select("src", "kind")), other_entries
    )
    return skew_join(signatures, ranked, "kind").filter(
        col("vertex") != col("other_vertex")
    )


def cocited_pages(
    edges: DataFrame,
    k: int = 5,
    min_shared: int = 2,
    long_list: int = LONG_LIST_THRESHOLD,
) -> DataFrame:
    """Return each page's top ``k`` co-cited pages as ``(vertex, other_vertex, n_shared, pos)``."""
    arcs = materialize(distinct_edges(edges).withColumnRenamed("dst", "vertex"))
    long_lists = arcs.groupBy("src").count().filter(col("count") > long_list)
    long_lists = materialize(
        long_lists.select("src", xxhash64("src").alias("list_hash"))
    )
    tagged = skew_join(arcs, long_lists, "src", "left")
    vertices = tagged.groupBy("vertex").agg(
        _long_list_signature().alias("kind"), count("*").alias("in_degree")
    )
    vertices = materialize(vertices.filter(col("in_degree") >= min_shared))
    tagged = materialize(skew_join(tagged, vertices, "vertex", load=arcs))

    entries = materialize(
        tagged.dropna(subset="list_hash").select("src", "kind").distinct()
    )
    short_list_pairs = _short_list_cocitations(
        tagged.filter(isnull("list_hash")), entries, min_shared
    )
    candidates = union_all(
        top_k_per_group(short_list_pairs, ["vertex"], _shared_count_order(), k),
        _long_list_cocitations(vertices.dropna(), entries, k, min_shared),
    ).filter(col("n_shared") >= min_shared)
    pairs = candidates.groupBy("vertex", "other_vertex").agg(
        F.max("n_shared").alias("n_shared")
    )
    return top_k_per_group(pairs, ["vertex"], _shared_count_order(), k)
