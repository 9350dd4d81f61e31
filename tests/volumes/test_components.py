"""Check that graph iterations avoid broadcasts, which route a table through the driver."""

from __future__ import annotations

from lexmill.operators.components import _find_scc_roots
from lexmill.sources.scratch import materialize
from tests.rows import collect_dict
from tests.traffic import traffic


def test_scc_search_does_not_broadcast(spark, frame):
    edges = materialize(
        frame("src bigint, dst bigint", [(1, 2), (2, 1), (2, 3), (3, 4), (4, 3)])
    )
    with traffic(spark) as metrics:
        actual = collect_dict(_find_scc_roots(edges))
    assert actual == {1: 1, 2: 1, 3: 3, 4: 3}
    assert metrics["shuffled"] and not metrics["broadcast_plans"]
