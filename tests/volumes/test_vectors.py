"""Matrix products and nearest-neighbour searches replicate each vector only a few times."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from lexmill.operators.partitioning import long_tail_join
from lexmill.sources.scratch import materialize
from tests.rows import collect_sorted


def test_materialize_leaves_no_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    materialize(spark.range(1000).repartition(4))
    assert list_shuffle_files() <= files_before


@pytest.mark.parametrize(
    ("how", "max_bytes"), [("inner", 0), ("inner", 200), ("left", 200)]
)
def test_long_tail_join_matches_regular_join(frame, nothing_is_small, how, max_bytes):
    rows = frame("key string, n int", [(key, 1) for key in [*"aaabbcx", None]])
    lookup = frame(
        "key string, df int", [("a", 9), ("a", 9), ("b", 4), ("c", 1), ("d", 1)]
    )
    actual = long_tail_join(rows, lookup, "key", "df", how, max_bytes)
    assert collect_sorted(actual) == collect_sorted(rows.join(lookup, "key", how))
