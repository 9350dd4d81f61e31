"""Partitioning and skew handling: size estimates, salted joins and pre-partitioned tables.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, and it detects skew by input size. That misses joins against an aggregate on the same key,
joins against a cached table and joins that fan out rows, all of which are common here. These
helpers salt hot keys explicitly instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    log2,
    map_from_arrays,
    max_by,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, DataType, FractionalType

from lexmill.sources.scratch import materialize

# Hot keys are salted so that each salt value is joined in a separate task.
SALT_COLUMN = "_lane"
MAX_SALTS = 4096
BUCKETS_PER_SALT = 16

# Broadcast limit for a large lookup. Row size is estimated as string bytes plus a fixed overhead.
HOT_KEY_LOOKUP_BYTES = 16 * 2**20
ROW_BYTES = 48

# Below this input size per core, typical Parquet row group sizes leave most cores idle.
MIN_BYTES_PER_CORE = 32 * 2**20

# Spark reports at least this value for an input of unknown size.
UNKNOWN_SIZE = 2**62


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> float:
    """Return Spark's size estimate in bytes, which is derived from file sizes.

    The estimate ignores ``explode``, so return infinity for plans that contain a generator.
    """
    plan = rows._jdf.queryExecution().optimizedPlan()
    return (
        math.inf
        if "Generate " in plan.treeString()
        else int(plan.stats().sizeInBytes())
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether ``rows`` is known to fit within the session's broadcast threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan too small to split well across all cores, before costly per-row work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if estimate_size_bytes(rows) < cores * MIN_BYTES_PER_CORE
        else rows
    )


def estimate_task_count(rows: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count from the input size, rounded up to a multiple of the core count."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    if input_bytes >= UNKNOWN_SIZE:
        return get_shuffle_partitions(rows.sparkSession)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * max(math.ceil(input_bytes / bytes_per_task / cores), 1)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def integer_range(spark: SparkSession, name: str, first: int, last: int) -> DataFrame:
    """Return one row per integer from ``first`` to ``last`` inclusive, to fill gaps in reports."""
    return spark.range(first, last + 1, numPartitions=1).select(
        col("id").cast("int").alias(name)
    )


@dataclass(frozen=True)
class SaltPlan:
    """The number of salt values to use for each hot join key.

    Keys are hashed into at most ``MAX_SALTS * BUCKETS_PER_SALT`` buckets, so skew detection uses
    bounded memory regardless of key cardinality. A bucket is hot if it exceeds half the average
    task load, so at most one in eight buckets can be hot. Each salt value of a hot bucket gets a
    quarter of the average task load.
    """

    key_types: dict[str, DataType]
    n_buckets: int
    hot: dict[int, int]
    column: str = SALT_COLUMN

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> SaltPlan:
        """Detect hot keys in a single pass. ``weight`` names a column with each row's cost.

        Detection is skipped for a small, unweighted table, since one task could process all of it.
        """
        n_tasks = min(get_shuffle_partitions(rows.sparkSession), MAX_SALTS)
        n_buckets = n_tasks * BUCKETS_PER_SALT
        key_types = {key: rows.schema[key].dataType for key in keys}
        if weight is None and is_broadcastable(rows):
            return cls(key_types, n_buckets, hot={})
        load = F.sum(weight) if weight else count("*")
        bucket_loads = dict(
            rows.groupBy(_hash_bucket(key_types, n_buckets)).agg(load).collect()
        )
        avg_load = sum(bucket_loads.values()) / n_tasks
        sorted_loads = sorted(bucket_loads.items(), key=lambda item: -item[1])
        hot = {
            bucket: math.ceil(4 * n / avg_load)
            for bucket, n in sorted_loads
            if 2 * n > avg_load
        }
        return cls(key_types, n_buckets, hot)

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including the salt column if any key is hot."""
        return [*self.key_types, self.column] if self.hot else [*self.key_types]

    def split(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values.

        The salt is a hash of the row's non-fractional atomic columns. It never depends on random
        numbers or floating-point sums, so it is deterministic across task retries.
        """
        if not self.hot:
            return rows
        hash_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
            and not isinstance(field.dataType, FractionalType)
        ]
        return rows.withColumn(
            self.column, pmod(F.hash(xxhash64(*hash_cols)), self._count())
        )

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if not self.hot:
            return rows
        return rows.withColumn(
            self.column, explode(sequence(lit(0), self._count() - 1))
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join salted ``rows`` to the replicated ``lookup``, using sort-merge so it can spill."""
        replicated = self.copy(lookup).hint("merge")
        return self.split(rows).join(replicated, self.join_keys, how).drop(self.column)

    def bucket(self) -> Column:
        """Return the hash bucket of each row's key."""
        return _hash_bucket(self.key_types, self.n_buckets)

    def is_hot(self) -> Column:
        """Return whether each row's key falls in a hot bucket."""
        return self.bucket().isin(list(self.hot))

    def _count(self) -> Column:
        salt_counts = map_from_arrays(lit(list(self.hot)), lit(list(self.hot.values())))
        return when(self.is_hot(), salt_counts[self.bucket()]).otherwise(1)


def _hash_bucket(key_types: dict[str, DataType], n_buckets: int) -> Column:
    key_hash = xxhash64(*(col(key).cast(dtype) for key, dtype in key_types.items()))
    return pmod(key_hash, lit(n_buckets)).cast("int")


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    load: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that handles key skew in ``rows``.

    The lookup is broadcast if it is known to be small enough. Otherwise hot keys are detected in an
    extra pass over ``rows``, or over ``load``, a cheaper proxy whose rows each represent ``weight``
    units of work. Duplicate rows get the same salt, so they should be aggregated beforehand.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"cannot split a {how!r} join")
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), keys, how)
    return SaltPlan.measure(rows if load is None else load, keys, weight).join(
        rows, lookup, how
    )


def long_tail_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    weight: str,
    how: str = "inner",
    max_bytes: int = HOT_KEY_LOOKUP_BYTES,
) -> DataFrame:
    """Perform an inner or left join to a materialized lookup in which a few keys match most rows.

    The lookup's ``weight`` column gives key frequency and must be positive and constant per key.
    The most frequent keys that fit in ``max_bytes`` are broadcast, so only the rest are shuffled.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"cannot split a {how!r} join")
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), key, how)
    weight_bin = floor(4 * log2(weight))
    row_text = concat_ws(
        "", *(name for name, dtype in lookup.dtypes if dtype == "string")
    )
    bin_sizes = (
        lookup.groupBy(weight_bin)
        .agg(F.sum(octet_length(row_text) + ROW_BYTES))
        .collect()
    )
    is_common = lit(False)
    for bin_id, bin_bytes in sorted(bin_sizes, reverse=True):
        if (max_bytes := max_bytes - bin_bytes) < 0:
            break
        is_common = weight_bin >= bin_id
    else:
        return rows.join(broadcast(lookup), key, how)
    common = lookup.filter(is_common)
    rare = lookup.filter(~is_common)
    tail_rows = rows.join(broadcast(common.select(key)), key, "anti")
    return union_all(
        rows.join(broadcast(common), key), skew_join(tail_rows, rare, key, how)
    )


def materialized_skew_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`skew_join`, for ``rows`` that are cheaper to materialize than to recompute."""
    return skew_join(
        rows if is_broadcastable(lookup) else materialize(rows), lookup, on, how
    )


def many_to_many_join(
    rows: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    partner_keys: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join, salting keys according to their output row count.

    Each hot key is spread over a grid of tasks: each side is salted along one dimension and
    replicated along the other. The grid's shape follows the size ratio of the two sides, which
    minimizes replication. ``partner_keys`` is a cheaper proxy for ``right`` with the same number of
    rows per key.
    """
    if is_broadcastable(right):
        return rows.join(broadcast(right), list(on))
    right_keys = right if partner_keys is None else partner_keys
    counts = rows.groupBy(*on).agg(count("*").cast("double").alias("n_rows"))
    counts = counts.join(
        right_keys.groupBy(*on).agg(count("*").alias("n_partners")), list(on)
    )
    counts = materialize(counts.withColumn("n_out", col("n_rows") * col("n_partners")))
    plan = SaltPlan.measure(counts, on, "n_out")
    if not plan.hot:
        return plan.join(rows, right)

    hottest_key_ratio = max_by(col("n_rows") / col("n_partners"), "n_out")
    ratios = (
        counts.filter(plan.is_hot())
        .groupBy(plan.bucket())
        .agg(hottest_key_ratio)
        .collect()
    )
    heights = {
        b: min(math.ceil(math.sqrt(plan.hot[b] * r)), plan.hot[b]) for b, r in ratios
    }
    widths = {bucket: math.ceil(n / heights[bucket]) for bucket, n in plan.hot.items()}
    left_plan = replace(plan, hot=heights)
    right_plan = replace(plan, hot=widths, column=f"{SALT_COLUMN}_across")
    salted_right = left_plan.copy(right_plan.split(right)).hint("merge")
    joined = right_plan.copy(left_plan.split(rows)).join(
        salted_right, [*on, left_plan.column, right_plan.column]
    )
    return joined.drop(left_plan.column, right_plan.column)


def shuffled_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    load: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`skew_join`, but never broadcast, to avoid collecting a table per iteration."""
    return SaltPlan.measure(rows if load is None else load, on).join(rows, lookup, how)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    load: DataFrame | None = None,
    **totals: Column,
) -> DataFrame:
    """Add group aggregates to each row using a window, or a salted join if any group is skewed.

    The keys must not be null.
    """
    plan = SaltPlan.measure(rows if load is None else load, keys)
    if not plan.hot:
        window = Window.partitionBy(*keys)
        return rows.withColumns(
            {name: expr.over(window) for name, expr in totals.items()}
        )
    group_totals = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in totals.items())
    )
    return plan.join(rows, group_totals).select(*rows.columns, *totals)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block, preserving its partitioning."""
    try:
        # Spark only uses a cached table's partitioning once the cache is materialized.
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


class PrepartitionedTable:
    """A large table that is partitioned and sorted by a key once, then reused across joins.

    Use it as a context manager over a materialized table, from which partitions are recomputed
    after executor loss. Hot keys are detected and salted as in :func:`skew_join`.
    """

    def __init__(
        self, rows: DataFrame, key: str, load: DataFrame | None = None
    ) -> None:
        load = rows if load is None else load
        n_partitions = get_shuffle_partitions(rows.sparkSession)
        if is_broadcastable(load):
            # AQE cannot coalesce the partitions of a cached table.
            n_partitions = min(
                n_partitions, rows.sparkSession.sparkContext.defaultParallelism
            )
        self._lanes = SaltPlan.measure(load, [key])
        keys = self._lanes.join_keys
        partitioned = self._lanes.split(rows).repartition(n_partitions, *keys)
        self._rows = partitioned.sortWithinPartitions(*keys)

    def __enter__(self) -> PrepartitionedTable:
        # Spark only uses a cached table's partitioning once the cache is materialized.
        self._rows.persist().count()
        return self

    def __exit__(self, *exc_info) -> None:
        self._rows.unpersist()

    def join(self, other: DataFrame) -> DataFrame:
        """Inner join on the partition key. Only ``other`` is shuffled."""
        replicated = self._lanes.copy(other).hint("merge")
        return self._rows.join(replicated, self._lanes.join_keys).drop(SALT_COLUMN)
