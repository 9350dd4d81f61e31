"""Merge-on-read Parquet tables that are updated by appending changes.

Update cost scales with the size of the change, not the table. Each update is committed atomically
as a new version and has a name that makes retries idempotent.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct
from pyspark.sql.types import StructType

from lexmill.operators.partitioning import skew_join
from lexmill.sources.editions import Version, VersionStore
from lexmill.sources.scratch import materialize_with_metrics

# Number of commits in one size tier that are compacted into one commit in the next tier. This keeps
# read and write amplification logarithmic in the number of commits.
MERGE_FAN_IN = 8

# Maximum keys checked individually during file pruning; larger sets use their min/max range.
MAX_LISTED_KEYS = 100_000

# Parquet v2 delta-encodes strings, omitting the prefix shared with the previous value.
PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class LookupKeys:
    """A set of keys to look up. The first column should be the table's sort key."""

    def __init__(self, keys_df: DataFrame) -> None:
        self.column = keys_df.columns[0]
        metrics = {
            "low": F.min(self.column),
            "high": F.max(self.column),
            "n": count("*"),
        }
        self._rows, self._range = materialize_with_metrics(
            keys_df.dropna().distinct(), **metrics
        )
        self._listed = None
        if self._range["n"] <= MAX_LISTED_KEYS:
            self._listed = sorted(
                self._rows.select(self.column).toArrow()[0].to_pylist()
            )

    def may_lie_in(self, min_key, max_key) -> bool:
        """Return whether a file with these bounds on the first key column may contain a match."""
        if self._listed is None:
            return min_key <= self._range["high"] and self._range["low"] <= max_key
        return bisect_left(self._listed, min_key) < bisect_right(self._listed, max_key)

    def select(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows that match a lookup key."""
        bounds = lit(self._range["low"]), lit(self._range["high"])
        in_range_df = df.filter(col(self.column).between(*bounds))
        return skew_join(in_range_df, self._rows, self._rows.columns, "semi").select(
            *df.columns
        )


class AppendOnlyTable:
    """An append-only table. Subclasses define how rows with the same key are merged.

    If ``sorted_by`` names a string or numeric column, each commit is range-partitioned on it, and
    lookups skip files whose range cannot contain the requested keys.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, sorted_by: str | None = None
    ) -> None:
        self.spark = spark
        self.editions = VersionStore(spark, path)
        self._stored_schema = StructType.fromDDL(f"{schema}, commit_no bigint")
        self._sorted_by = sorted_by

    def read(
        self, keys: LookupKeys | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the current rows, optionally only for ``keys``. ``where`` applies before merging."""
        changes_df = self._scan(self.live_commits(), keys)
        changes_df = changes_df if where is None else changes_df.filter(where)
        return self._combine(keys.select(changes_df) if keys else changes_df).drop(
            "commit_no"
        )

    def changes(self, up_to: float = math.inf) -> DataFrame:
        """Return the unmerged rows with their ``commit_no``, optionally as of commit ``up_to``."""
        return self._scan(self.live_commits(up_to))

    def live_commits(self, up_to: float = math.inf) -> list[Version]:
        """Return the live commits, newest first. Superseded commits are not read."""
        commits = []
        max_version = min(up_to, self.editions.last_number())
        while version := next(self.editions.up_to(max_version), None):
            commits.append(version)
            max_version = _first_covered_version(version) - 1
        return commits

    def commit(self, name: str, build_df: Callable[[], DataFrame]) -> Version:
        """Append the result of ``build_df`` unless a commit with this name is still in effect."""
        for version in self.editions:
            if version.facts.get("name") == name:
                return version
            if "name" in version.facts and _first_covered_version(version) == 1:
                break
        return self._append(build_df(), name=name)

    def commit_batch(self, batch_id: int, build_df: Callable[[], DataFrame]) -> None:
        """Append a streaming micro-batch unless it has already been committed."""
        latest_version = self.editions.find()
        if latest_version is None or latest_version.facts["batch_id"] < batch_id:
            self._append(build_df(), batch_id=batch_id)
            self.merge_small_commits()

    def merge_small_commits(self) -> None:
        """Repeatedly compact the latest ``MERGE_FAN_IN`` commits while they share a size tier."""
        while True:
            latest_commits = self.live_commits()[:MERGE_FAN_IN]
            if (
                len(latest_commits) < MERGE_FAN_IN
                or len(set(map(_size_tier, latest_commits))) > 1
            ):
                return
            self._supersede(latest_commits, self._combine(self._scan(latest_commits)))

    def _combine(self, changes_df: DataFrame) -> DataFrame:
        return changes_df

    def _as_stored(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Cast ``df`` to the stored schema, null-fill missing columns and keep ``extra_cols``."""
        input_cols = {name: col(name) for name in df.columns}
        stored_cols = [
            input_cols.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
            for field in self._stored_schema
        ]
        return df.select(*stored_cols, *extra_cols)

    def _scan(
        self, commits: Sequence[Version], keys: LookupKeys | None = None
    ) -> DataFrame:
        pruning_keys = keys if keys and keys.column == self._sorted_by else None
        paths = [
            path for commit in commits for path in _prune_files(commit, pruning_keys)
        ]
        if not paths:
            return self._as_stored(self.spark.range(1).select()).limit(0)
        reader = self.spark.read.schema(self._stored_schema)
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _write(self, df: DataFrame, edition: Version) -> dict | None:
        """Write a version's data files and return any per-file key ranges for its manifest."""
        df = self._as_stored(df)
        sort_key = self._sorted_by
        if sort_key is None:
            return df.write.options(**PARQUET_WRITE_OPTIONS).parquet(edition.path)
        # Salt with the row hash so a hot key can span multiple files.
        partitioned_df = df.repartitionByRange(sort_key, F.hash(*df.columns))
        partitioned_df.sortWithinPartitions(sort_key).write.parquet(edition.path)
        written_df = self._scan([edition])
        if len(written_df.inputFiles()) < 2:
            return None
        stats_df = (
            written_df.groupBy("_metadata.file_name")
            .agg(F.min(sort_key), F.max(sort_key))
            .dropna()
        )
        return {
            "ranges": {
                name: [min_key, max_key]
                for name, min_key, max_key in stats_df.collect()
            }
        }

    def _append(self, df: DataFrame, **facts) -> Version:
        def write_commit(edition: Version) -> dict | None:
            return self._write(df.withColumn("commit_no", lit(edition.number)), edition)

        return self.editions.publish(write_commit, **facts)

    def _supersede(self, commits: Sequence[Version], df: DataFrame) -> Version:
        """Publish ``df`` as a replacement for ``commits``, which must be the latest commits."""
        return self.editions.publish(
            partial(self._write, df),
            covers_from=min(map(_first_covered_version, commits), default=1),
            size_class=max(map(_size_tier, commits), default=0) + 1,
            batch_id=commits[0].facts.get("batch_id") if commits else None,
        )


def _prune_files(commit: Version, keys: LookupKeys | None) -> list[str]:
    if keys is None or "ranges" not in commit.facts:
        return [commit.path]
    file_ranges = commit.facts["ranges"].items()
    return [
        f"{commit.path}/{name}"
        for name, bounds in file_ranges
        if keys.may_lie_in(*bounds)
    ]


def _first_covered_version(edition: Version) -> int:
    return edition.facts.get("covers_from", edition.number)


def _size_tier(edition: Version) -> int:
    return edition.facts.get("size_class", 0)


class AggregateTable(AppendOnlyTable):
    """A table of running aggregates. Commits append partial aggregates, such as sums or minima.

    ``totals`` maps each value column to its aggregate function; the other columns form the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        totals: Mapping[str, Callable[[str], Column]],
        sorted_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, sorted_by)
        self._totals = {**totals, "commit_no": F.max}

    def _combine(self, changes_df: DataFrame) -> DataFrame:
        key_cols = [name for name in changes_df.columns if name not in self._totals]
        agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in self._totals.items()]
        return changes_df.groupBy(*key_cols).agg(*agg_exprs).select(*changes_df.columns)


class UpsertTable(AppendOnlyTable):
    """A table with one row per key. Commits upsert or delete rows; the latest takes precedence."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key_cols: Sequence[str],
        sorted_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, f"{schema}, is_deleted boolean", sorted_by)
        self._keys = list(key_cols)

    def read(
        self, keys: LookupKeys | None = None, where: Column | None = None
    ) -> DataFrame:
        return super().read(keys, where).filter(~col("is_deleted")).drop("is_deleted")

    def difference(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the upserts and deletes from ``old_df`` to ``new_df``, omitting unchanged rows."""
        value_cols = [name for name in new_df.columns if name not in self._keys]
        before_df = old_df.select(*self._keys, struct(*value_cols).alias("before"))
        after_df = new_df.select(*self._keys, struct(*value_cols).alias("after"))
        return (
            before_df.join(after_df, self._keys, "full")
            .filter(~col("before").eqNullSafe(col("after")))
            .select(*self._keys, "after.*", col("after").isNull().alias("is_deleted"))
        )

    def _combine(self, changes_df: DataFrame) -> DataFrame:
        columns = self._stored_schema.names
        latest_row = max_by(
            struct(*(c for c in columns if c not in self._keys)), "commit_no"
        )
        latest_df = changes_df.groupBy(*self._keys).agg(latest_row.alias("newest"))
        return latest_df.select(*self._keys, "newest.*").select(*columns)
