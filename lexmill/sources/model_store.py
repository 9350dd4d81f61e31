"""Versioned next-word model store: Parquet files sorted by context, with one commit per load.

Each commit is partitioned into directories with disjoint context ranges. Their files are sorted and
also have disjoint ranges, so lookups can skip most files using min/max statistics. A context too
large for one file gets its own directory, with files range-partitioned by word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    size,
    struct,
    when,
)

from lexmill.operators.language_model import latest_model
from lexmill.operators.partitioning import estimate_size_bytes
from lexmill.sources.editions import Version, fingerprint_content, resolve_data_path
from lexmill.sources.ledgers import AppendOnlyTable
from lexmill.sources.scratch import materialize
from lexmill.sources.tables import SCHEMAS, read_with_schema

MAX_FILE_CELLS = 20_000_000

_PRECEDENCE_COLUMNS = ("build_no", "commit_no")


class ModelStore(AppendOnlyTable):
    """Stores model cells across builds. Precedence: highest build, then commit, then probability."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{SCHEMAS['model_cells']}, pos int, folded_builds array<bigint>"
        super().__init__(spark, path, schema)

    def _combine(self, changes_df: DataFrame) -> DataFrame:
        return latest_model(changes_df, _PRECEDENCE_COLUMNS)

    def read_as_of(self, build_no: int) -> DataFrame:
        """Read the model as of ``build_no``. Cells removed by compaction are not included."""
        return self._combine(self.changes().filter(col("build_no") <= build_no)).drop(
            "commit_no"
        )

    def next_build_no(self) -> int:
        """Return the highest stored build number plus one, or 1 if the store is empty."""
        if not self.live_commits():
            return 1
        return self.changes().agg(coalesce(F.max("build_no"), lit(0))).first()[0] + 1

    def load(self, name: str, cells_df: DataFrame, afresh: bool = False) -> Version:
        """Append cells that already have a ``build_no``, unless a load with this name exists.

        If ``afresh`` is set, the cells replace the entire contents of the store.
        """

        def deduplicate_cells() -> DataFrame:
            max_probability = F.max("probability").alias("probability")
            deduplicated_df = cells_df.groupBy("context", "word", "build_no").agg(
                max_probability
            )
            return deduplicated_df.withColumn("range_no", _context_range_id(cells_df))

        return self._commit(name, deduplicate_cells, afresh)

    def add_build(
        self, name: str, build_model: Callable[[], DataFrame], afresh: bool = False
    ) -> Version:
        """Add a model with few words per context as the next build, unless it is already stored.

        If ``afresh`` is set, it replaces all existing builds and becomes build 1.
        """

        def build_versioned_cells() -> DataFrame:
            build_no = 1 if afresh else self.next_build_no()
            return build_model().withColumns(
                {"build_no": lit(build_no), "range_no": lit(0)}
            )

        return self._commit(name, build_versioned_cells, afresh)

    def _commit(
        self, name: str, build_df: Callable[[], DataFrame], afresh: bool
    ) -> Version:
        if not afresh:
            return self.commit(name, build_df)
        metadata = {"name": name, "covers_from": 1}
        return self.editions.current_if(**metadata) or self._append(
            build_df(), **metadata
        )

    def _write(self, df: DataFrame, edition: Version) -> None:
        is_oversized = col("range_no") % 2 == 1
        partitioned_df = df.repartitionByRange(
            "context", when(is_oversized, col("word"))
        )
        output_df = self._as_stored(partitioned_df, "range_no")
        sorted_df = output_df.sortWithinPartitions("range_no", "context", "word")
        sorted_df.write.partitionBy("range_no").parquet(edition.path)

    def cells_of(self, commit: Version) -> DataFrame:
        """Return the cells written by a commit, with their rank ``pos`` if the build set one."""
        return self._scan([commit]).select("context", "word", "probability", "pos")

    def build_report(self, build: Version) -> DataFrame:
        """Return the model as of a build, with each cell's ``old_probability`` and ``status``."""
        old_df = self._combine(self.changes(up_to=build.number - 1)).select(
            "context", "word", struct("probability", "build_no").alias("old")
        )
        new_df = self._scan([build]).select(
            "context", "word", struct("probability", "build_no").alias("new")
        )
        status = (
            when(col("old").isNull(), "added")
            .when(col("new").isNull(), "kept")
            .otherwise("overwritten")
        )
        return (
            old_df.join(new_df, ["context", "word"], "full")
            .withColumn("now", coalesce("new", "old"))
            .select(
                "context",
                "word",
                "now.*",
                col("old.probability").alias("old_probability"),
                status.alias("status"),
            )
        )

    def compact(self) -> DataFrame:
        """Compact all commits into one that keeps only the latest cells, and return those cells.

        ``n_builds`` counts the builds that wrote each cell, including previously compacted builds.
        """
        commits = self.live_commits()
        cells_df = self._scan(commits)
        build_numbers = flatten(
            collect_set(coalesce("folded_builds", array("build_no")))
        )
        latest_df = cells_df.groupBy("context", "word").agg(
            F.max(struct(*_PRECEDENCE_COLUMNS, "probability")).alias("newest"),
            array_distinct(build_numbers).alias("folded_builds"),
        )
        latest_df = latest_df.select(
            "*", "newest.*", _context_range_id(cells_df).alias("range_no")
        )
        compacted_df = self._scan([self._supersede(commits, latest_df)])
        n_builds = size("folded_builds").cast("long").alias("n_builds")
        return compacted_df.select(
            "context", "word", "probability", "build_no", n_builds
        )


def _context_range_id(cells_df: DataFrame) -> Column:
    """Assign ascending range IDs: odd for oversized contexts, even for the ranges between them."""
    if estimate_size_bytes(cells_df) <= MAX_FILE_CELLS:
        return lit(0)
    counts_df = cells_df.groupBy("context").count()
    oversized = [
        row.context for row in counts_df.filter(col("count") > MAX_FILE_CELLS).collect()
    ]
    context = col("context")
    oversized_array = lit(oversized).cast("array<string>")
    n_preceding = size(F.filter(oversized_array, lambda x: x < context))
    return 2 * n_preceding + context.isin(oversized).cast("int")


def write_model_store(model_df: DataFrame, path: str, build_no: int) -> None:
    """Idempotently upsert model cells into the store at ``path`` under ``build_no``."""
    cells_df = materialize(model_df.select("context", "word", "probability"))
    name = f"build {build_no} {fingerprint_content(cells_df)}"
    ModelStore(model_df.sparkSession, path).load(
        name, cells_df.withColumn("build_no", lit(build_no))
    )


def read_model(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest cells from a model store or a plain Parquet table of versioned cells."""
    if resolve_data_path(spark, path) == path:
        return latest_model(read_with_schema(spark, path, "model_cells"))
    return ModelStore(spark, path).read()
