"""Base classes for restartable micro-batch streams with idempotent table commits.

Late rows are always processed, so there are no watermarks. Each batch commits to each of its tables
at most once, and a table's update depends only on the batch, the table's previous state and the
tables committed before it. A batch replayed after a restart therefore performs exactly the commits
that are missing.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lexmill.sources.ledgers import LookupKeys, AppendOnlyTable
from lexmill.sources.scratch import materialize, scratch_scope


class TableStream(ABC):
    """A stream that stores its checkpoint and its tables in one directory."""

    #: Input table names, in the order that ``start`` expects them.
    inputs: tuple[str, ...]

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.folder = base_dir

    @abstractmethod
    def changes(self, *sources: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result table as of the last completed batch."""

    def start(self, *sources: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with trigger interval ``every``; if unset, process the available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.changes(*sources)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
            .start()
        )

    def catch_up(self, *sources: DataFrame) -> DataFrame:
        """Process all available data and return the result table."""
        self.start(*sources).awaitTermination()
        return self.result()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch, batch_id)


class SeenKeys(AppendOnlyTable):
    """Deduplication state: every key a stream has seen, sorted by the first key column."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._keys = StructType.fromDDL(schema).names
        super().__init__(spark, path, schema, sorted_by=self._keys[0])

    @contextmanager
    def unseen(self, batch: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the batch's distinct rows whose keys did not appear in an earlier batch.

        The keys are committed when the block exits, so a replay yields the same rows until every
        table has committed the batch.
        """
        distinct_rows = materialize(batch.distinct())
        seen_keys = self.read(LookupKeys(distinct_rows.select(*self._keys)))
        new_rows = materialize(distinct_rows.join(seen_keys, self._keys, "anti"))
        yield new_rows
        self.commit_batch(batch_id, lambda: new_rows)
