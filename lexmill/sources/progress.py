"""State stores that truncate lineage in iterative computations and let interrupted runs resume."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from lexmill.sources.editions import VersionStore
from lexmill.sources.scratch import checkpoint_with_metrics


@dataclass(frozen=True)
class IterationState:
    """The persisted table and its aggregate metrics after a given iteration."""

    table: DataFrame
    iteration: int
    measured: dict


class CheckpointStateStore:
    """Stores state in checkpoints, for computations that need not survive application restarts."""

    def last(self) -> IterationState | None:
        """Return the state to resume from, or None if no previous attempt saved one."""
        return None

    def save(self, df: DataFrame, iteration: int, **metrics: Column) -> IterationState:
        """Save the state after ``iteration``, computing ``metrics`` in the same pass."""
        checkpointed_df, metric_values = checkpoint_with_metrics(df, **metrics)
        return IterationState(checkpointed_df, iteration, metric_values)


class DurableStateStore(CheckpointStateStore):
    """Stores state in a directory. Resuming requires the same ``run`` ID (input and settings)."""

    def __init__(self, spark: SparkSession, path: str, run: str) -> None:
        self._editions = VersionStore(spark, path)
        self._run = run

    def last(self) -> IterationState | None:
        version = self._editions.find(run=self._run)
        if version is None:
            return None
        return IterationState(
            self._editions.read_table(version),
            version.facts["iteration"],
            version.facts,
        )

    def save(self, df: DataFrame, iteration: int, **metrics: Column) -> IterationState:
        version = self._editions.publish_table(
            df, metrics, run=self._run, iteration=iteration
        )
        return IterationState(
            self._editions.read_table(version), iteration, version.facts
        )
