"""Intermediate tables in the cluster's shared checkpoint directory.

A scratch table truncates lineage and survives executor loss. Unlike a cached DataFrame, it has a
known size on disk, so Spark can choose a join strategy from accurate statistics.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lexmill.session import temporary_settings
from lexmill.sources.folders import hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this, Spark keeps a finished query's shuffle files until a later garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="lexmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(f"file://{temp_dir}")
    return sc.getCheckpointDir()


@cache
def _create_application_dir(spark: SparkSession, shared_folder: str) -> str:
    """Create a per-application directory that is deleted when the application exits."""
    app_dir = f"{shared_folder}/lexmill-{uuid4().hex}"
    fs, jvm_path = hadoop_path(spark, app_dir)
    fs.mkdirs(jvm_path)
    fs.deleteOnExit(jvm_path)
    return app_dir


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path accessible to all executors."""
    parent_dir = _active_scope.get() or _create_application_dir(
        spark, _get_checkpoint_dir(spark)
    )
    return f"{parent_dir}/scratch-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place scratch tables created inside the block in a new directory that is deleted on exit."""
    scope_dir = scratch_folder(spark)
    token = _active_scope.set(scope_dir)
    try:
        yield
    finally:
        _active_scope.reset(token)
        fs, jvm_path = hadoop_path(spark, scope_dir)
        fs.delete(jvm_path, True)


def _observe_metrics(
    rows: DataFrame, measures: dict[str, Column]
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return the observed DataFrame and a function that gets its metrics after it is written.

    Metrics are collected in the final stage, where Spark counts each task once despite retries.
    """
    if not measures:
        return rows, dict
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in measures.items()]
    return rows.observe(observation, *metric_exprs), lambda: observation.get


def write_measured(rows: DataFrame, path: str, **measures: Column) -> dict:
    """Write a new Parquet table and return aggregate metrics computed in the same pass."""
    observed_df, get_metrics = _observe_metrics(rows, measures)
    with temporary_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        observed_df.write.parquet(path)
    return get_metrics()


def checkpoint_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Truncate lineage with a reliable checkpoint: faster than a table, but without size stats."""
    spark = rows.sparkSession
    checkpoint_dir = _get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    observed_df, get_metrics = _observe_metrics(rows, measures)
    return observed_df.checkpoint(), get_metrics()


def materialize_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` as a scratch table and return it with the computed metrics."""
    spark = rows.sparkSession
    path = scratch_folder(spark)
    metric_values = write_measured(rows, path, **measures)
    return spark.read.schema(rows.schema).parquet(path), metric_values


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table and return a DataFrame that reads from it."""
    return materialize_with_metrics(rows)[0]


class LoopState:
    """Materialized loop state. Each new state deletes the previous one, which must not be reused."""

    def __init__(self) -> None:
        self._own_folder: str | None = None

    def store(self, rows: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
        """Like :func:`materialize_with_metrics`, but also delete the previous state."""
        spark = rows.sparkSession
        previous_dir, self._own_folder = self._own_folder, scratch_folder(spark)
        metric_values = write_measured(rows, self._own_folder, **measures)
        if previous_dir:
            fs, jvm_path = hadoop_path(spark, previous_dir)
            fs.delete(jvm_path, True)
        return spark.read.schema(rows.schema).parquet(self._own_folder), metric_values
