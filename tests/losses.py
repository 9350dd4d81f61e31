"""Simulate repeated executor loss while a query runs."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

LOSS_INTERVAL_SECONDS = 1.0


@contextmanager
def losing_executors(
    spark: SparkSession, seconds_between: float = LOSS_INTERVAL_SECONDS
) -> Iterator[None]:
    """Drop the single executor's shuffle output and cached RDDs at increasing intervals."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    stop_event = Event()

    def inject_losses() -> int:
        n_losses = 0
        while not stop_event.wait(seconds_between * (1 + n_losses / 4)):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in java_context.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)
            n_losses += 1
        return n_losses

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_losses)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result() > 0
