"""Collect shuffle, broadcast and I/O metrics from a dedicated Spark event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with Spark metrics when the block exits.

    - ``shuffled``: shuffle records written.
    - ``fullest_task``: maximum shuffle records read by a single task.
    - ``broadcast_plans``: logged physical plans that contain a broadcast exchange.
    - ``shuffled_bytes``: shuffle bytes written.
    - ``bytes``: total bytes shuffled, spilled to disk or written as output.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            context.applicationAttemptId(),
            log_uri,
            conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            plan = event.get("physicalPlanDescription", "")
            metrics["broadcast_plans"] += "BroadcastExchange" in plan
            if task := event.get("Task Metrics"):
                metrics["shuffled"] += task["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                records_read = task["Shuffle Read Metrics"]["Total Records Read"]
                metrics["fullest_task"] = max(metrics["fullest_task"], records_read)
                shuffle_bytes = task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
                disk_bytes = (
                    task["Disk Bytes Spilled"] + task["Output Metrics"]["Bytes Written"]
                )
                metrics.update(
                    shuffled_bytes=shuffle_bytes, bytes=shuffle_bytes + disk_bytes
                )
