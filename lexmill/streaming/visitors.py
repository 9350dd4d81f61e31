"""Streams for prompt trends, sessionization and search attribution from the live visitor logs.

Events can be heavily skewed toward one visitor, such as a shared gateway. They are therefore
processed per time bucket, never all of a visitor's events at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from lexmill.functions.dates import MICROS_PER_MINUTE, MICROS_PER_SECOND, time_bucket
from lexmill.operators.partitioning import union_all
from lexmill.operators.ranking import top_k_per_group
from lexmill.operators.suggestions import classify_prompts
from lexmill.sources.ledgers import (
    UpsertTable,
    LookupKeys,
    AppendOnlyTable,
    AggregateTable,
)
from lexmill.streaming.base import SeenKeys, TableStream

# Each sliding trend window spans two slide intervals and ranks the top three prompts.
TREND_SLIDE = 30 * MICROS_PER_MINUTE
SLIDES_PER_WINDOW = 2
TREND_TOP_N = 3

# An inactivity gap longer than this ends a typing session.
SESSION_GAP = 5 * MICROS_PER_MINUTE

# A search is attributed to the same visitor's prompts within this lookback window.
ATTRIBUTION_WINDOW = 60 * MICROS_PER_SECOND


class TrendStream(TableStream):
    """Maintains ``(window_start, context, n_prompts, pos)``: top prompts per one-hour window."""

    inputs = ("prompt_log",)

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        schema = "window_no bigint, context string, n_prompts bigint"
        keys = ["window_no", "context"]
        self.prompts = SeenKeys(spark, f"{base_dir}/prompts", "prompt_id bigint")
        self.counts = AggregateTable(
            spark,
            f"{base_dir}/counts",
            schema,
            {"n_prompts": F.sum},
            sorted_by="window_no",
        )
        self.leaders = UpsertTable(
            spark,
            f"{base_dir}/leaders",
            f"{schema}, pos int",
            keys,
            sorted_by="window_no",
        )

    def changes(self, prompts: DataFrame) -> DataFrame:
        return classify_prompts(prompts, 0, ["requested_at"]).filter(
            col("context") != ""
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        bucket = time_bucket(unix_micros("requested_at"), TREND_SLIDE)
        windows = explode(sequence(bucket - SLIDES_PER_WINDOW + 1, bucket)).alias(
            "window_no"
        )
        with self.prompts.unseen(batch, batch_id) as prompts:
            windowed = prompts.select(windows, "context")
            counts = windowed.groupBy("window_no", "context").agg(
                count("*").alias("n_prompts")
            )
            self.counts.commit_batch(batch_id, lambda: counts)
            self.leaders.commit_batch(batch_id, lambda: self._changed_leaders(windowed))

    def _changed_leaders(self, batch: DataFrame) -> DataFrame:
        affected_keys = LookupKeys(batch.select("window_no"))
        order = [desc("n_prompts"), "context"]
        top_n = top_k_per_group(
            self.counts.read(affected_keys), ["window_no"], order, TREND_TOP_N
        )
        return self.leaders.difference(self.leaders.read(affected_keys), top_n)

    def result(self) -> DataFrame:
        window_start = timestamp_micros(col("window_no") * TREND_SLIDE).alias(
            "window_start"
        )
        return self.leaders.read().select(window_start, "context", "n_prompts", "pos")


def _merge_partial_sessions(
    partial_sessions: DataFrame, group_key: Column
) -> DataFrame:
    return (
        partial_sessions.withColumn("part", group_key)
        .groupBy("visitor_id", "part")
        .agg(
            F.min("started_at").alias("started_at"),
            F.sum("n_prompts").alias("n_prompts"),
            F.max("last").alias("last"),
        )
        .drop("part")
    )


def extend_sessions(
    sessions: DataFrame, prompts: DataFrame, gap: int = SESSION_GAP
) -> DataFrame:
    """Merge distinct new prompts into ``(visitor_id, started_at, n_prompts, last)`` sessions.

    A visitor's prompts in one time bucket of width ``gap`` always share a session. Pre-aggregating
    them bounds the rows sorted per visitor by elapsed time rather than by event volume.
    """
    start = unix_micros("started_at")
    end = unix_micros("last.requested_at")
    prompt_sessions = prompts.select(
        "visitor_id",
        col("requested_at").alias("started_at"),
        lit(1).alias("n_prompts"),
        struct("requested_at", "prompt_id", "prompt").alias("last"),
    )
    partial_sessions = union_all(
        sessions, _merge_partial_sessions(prompt_sessions, time_bucket(start, gap))
    )
    window = Window.partitionBy("visitor_id").orderBy("started_at")
    idle_time = start - F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return _merge_partial_sessions(
        partial_sessions.withColumn("opens", idle_time > gap),
        count_if("opens").over(window),
    )


class SessionStream(TableStream):
    """Maintains typing sessions: ``(visitor_id, started_at, ended_at, n_prompts, last_prompt)``."""

    inputs = ("prompt_log",)

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.prompts = SeenKeys(spark, f"{base_dir}/prompts", "prompt_id bigint")
        self.sessions = UpsertTable(
            spark,
            f"{base_dir}/sessions",
            "visitor_id bigint, started_at timestamp, n_prompts bigint, "
            "last struct<requested_at timestamp, prompt_id bigint, prompt string>",
            ["visitor_id", "started_at"],
            sorted_by="visitor_id",
        )

    def changes(self, prompts: DataFrame) -> DataFrame:
        identified_prompts = prompts.filter(col("visitor_id").isNotNull())
        return identified_prompts.select(
            "prompt_id", "visitor_id", "requested_at", "prompt"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with self.prompts.unseen(batch, batch_id) as prompts:
            self.sessions.commit_batch(
                batch_id, lambda: self._changed_sessions(prompts)
            )

    def _changed_sessions(self, batch: DataFrame) -> DataFrame:
        affected_keys = LookupKeys(batch.select("visitor_id"))
        min_event_time = batch.agg(F.min(unix_micros("requested_at"))).scalar()
        # Session end times only increase, so this filter never keeps a version but drops a newer one.
        is_candidate = unix_micros("last.requested_at") >= min_event_time - SESSION_GAP
        existing = self.sessions.read(
            affected_keys, where=is_candidate | col("is_deleted")
        )
        return self.sessions.difference(existing, extend_sessions(existing, batch))

    def result(self) -> DataFrame:
        return self.sessions.read().select(
            "visitor_id",
            "started_at",
            col("last.requested_at").alias("ended_at"),
            "n_prompts",
            col("last.prompt").alias("last_prompt"),
        )


def _attribute_prompts(events: DataFrame) -> DataFrame:
    """Return ``(search_id, n_prompts, last)`` for each search without a range join to prompts.

    A prompt increments a running count when it is sent and decrements it when it expires. It can
    only affect its own time bucket and the next, so each bucket is counted independently.
    """
    deltas = f"stack(3, slot, at, 1, slot + 1, at, 1, slot + 1, at + {ATTRIBUTION_WINDOW + 1}, -1)"
    prompts = events.filter(~col("is_search")).selectExpr(
        "visitor_id",
        "struct(at, event_id) AS prompt",
        f"{deltas} AS (slot, moment, change)",
    )
    searches = events.filter("is_search").selectExpr(
        "visitor_id", "event_id AS search_id", "slot", "at AS moment", "0 AS change"
    )
    window = Window.partitionBy("visitor_id", "slot").orderBy("moment")
    n_prompts = F.sum("change").over(window)
    last_prompt = when(n_prompts > 0, F.max("prompt").over(window))
    counts = union_all(prompts, searches).withColumns(
        {"n_prompts": n_prompts, "last": last_prompt}
    )
    return counts.dropna(subset="search_id").select("search_id", "n_prompts", "last")


class AttributionStream(TableStream):
    """Maintains ``(search_id, n_prompts, last_prompt_id)``: the prompts that led to each search.

    The prompt count and latest prompt time never decrease, so both are aggregated with ``max``.
    """

    inputs = ("prompt_log", "search_log")

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.ids = SeenKeys(
            spark, f"{base_dir}/ids", "event_id bigint, is_search boolean"
        )
        self.events = AppendOnlyTable(
            spark,
            f"{base_dir}/events",
            "slot bigint, visitor_id bigint, at bigint, is_search boolean, event_id bigint",
            sorted_by="slot",
        )
        self.searches = AggregateTable(
            spark,
            f"{base_dir}/searches",
            "search_id bigint, n_prompts bigint, last struct<at bigint, event_id bigint>",
            {"n_prompts": F.max, "last": F.max},
        )

    def changes(self, prompts: DataFrame, searches: DataFrame) -> DataFrame:
        def to_events(
            log: DataFrame, id_col: str, time_col: str, is_search: bool
        ) -> DataFrame:
            projected = log.select(
                id_col, "visitor_id", unix_micros(time_col), lit(is_search)
            )
            return projected.toDF("event_id", "visitor_id", "at", "is_search")

        prompt_events = to_events(
            prompts.dropna(subset="visitor_id"), "prompt_id", "requested_at", False
        )
        search_events = to_events(searches, "search_id", "searched_at", True)
        return union_all(prompt_events, search_events).withColumn(
            "slot", time_bucket(col("at"), ATTRIBUTION_WINDOW)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with self.ids.unseen(batch, batch_id) as events:
            self.events.commit_batch(
                batch_id, lambda: events.dropna(subset="visitor_id")
            )
            self.searches.commit_batch(
                batch_id, lambda: self._recounted_searches(events)
            )

    def _recounted_searches(self, batch: DataFrame) -> DataFrame:
        buckets = explode(sequence(col("slot") - 1, col("slot") + 1)).alias("slot")
        candidate_events = self.events.read(
            LookupKeys(batch.select(buckets, "visitor_id"))
        )
        anonymous_searches = batch.filter(col("visitor_id").isNull())
        unattributed = anonymous_searches.selectExpr(
            "event_id AS search_id", "0L AS n_prompts"
        )
        return union_all(_attribute_prompts(candidate_events), unattributed)

    def result(self) -> DataFrame:
        last_prompt_id = col("last.event_id").alias("last_prompt_id")
        return self.searches.read().select("search_id", "n_prompts", last_prompt_id)
