"""Reports that evaluate the stored model against the prompt log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    lead,
    length,
    lit,
    sequence,
    substr,
    substring_index,
    try_divide,
    unix_micros,
    when,
)

from lexmill.functions.dates import MICROS_PER_SECOND, time_bucket, utc_date
from lexmill.operators.partitioning import skew_join, union_all
from lexmill.operators.ranking import top_k
from lexmill.operators.suggestions import (
    BOX_MIN_LENGTH,
    classify_prompts,
    normalize_prompts,
    rank_cells,
)
from lexmill.sources.scratch import materialize


def daily_hit_rate(
    cells: DataFrame, prompts: DataFrame, min_length: int = BOX_MIN_LENGTH
) -> DataFrame:
    """Count rejected prompts, hits and misses per UTC day. A hit has its context in ``cells``."""
    dated_prompts = prompts.withColumn("request_date", utc_date("requested_at"))
    prompt_counts = (
        classify_prompts(dated_prompts, min_length, ["request_date"])
        .distinct()
        .groupBy("request_date", "context")
        .agg(count("*").alias("n"))
    )
    # After aggregation each context has at most one row per day, so a plain join is not skewed.
    known_contexts = cells.select("context", lit(True).alias("is_known")).distinct()

    def count_prompts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    is_rejected = col("context").isNull()
    daily_counts = (
        prompt_counts.join(known_contexts, "context", "left")
        .groupBy("request_date")
        .agg(
            F.sum("n").alias("n_prompts"),
            count_prompts_if(is_rejected).alias("n_rejected"),
            count_prompts_if(col("is_known")).alias("n_hits"),
            count_prompts_if(~is_rejected & col("is_known").isNull()).alias("n_misses"),
        )
    )
    return daily_counts.withColumn(
        "hit_rate", try_divide("n_hits", col("n_hits") + col("n_misses"))
    )


def missed_contexts(
    cells: DataFrame, prompts: DataFrame, min_length: int = BOX_MIN_LENGTH, k: int = 100
) -> DataFrame:
    """Return the ``k`` most requested contexts that are missing from ``cells``.

    The output columns are ``(context, n_prompts, n_visitors, pos)``.
    """
    prompt_counts = (
        normalize_prompts(prompts, min_length, ["visitor_id"])
        .groupBy("context")
        .agg(
            count("*").alias("n_prompts"),
            count_distinct("visitor_id").alias("n_visitors"),
        )
    )
    known_contexts = cells.select("context").distinct()
    missed = prompt_counts.filter(col("context") != "").join(
        known_contexts, "context", "anti"
    )
    return top_k(missed, [desc("n_prompts"), "context"], k)


def _with_next_context(prompts: DataFrame, max_gap_micros: int) -> DataFrame:
    """Return ``(context, next_context)``, pairing each prompt with the visitor's next one.

    ``next_context`` is null unless the next prompt occurs within ``max_gap_micros``. The window is
    partitioned by visitor and time bucket to avoid skew from shared gateways. Prompts at the start
    of a bucket are also copied into the previous one, where they serve only as lookahead rows.
    """
    events = normalize_prompts(prompts, keep=["visitor_id", "requested_at"]).dropna()
    events = events.withColumn("at", unix_micros("requested_at"))
    bucket_width = 10 * max(max_gap_micros, MICROS_PER_SECOND)
    event_bucket = time_bucket(col("at"), bucket_width)
    buckets = sequence(
        time_bucket(col("at") - max_gap_micros, bucket_width), event_bucket
    )
    window = Window.partitionBy("visitor_id", "slot").orderBy("at", "prompt_id")
    is_within_gap = lead("at").over(window) - col("at") <= max_gap_micros
    return (
        events.withColumn("slot", explode(buckets))
        .withColumn("next_context", when(is_within_gap, lead("context").over(window)))
        .filter(col("slot") == event_bucket)
        .select("context", "next_context")
    )


def suggestion_uptake(
    model: DataFrame, prompts: DataFrame, max_seconds: int = 60
) -> DataFrame:
    """Return the acceptance rate per suggestion position as ``(pos, n_shown, n_taken, uptake)``."""
    prefix = concat("context", lit(" "))
    typed_next = when(
        col("next_context").startswith(prefix),
        substr("next_context", length(prefix) + 1),
    )
    transitions = materialize(
        _with_next_context(prompts, max_seconds * MICROS_PER_SECOND)
        .groupBy("context", typed_next.alias("typed_next"))
        .agg(count("*").alias("n"))
    )
    suggestions = materialize(rank_cells(model))
    prompt_counts = transitions.groupBy("context").agg(F.sum("n").alias("n_shown"))
    shown = skew_join(suggestions, prompt_counts, "context").select("pos", "n_shown")

    def with_first_word(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn("first_word", substring_index(column, " ", 1))

    accepted = (
        skew_join(
            with_first_word(transitions.dropna(), "typed_next"),
            with_first_word(suggestions, "word"),
            ["context", "first_word"],
        )
        .filter(concat("typed_next", lit(" ")).startswith(concat("word", lit(" "))))
        .select("pos", col("n").alias("n_taken"))
    )
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("n_shown", "n_taken")
    ]
    position_counts = union_all(shown, accepted).groupBy("pos").agg(*totals)
    return position_counts.withColumn("uptake", col("n_taken") / col("n_shown"))


def build_exposure(model: DataFrame, prompts: DataFrame) -> DataFrame:
    """Return ``(build_no, n_cells, n_stale, n_shown, n_stale_shown)`` for each build still served.

    A current cell is stale if a later build wrote its context but dropped its word. The last two
    columns count impressions of all the build's cells and of its stale cells, respectively.
    """
    cell_counts = materialize(
        model.groupBy("context", "build_no").agg(count("*").alias("n"))
    )
    prompt_counts = (
        normalize_prompts(prompts).groupBy("context").agg(count("*").alias("n_prompts"))
    )
    context_stats = cell_counts.groupBy("context").agg(
        F.max("build_no").alias("newest")
    )
    context_stats = context_stats.join(prompt_counts, "context", "left").fillna(
        {"n_prompts": 0}
    )
    n_stale = when(col("build_no") < col("newest"), col("n")).otherwise(0)
    return (
        skew_join(cell_counts, context_stats, "context")
        .groupBy("build_no")
        .agg(
            F.sum("n").alias("n_cells"),
            F.sum(n_stale).alias("n_stale"),
            F.sum(col("n") * col("n_prompts")).alias("n_shown"),
            F.sum(n_stale * col("n_prompts")).alias("n_stale_shown"),
        )
    )
