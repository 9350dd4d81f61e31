"""Jobs that save sketches and Bloom filters, and query them without rereading the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lexmill.operators import sketches
from lexmill.operators.suggestions import normalize_prompts
from lexmill.sources.editions import VersionStore, load_table, save_table
from lexmill.sources.model_store import read_model
from lexmill.sources.scratch import materialize_with_metrics
from lexmill.sources.tables import read_with_schema

FILTER_WORDS_PER_FILE = 10_000_000


def summarize_days(
    spark: SparkSession, books_table: str, summary_dir: str
) -> DataFrame:
    """Save an n-gram sketch per day and report the daily growth in distinct n-grams."""
    daily_sketches = sketches.daily_phrase_sketches(
        read_with_schema(spark, books_table, "book_lines")
    )
    return sketches.phrase_growth(save_table(daily_sketches, summary_dir))


def summarize_counts(spark: SparkSession, books_table: str, summary_dir: str) -> None:
    """Save a fixed-size count-min sketch for estimating n-gram frequencies."""
    save_table(
        sketches.build_count_min_sketch(
            read_with_schema(spark, books_table, "book_lines")
        ),
        summary_dir,
    )


def estimate_prompt_counts(
    spark: SparkSession, summary_dir: str, prompts_table: str
) -> DataFrame:
    """Estimate the corpus frequency of each prompt phrase from a saved count-min sketch."""
    phrases = sketches.typed_phrases(
        read_with_schema(spark, prompts_table, "prompt_log")
    )
    return sketches.estimate_counts(load_table(spark, summary_dir), phrases)


def build_context_filter(spark: SparkSession, store_dir: str, filter_dir: str) -> None:
    """Save a Bloom filter of the stored contexts, using about three bytes per context."""
    contexts = read_model(spark, store_dir).select("context").distinct()
    contexts, metrics = materialize_with_metrics(contexts, n_contexts=count("*"))
    n_words = sketches.bloom_size_in_words(metrics["n_contexts"])
    bloom = sketches.build_bloom_filter(contexts, "context", n_words)
    repartitioned = bloom.repartition(n_words // FILTER_WORDS_PER_FILE + 1, "word_no")
    save_table(
        repartitioned.sortWithinPartitions("word_no"), filter_dir, n_words=n_words
    )


def screen_prompts(
    spark: SparkSession, filter_dir: str, prompts_table: str
) -> DataFrame:
    """Probe a saved Bloom filter to check which prompt contexts may be in the model store."""
    filter_store = VersionStore(spark, filter_dir)
    version = filter_store.current()
    prompts = normalize_prompts(read_with_schema(spark, prompts_table, "prompt_log"))
    context_counts = prompts.groupBy("context").agg(count("*").alias("n_prompts"))
    bloom = filter_store.read_table(version)
    return sketches.probe_bloom_filter(
        bloom, version.facts["n_words"], context_counts, "context"
    )
