"""Streaming jobs that ingest Parquet files from landing directories.

Each job processes the files added since its last run and returns the result table. If ``every`` is
set to a trigger interval, such as ``"5 minutes"``, the job keeps running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexmill.sources.landing import read_parquet_stream
from lexmill.sources.model_store import read_model
from lexmill.streaming.base import TableStream
from lexmill.streaming.crawl import IndexStream, LinkStream
from lexmill.streaming.prediction import AnswerStream, ModelStream, PhraseCountStream
from lexmill.streaming.visitors import AttributionStream, SessionStream, TrendStream

# Cap the files per micro-batch, so an interruption during a backlog loses only one batch of work.
FILES_PER_BATCH = 10_000


def _run_stream(
    stream: TableStream, every: str | None, *landing_dirs: str
) -> DataFrame:
    input_streams = [
        read_parquet_stream(stream.spark, landing_dir, table, FILES_PER_BATCH)
        for landing_dir, table in zip(landing_dirs, stream.inputs, strict=True)
    ]
    stream.start(*input_streams, every=every).awaitTermination()
    return stream.result()


def follow_books(
    spark: SparkSession, books_inbox: str, stream_dir: str, *, every: str | None = None
) -> DataFrame:
    """Update n-gram counts from a stream of book lines."""
    return _run_stream(PhraseCountStream(spark, stream_dir), every, books_inbox)


def follow_counts(
    spark: SparkSession, counts_inbox: str, stream_dir: str, *, every: str | None = None
) -> DataFrame:
    """Update the next-word model from a stream of count lines."""
    return _run_stream(ModelStream(spark, stream_dir), every, counts_inbox)


def follow_prompts(
    spark: SparkSession,
    prompts_inbox: str,
    store_dir: str,
    stream_dir: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Generate suggestions once per incoming prompt, using the model snapshot read at startup."""
    model = read_model(spark, store_dir)
    return _run_stream(AnswerStream(spark, stream_dir, model), every, prompts_inbox)


def follow_trends(
    spark: SparkSession,
    prompts_inbox: str,
    stream_dir: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Update the most frequent prompts per hour from a stream of prompts."""
    return _run_stream(TrendStream(spark, stream_dir), every, prompts_inbox)


def follow_sessions(
    spark: SparkSession,
    prompts_inbox: str,
    stream_dir: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Sessionize a stream of prompts by visitor."""
    return _run_stream(SessionStream(spark, stream_dir), every, prompts_inbox)


def follow_searches(
    spark: SparkSession,
    prompts_inbox: str,
    searches_inbox: str,
    stream_dir: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Attribute each incoming search to the prompts that led to it."""
    return _run_stream(
        AttributionStream(spark, stream_dir), every, prompts_inbox, searches_inbox
    )


def follow_articles(
    spark: SparkSession,
    articles_inbox: str,
    stream_dir: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Update the search index from a stream of article revisions."""
    return _run_stream(IndexStream(spark, stream_dir), every, articles_inbox)


def follow_links(
    spark: SparkSession, arcs_inbox: str, stream_dir: str, *, every: str | None = None
) -> DataFrame:
    """Update the edge table and per-page link counts from a stream of crawled edges."""
    return _run_stream(LinkStream(spark, stream_dir), every, arcs_inbox)
