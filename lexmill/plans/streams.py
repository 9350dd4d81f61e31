"""Replaying stored logs through the streaming queries and returning their result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexmill.plans import inputs
from lexmill.sources.landing import replay_table
from lexmill.sources.scratch import scratch_folder
from lexmill.streaming.base import TableStream
from lexmill.streaming.crawl import IndexStream, LinkStream
from lexmill.streaming.prediction import AnswerStream, ModelStream, PhraseCountStream
from lexmill.streaming.visitors import AttributionStream, SessionStream, TrendStream


def _run_on_replayed_input(stream: TableStream, data_dir: str) -> DataFrame:
    return stream.catch_up(
        *(replay_table(stream.spark, data_dir, table) for table in stream.inputs)
    )


def streaming_phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frequent n-grams in incoming books."""
    return _run_on_replayed_input(
        PhraseCountStream(spark, scratch_folder(spark)), data_dir
    )


def streaming_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model from incoming count files."""
    return _run_on_replayed_input(ModelStream(spark, scratch_folder(spark)), data_dir)


def streaming_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one response per incoming prompt from the stored model."""
    model = inputs.load_current_model(spark, data_dir)
    return _run_on_replayed_input(
        AnswerStream(spark, scratch_folder(spark), model), data_dir
    )


def streaming_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent prompts per one-hour window, sliding every 30 minutes."""
    return _run_on_replayed_input(TrendStream(spark, scratch_folder(spark)), data_dir)


def streaming_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's prompts."""
    return _run_on_replayed_input(SessionStream(spark, scratch_folder(spark)), data_dir)


def streaming_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each search to the prompts that preceded it."""
    return _run_on_replayed_input(
        AttributionStream(spark, scratch_folder(spark)), data_dir
    )


def streaming_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index over the latest article version for each title."""
    return _run_on_replayed_input(IndexStream(spark, scratch_folder(spark)), data_dir)


def streaming_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree of each crawled page."""
    return _run_on_replayed_input(LinkStream(spark, scratch_folder(spark)), data_dir)
