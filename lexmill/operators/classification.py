"""Page topic classification, trained on editor-assigned labels.

The model is naive Bayes, with each topic's term distribution smoothed by interpolating it with the
background distribution over all topics (Zhai and Lafferty, 2004). This keeps the weight table
sparse: it needs a row only where a term occurs in a topic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log1p, right, struct, when

from lexmill.operators.partitioning import long_tail_join, skew_join
from lexmill.operators.ranking import by_score, top_k_per_group
from lexmill.sources.scratch import materialize, materialize_with_metrics

# Weight of a topic's term distribution relative to the background distribution.
TOPIC_WEIGHT = 0.5


@dataclass(frozen=True)
class TopicClassifier:
    """Trained ``(term, topic, weight)`` rows and a fallback topic for texts with no known terms."""

    weights: DataFrame
    default_topic: str | None


def assign_train_test_split(pages: DataFrame) -> DataFrame:
    """Add a ``role`` column that marks each page as ``train``, ``test`` or ``unlabelled``.

    Labelled pages go to the test set if their vertex ends in 0 or 5, otherwise to the training set.
    """
    role = (
        when(col("topic").isNull(), "unlabelled")
        .when(right("vertex", lit(1)).isin("0", "5"), "test")
        .otherwise("train")
    )
    return pages.withColumn("role", role)


def train_classifier(postings: DataFrame, examples: DataFrame) -> TopicClassifier:
    """Train a classifier on ``(term, title, tf)`` postings and ``(title, topic)`` examples."""
    labelled = skew_join(
        postings, examples.select("title", "topic").dropna().distinct(), "title"
    )
    freqs = materialize(
        labelled.groupBy("term", "topic").agg(F.sum(log1p("tf")).alias("usage"))
    )
    topic_totals, metrics = materialize_with_metrics(
        freqs.groupBy("topic").agg(F.sum("usage").alias("topic_usage")),
        total=F.sum("topic_usage"),
        largest=F.max(struct("topic_usage", "topic"))["topic"],
    )
    term_totals = freqs.groupBy("term").agg(F.sum("usage").alias("term_usage"))
    joined = skew_join(
        skew_join(freqs, term_totals, "term"), topic_totals, "topic", load=freqs
    )
    lift = (
        col("usage")
        / col("topic_usage")
        * (metrics["total"] or 0.0)
        / col("term_usage")
    )
    weights = joined.select("term", "topic", log1p(TOPIC_WEIGHT * lift).alias("weight"))
    return TopicClassifier(weights, metrics["largest"])


def classify_titles(classifier: TopicClassifier, postings: DataFrame) -> DataFrame:
    """Return ``(title, predicted_topic)`` for every title in the postings.

    Weights for frequent terms are joined map-side, so most scores are summed before the shuffle.
    """
    doc_freqs = materialize(postings.groupBy("term").agg(count("*").alias("df")))
    weights = materialize(classifier.weights.join(doc_freqs, "term"))
    scores = (
        long_tail_join(postings, weights, "term", "df", "left")
        .groupBy("title", "topic")
        .agg(F.sum(log1p("tf") * col("weight")).alias("evidence"))
    )
    predictions = top_k_per_group(scores, ["title"], by_score("evidence", "topic"), 1)
    topic = coalesce("topic", lit(classifier.default_topic))
    return predictions.select("title", topic.alias("predicted_topic"))
