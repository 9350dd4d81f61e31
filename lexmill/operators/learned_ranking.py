"""Learning to rank: fit weights for text relevance and link importance from relevance grades."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit

from lexmill.operators.pagerank import base_rank
from lexmill.operators.partitioning import long_tail_join, skew_join
from lexmill.operators.relevance import TermIndex
from lexmill.sources.scratch import materialize

# Model features, as SQL expressions over term frequency, document length and PageRank.
FEATURES = {
    "holds_term": "double(tf > 0)",
    "log_tf": "ln(1 + tf)",
    "saturated_tf": "tf / (tf + 1.2D)",
    "density": "sqrt(tf / greatest(length, 1))",
    "log_length": "ln(1 + length)",
    "log_rank": "ln(rank)",
    "log_rank_if_held": "if(tf > 0, ln(rank), 0)",
}
INTERCEPT = "intercept"

# Minimal L2 regularization to keep the fit well-defined when features are collinear.
RIDGE = 1e-3


def with_ranking_signals(
    labels: DataFrame, articles: DataFrame, title_ranks: DataFrame
) -> DataFrame:
    """Add ``tf``, ``length`` and ``rank`` to ``labels``, joining on ``term`` and ``title``."""
    pairs = materialize(labels.select("term", "title").distinct())
    index = TermIndex(articles, pairs.select("term"))
    title_stats = materialize(index.lengths.join(title_ranks, "title", "full"))
    labeled_terms = materialize(pairs.groupBy("term").count())
    postings = long_tail_join(index.postings, labeled_terms, "term", "count").drop(
        "count"
    )
    signals = pairs.join(postings, ["term", "title"], "left")
    signals = skew_join(signals, title_stats, "title", "left", load=pairs)
    signals = materialize(signals.fillna({"tf": 0, "length": 0, "rank": base_rank()}))
    return skew_join(labels, signals, ["term", "title"])


def fit_ranker(examples: DataFrame) -> dict[str, float]:
    """Fit ridge regression coefficients that predict ``grade``; all 0 without labeled examples."""
    examples = examples.dropna(subset="grade")
    if examples.isEmpty():
        return dict.fromkeys([INTERCEPT, *FEATURES], 0.0)
    features = array_to_vector(array(*map(expr, FEATURES.values()))).alias("features")
    regression = LinearRegression(labelCol="grade", regParam=RIDGE, solver="normal")
    model = regression.fit(examples.select("grade", features))
    return {
        INTERCEPT: model.intercept,
        **dict(zip(FEATURES, map(float, model.coefficients))),
    }


def predicted_grade(coefficients: dict[str, float]) -> Column:
    """Return a column expression that predicts the grade from a row's ranking signals."""
    weighted_features = (
        coefficients[name] * expr(feature) for name, feature in FEATURES.items()
    )
    return sum(weighted_features, lit(coefficients[INTERCEPT]))
