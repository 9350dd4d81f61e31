"""Evaluate search rankings against human relevance judgments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, log2, try_divide

from lexmill.operators.partitioning import union_all
from lexmill.operators.ranking import Order, top_k_per_group
from lexmill.operators.relevance import TermIndex, most_frequent_first
from lexmill.sources.scratch import materialize


def ndcg(articles: DataFrame, labels: DataFrame, depth: int = 10) -> DataFrame:
    """Compute NDCG over each term's judged titles, as ``(term, n_judged, dcg, ndcg)``.

    ``labels`` has ``(term, title, grade)``. A title's gain is the mean of its grades for the term.
    """
    graded = labels.dropna(subset="grade").groupBy("term", "title")
    gains = materialize(graded.agg(avg("grade").alias("gain")))
    postings = TermIndex(articles, gains.select("term")).postings
    judged = materialize(
        gains.join(postings, ["term", "title"], "left").fillna({"tf": 0})
    )

    def discount_gains(order: Order, output_col: str) -> DataFrame:
        gain = col("gain") / log2(col("pos") + 1)
        return top_k_per_group(judged, ["term"], order, depth).select(
            "term", gain.alias(output_col)
        )

    all_gains = union_all(
        judged.select("term", "gain"),
        discount_gains(most_frequent_first(), "achieved"),
        discount_gains([desc("gain"), "title"], "ideal"),
    )
    return all_gains.groupBy("term").agg(
        count("gain").alias("n_judged"),
        F.sum("achieved").alias("dcg"),
        try_divide(F.sum("achieved"), F.sum("ideal")).alias("ndcg"),
    )
