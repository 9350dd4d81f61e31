"""TF-IDF over ``articles``, a table with ``title`` and ``body``.

Articles are grouped by title: ``tf`` counts a term's occurrences per title and ``df`` counts the
titles containing it. ``N`` counts all articles, including empty ones. The score is
``tf * ln(N / df)``, without smoothing.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    ln,
    posexplode_outer,
    size,
    try_divide,
    when,
)

from lexmill.functions import text
from lexmill.operators.parcels import group_by_partition, pack, partition_id_for
from lexmill.operators.partitioning import (
    SaltPlan,
    is_broadcastable,
    long_tail_join,
    ensure_parallelism,
    estimate_task_count,
    union_all,
)
from lexmill.operators.ranking import Order, by_score, top_k, top_k_per_group
from lexmill.operators.sparse_kernels import with_lengths
from lexmill.sources.scratch import materialize, materialize_with_metrics

# Default number of titles returned by a single-term search.
RESULT_COUNT = 100

# Stored input bytes per task. Each task holds the terms of its input in memory.
BYTES_PER_TASK = 8 * 2**20


def most_frequent_first() -> Order:
    """Return the sort order for a term's titles. Uses ``tf`` so ranking works when IDF is zero."""
    return [desc("tf"), "title"]


def idf(n_articles: int | None, doc_freq: Column) -> Column:
    """Return the inverse document frequency, ``ln(n_articles / doc_freq)``."""
    return ln(try_divide(lit(n_articles).cast("double"), doc_freq))


def clean_markup(articles: DataFrame) -> DataFrame:
    """Replace ``body`` with plain lowercase ``text`` and its term count, ``n_terms``."""
    cleaned = ensure_parallelism(articles).withColumn(
        "text", text.trim_whitespace(text.plain_text("body"))
    )
    return cleaned.drop("body").withColumn(
        "n_terms", size(text.split_on_whitespace("text"))
    )


def extract_term_positions(articles: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` with each ``term`` and its 0-based position, ``place``.

    An article with no terms produces one row with a null ``term`` and ``place``.
    """
    return _explode_terms(
        ensure_parallelism(articles.select(*keep_cols, "body")), *keep_cols
    )


def _explode_terms(articles: DataFrame, *keep_cols: str) -> DataFrame:
    return articles.select(
        *keep_cols, posexplode_outer(text.terms("body")).alias("place", "term")
    )


def term_occurrences(articles: DataFrame) -> DataFrame:
    """Return one ``(term, title)`` row per occurrence."""
    return (
        extract_term_positions(articles, "title")
        .dropna(subset="term")
        .select("term", "title")
    )


def corpus_size(articles: DataFrame) -> DataFrame:
    """Return a single row with the article count, ``n_docs``."""
    return articles.agg(count("*").alias("n_docs"))


def term_frequency(articles: DataFrame) -> DataFrame:
    """Count each term's occurrences per title, as ``(term, title, tf)``."""
    return (
        term_occurrences(articles).groupBy("term", "title").agg(count("*").alias("tf"))
    )


def document_frequency(articles: DataFrame) -> DataFrame:
    """Count the titles containing each term, as ``(term, df)``."""
    return term_frequency(articles).groupBy("term").agg(count("*").alias("df"))


def term_postings(frequencies: DataFrame, term: str) -> DataFrame:
    """Return the rows that match ``term`` exactly."""
    return frequencies.filter(col("term") == term)


def count_terms(articles: DataFrame, query_terms: DataFrame | None = None) -> DataFrame:
    """Return ``(term, title, tf, n_starts)``, enough to derive all statistics without a rescan.

    ``n_starts`` counts the articles that begin with the term, so it sums to ``N``. A null term
    represents an empty article. If ``query_terms`` is small enough to broadcast, all other terms
    are mapped to null before aggregation.

    Articles are much smaller than their exploded terms, so they are repartitioned by title first
    and aggregated locally. Terms are shuffled only for hot titles, which have too many articles
    for one task.
    """

    def aggregate_counts(partitioned: DataFrame) -> DataFrame:
        positions = _explode_terms(partitioned, "title")
        if query_terms is not None and is_broadcastable(query_terms):
            lookup = broadcast(
                query_terms.select("term", col("term").alias("kept")).distinct()
            )
            positions = positions.join(lookup, "term", "left").withColumn(
                "term", col("kept")
            )
        is_start = coalesce("place", lit(0)) == 0
        return positions.groupBy("term", "title").agg(
            count("place").alias("tf"), count_if(is_start).alias("n_starts")
        )

    articles = articles.select("title", "body")
    salt_plan = SaltPlan.measure(articles, ["title"])
    n_tasks = estimate_task_count(articles, BYTES_PER_TASK)
    return union_all(
        aggregate_counts(
            articles.filter(~salt_plan.is_hot()).repartition(n_tasks, "title")
        ),
        aggregate_counts(articles.filter(salt_plan.is_hot()).repartition(n_tasks)),
    )


def _build_vocabulary(counts: DataFrame) -> DataFrame:
    totals, metrics = materialize_with_metrics(
        counts.groupBy("term").agg(
            F.sum("tf").alias("occurrences"),
            count("*").alias("df"),
            F.sum("n_starts").alias("n_starts"),
        ),
        n_articles=F.sum("n_starts"),
    )
    weight = idf(metrics["n_articles"], col("df"))
    return totals.dropna(subset="term").select(
        "term", "occurrences", "df", weight.alias("idf")
    )


def inverse_document_frequency(articles: DataFrame) -> DataFrame:
    """Compute each term's IDF, as ``(term, occurrences, df, idf)``."""
    return _build_vocabulary(count_terms(articles))


class TermIndex:
    """Term statistics for a set of articles, computed once and materialized in scratch tables.

    If ``query_terms`` (a table with a ``term`` column) is given, only those terms are guaranteed
    to be indexed.
    """

    def __init__(
        self, articles: DataFrame, query_terms: DataFrame | None = None
    ) -> None:
        self._counts = materialize(count_terms(articles, query_terms))

    @cached_property
    def postings(self) -> DataFrame:
        """Inverted index entries, as ``(term, title, tf)``."""
        return self._counts.filter(col("term").isNotNull()).select(
            "term", "title", "tf"
        )

    @cached_property
    def vocabulary(self) -> DataFrame:
        """Per-term statistics, as ``(term, occurrences, df, idf)``."""
        return _build_vocabulary(self._counts)

    @cached_property
    def lengths(self) -> DataFrame:
        """Total term count per title, as ``(title, length)``. Omits titles with no terms."""
        lengths = self._counts.groupBy("title").agg(F.sum("tf").alias("length"))
        return lengths.filter(col("length") > 0)

    @cached_property
    def scores(self) -> DataFrame:
        """TF-IDF scores, as ``(term, title, tf, df, score)``."""
        return self.scores_of(self.postings, self.vocabulary)

    def vocabulary_of(self, query_terms: DataFrame) -> DataFrame:
        """Filter the vocabulary to ``query_terms`` and materialize the result."""
        return materialize(
            self.vocabulary.join(query_terms.select("term").distinct(), "term", "semi")
        )

    @staticmethod
    def scores_of(postings: DataFrame, vocabulary: DataFrame) -> DataFrame:
        """Compute :attr:`scores` for the given postings and a materialized vocabulary subset."""
        weighted = long_tail_join(
            postings, vocabulary.select("term", "df", "idf"), "term", "df"
        )
        score = col("tf") * col("idf")
        return weighted.select("term", "title", "tf", "df", score.alias("score"))

    @cached_property
    def unit_vectors(self) -> DataFrame:
        """Each title's positive scores, L2-normalized, as ``(title, term, df, weight)``."""
        positive = self.scores.filter(col("score") > 0).select(
            "title", "term", "df", "score"
        )
        # A title has at most one row per vocabulary term, regardless of its article count.
        n_partitions = estimate_task_count(self.postings, BYTES_PER_TASK)
        by_title = group_by_partition(
            pack(positive, partition_id_for("title", n_partitions), positive.columns),
            n_partitions,
        )
        schema = positive.withColumn("length", lit(0.0)).schema.toNullable()
        # Scores and norms repeat, so they compress much better than the normalized weights.
        with_norms = materialize(by_title.applyInArrow(with_lengths, schema))
        weight = col("score") / col("length")
        return with_norms.select("title", "term", "df", weight.alias("weight"))


def tfidf_scores(
    articles: DataFrame, query_terms: DataFrame | None = None
) -> DataFrame:
    """Return ``(term, title, tf, df, score)`` for ``query_terms``, or for all terms by default."""
    index = TermIndex(articles, query_terms)
    if query_terms is None:
        return index.scores
    return index.scores_of(index.postings, index.vocabulary_of(query_terms))


def top_documents(scores: DataFrame, k: int = RESULT_COUNT) -> DataFrame:
    """Return the top ``k`` titles per term, with their rank in ``pos``."""
    return top_k_per_group(scores, ["term"], most_frequent_first(), k)


def search(articles: DataFrame, term: str, k: int = RESULT_COUNT) -> DataFrame:
    """Return the top ``k`` titles for an exact term match, as ``(title, score, pos)``.

    The dump is scanned once. Non-matching articles are aggregated into a single count row, so
    only matching titles are shuffled.
    """
    terms = when(text.may_contain_term("body", term), text.terms("body"))
    tokenized = ensure_parallelism(articles.select("title", "body")).withColumn(
        "terms", terms
    )
    tf = size("terms") - size(array_remove("terms", term))
    titles, metrics = materialize_with_metrics(
        tokenized.withColumn("tf", tf)
        .groupBy(when(col("tf") > 0, col("title")).alias("title"))
        .agg(F.sum("tf").alias("tf"), count("*").alias("n_articles")),
        n_articles=F.sum("n_articles"),
        df=count("title"),
    )
    score = col("tf") * idf(metrics["n_articles"], lit(metrics["df"]))
    top_titles = top_k(titles.dropna(subset="title"), most_frequent_first(), k)
    return top_titles.select("title", score.alias("score"), "pos")


def article_keywords(articles: DataFrame, k: int = 10) -> DataFrame:
    """Return each title's top ``k`` terms by TF-IDF, as ``(title, term, score, pos)``."""
    scores = tfidf_scores(articles).select("title", "term", "score")
    return top_k_per_group(scores, ["title"], by_score("score", "term"), k)
