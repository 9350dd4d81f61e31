"""Spelling corrections for out-of-vocabulary search terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    desc,
    explode,
    left,
    length,
    lit,
    sequence,
    substr,
)

from lexmill.functions import text
from lexmill.operators.partitioning import skew_join, union_all
from lexmill.operators.ranking import top_k_per_group
from lexmill.sources.scratch import materialize, materialize_with_metrics

# Terms never contain whitespace, so a space is safe to use as a single-character wildcard.
WILDCARD = " "

# Edit operations as (number of characters removed, replacement text).
SUBSTITUTE = (1, WILDCARD)
INSERT = (0, WILDCARD)
DELETE = (1, "")


def _generate_edit_patterns(
    terms: DataFrame, n_removed: int, replacement: str
) -> DataFrame:
    """Return one row per position in ``term``, with the edit applied there as ``pattern``."""
    position = explode(sequence(lit(0), length("term") - n_removed))
    suffix = substr("term", col("place") + n_removed + 1)
    pattern = concat(left("term", "place"), lit(replacement), suffix)
    return (
        terms.withColumn("place", position).withColumn("pattern", pattern).drop("place")
    )


def _nearby_lengths(term_col: str) -> Column:
    return explode(sequence(length(term_col) - 1, length(term_col) + 1))


def spelling_suggestions(vocabulary: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``(term, n_searches, suggestion, df)`` for each out-of-vocabulary search term.

    The suggestion is the known term at edit distance 1 with the highest document frequency.
    ``vocabulary`` has ``(term, df)``. Terms one edit apart share a wildcard pattern, which is the
    join key. Only the best known term per pattern is kept, avoiding pairwise comparisons.
    """
    vocabulary, metrics = materialize_with_metrics(
        vocabulary.select("term", "df"), longest=F.max(length("term"))
    )
    search_terms = (
        searches.select("search_id", explode(text.terms("search_text")).alias("term"))
        .groupBy("term")
        .agg(count_distinct("search_id").alias("n_searches"))
    )
    unknown = (
        search_terms.join(vocabulary, "term", "left")
        .filter(col("df").isNull())
        .drop("df")
    )
    unknown = materialize(unknown)

    lengths = materialize(
        unknown.select(_nearby_lengths("term").alias("length")).distinct()
    )
    eligible = skew_join(
        vocabulary.withColumn("length", length("term")), lengths, "length", "semi"
    )
    candidates = union_all(
        _generate_edit_patterns(eligible, *SUBSTITUTE),
        eligible.withColumn("pattern", col("term")),
    )
    candidates = candidates.select("pattern", col("term").alias("suggestion"), "df")
    by_doc_frequency = [desc("df"), "suggestion"]
    candidates = top_k_per_group(candidates, ["pattern"], by_doc_frequency, 1).drop(
        "pos"
    )

    within_limit = length("term") <= (metrics["longest"] or 0) + 1
    patterns = [
        _generate_edit_patterns(unknown.filter(within_limit), *edit)
        for edit in (SUBSTITUTE, INSERT, DELETE)
    ]
    probes = union_all(
        *patterns, unknown.filter(~within_limit).withColumn("pattern", col("term"))
    )
    # Only terms within one edit of a pattern probe it, so no pattern can be a hot key.
    matches = probes.join(candidates.hint("merge"), "pattern", "left")
    best_matches = top_k_per_group(matches, ["term"], by_doc_frequency, 1)
    return best_matches.select("term", "n_searches", "suggestion", "df")
