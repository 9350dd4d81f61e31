"""Autocomplete for prompts that do not exactly match a stored context.

Prompts are tokenized the same way as book lines, so matching ignores case and punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    inline,
    least,
    left,
    length,
    lit,
    right,
    sequence,
    size,
    struct,
    try_element_at,
)

from lexmill.functions import text
from lexmill.operators import ngrams
from lexmill.operators.language_model import TOP_N
from lexmill.operators.ngrams import MAX_ORDER, THRESHOLD
from lexmill.operators.partitioning import skew_join, union_all
from lexmill.operators.ranking import top_k_per_group
from lexmill.operators.suggestions import likeliest_first
from lexmill.sources.scratch import materialize, materialize_with_metrics

MAX_CONTEXT_WORDS = MAX_ORDER - 1


def _prompt_suffixes(prompts: DataFrame) -> DataFrame:
    """Return ``(prompt_id, tail)`` with up to ``MAX_CONTEXT_WORDS`` trailing words per prompt."""
    tokenized = prompts.select("prompt_id", text.words("prompt").alias("tokens"))
    suffix = text.last_items("tokens", MAX_CONTEXT_WORDS)
    return tokenized.select("prompt_id", suffix.alias("tail")).distinct()


def _join_longest_suffix(
    suffixes: DataFrame, key: str, context_lookup: DataFrame
) -> DataFrame:
    """Join each row to the one lookup row for the longest matching suffix of its ``tail``."""
    candidates = (
        suffixes.withColumn(
            "length", explode(lit(list(range(1, MAX_CONTEXT_WORDS + 1))))
        )
        .filter(col("length") <= size("tail"))
        .withColumn("context", concat_ws(" ", text.last_items("tail", col("length"))))
    )
    matches = skew_join(candidates, context_lookup, "context")
    return top_k_per_group(matches, [key], [desc("length")], 1).drop("length", "pos")


def backoff_autocomplete(
    model: DataFrame, prompts: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return ``(prompt_id, context, word, probability, pos)`` for the longest matching suffix."""
    top_words = top_k_per_group(model, ["context"], likeliest_first(), top_n)
    suggestions = collect_list(struct("word", "probability", "pos")).alias("cells")
    context_lookup = top_words.groupBy("context").agg(suggestions)
    matches = _join_longest_suffix(
        _prompt_suffixes(prompts), "prompt_id", context_lookup
    )
    return matches.select("prompt_id", "context", inline("cells"))


def complete_phrases(
    model: DataFrame, prompts: DataFrame, max_words: int = 5
) -> DataFrame:
    """Return ``(prompt_id, completion, n_words, probability)`` using greedy decoding.

    Prompts with the same suffix get the same completion, so each distinct suffix is decoded once.
    """
    top_words = top_k_per_group(model, ["context"], likeliest_first(), 1)
    top_words = materialize(
        top_words.select("context", "word", col("probability").alias("step"))
    )
    suffixes = materialize(
        _prompt_suffixes(prompts).withColumn("typed", concat_ws(" ", "tail"))
    )
    sequences = suffixes.select("typed", "tail").distinct()
    sequences = sequences.withColumns(
        {"added": array().cast("array<string>"), "probability": lit(1.0)}
    )
    steps = []
    for _ in range(max_words):
        extended = _join_longest_suffix(sequences, "typed", top_words).select(
            "typed",
            text.last_items(array_append("tail", col("word")), MAX_CONTEXT_WORDS).alias(
                "tail"
            ),
            array_append("added", col("word")).alias("added"),
            (col("probability") * col("step")).alias("probability"),
        )
        sequences = materialize(extended)
        steps.append(sequences)
    longest = top_k_per_group(union_all(*steps), ["typed"], [size("added").desc()], 1)
    completions = longest.select(
        "typed",
        concat_ws(" ", "added").alias("completion"),
        size("added").alias("n_words"),
        "probability",
    )
    return skew_join(suffixes.select("prompt_id", "typed"), completions, "typed").drop(
        "typed"
    )


def _explode_prefixes(words: DataFrame, max_prefix_length: int) -> DataFrame:
    """Return one row per proper prefix of ``word``, up to ``max_prefix_length`` characters."""
    max_length = least(length("word") - 1, lit(max_prefix_length))
    prefix_length = explode(sequence(lit(1), max_length))
    exploded = words.filter(max_length >= 1).withColumn("length", prefix_length)
    return exploded.withColumn("stem", left("word", "length")).drop("length")


def _ends_in_letter(prompt_col: str) -> Column:
    return right(prompt_col, lit(1)).rlike("[a-zA-Z]")


def complete_partial_words(
    lines: DataFrame, prompts: DataFrame, threshold: int = THRESHOLD, top_n: int = TOP_N
) -> DataFrame:
    """Complete each prompt's last word, returning ``(prompt_id, word, pair_cnt, word_cnt, pos)``.

    Candidates are ranked by how often they follow the prompt's previous word in ``lines``, then by
    word frequency. Only the ``top_n`` bigram and ``top_n`` unigram candidates can make the result,
    so a short prefix is never joined to every word that starts with it.
    """
    queries = prompts.filter(_ends_in_letter("prompt")).withColumn(
        "tokens", text.words("prompt")
    )
    queries, metrics = materialize_with_metrics(
        queries.select(
            "prompt_id",
            coalesce(try_element_at("tokens", lit(-2)), lit("")).alias("previous"),
            try_element_at("tokens", lit(-1)).alias("stem"),
        ).distinct(),
        longest_stem=F.max(length("stem")),
    )
    max_prefix_length = metrics["longest_stem"] or 0
    query_keys = ["previous", "stem"]
    distinct_queries = queries.select(*query_keys).distinct()

    bigrams = materialize(ngrams.count_word_pairs(lines))
    word_counts = bigrams.groupBy(col("w1").alias("word")).agg(
        F.sum("cnt").alias("word_cnt")
    )
    vocabulary = materialize(word_counts.filter(col("word_cnt") > threshold))
    bigrams = bigrams.toDF("previous", "word", "pair_cnt").dropna()

    order = [desc("pair_cnt"), desc("word_cnt"), "word"]
    unigram_matches = top_k_per_group(
        _explode_prefixes(vocabulary, max_prefix_length), ["stem"], order[1:], top_n
    )
    unigram_matches = skew_join(
        distinct_queries, materialize(unigram_matches.drop("pos")), "stem"
    )
    bigram_matches = _explode_prefixes(
        skew_join(bigrams, vocabulary, "word"), max_prefix_length
    )
    bigram_matches = skew_join(bigram_matches, distinct_queries, query_keys, "semi")
    bigram_matches = top_k_per_group(bigram_matches, query_keys, order, top_n)
    candidates = (
        union_all(unigram_matches, bigram_matches)
        .groupBy(*query_keys, "word", "word_cnt")
        .agg(coalesce(F.max("pair_cnt"), lit(0)).alias("pair_cnt"))
    )
    completions = materialize(top_k_per_group(candidates, query_keys, order, top_n))
    prompt_completions = skew_join(queries, completions, query_keys)
    return prompt_completions.select("prompt_id", "word", "pair_cnt", "word_cnt", "pos")
