"""Streams that incrementally update phrase counts, the next-word model and prompt answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from lexmill.functions import formats, text
from lexmill.operators import ngrams, suggestions
from lexmill.operators.language_model import model_from_counts
from lexmill.operators.partitioning import skew_join
from lexmill.sources.ledgers import (
    UpsertTable,
    LookupKeys,
    AppendOnlyTable,
    AggregateTable,
)
from lexmill.sources.scratch import materialize
from lexmill.sources.text_files import parse_lines
from lexmill.streaming.base import SeenKeys, TableStream


class PhraseCountStream(TableStream):
    """Maintains ``(phrase, n, cnt, first_loaded_at)`` as book lines arrive.

    Each batch appends partial counts, which the table sums.
    """

    inputs = ("book_lines",)

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.counts = AggregateTable(
            spark,
            f"{base_dir}/counts",
            "phrase string, cnt bigint, first_loaded_at timestamp",
            {"cnt": F.sum, "first_loaded_at": F.min},
        )

    def changes(self, book_lines: DataFrame) -> DataFrame:
        return book_lines.select("line", "loaded_at")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumns({"cnt": lit(1), "first_loaded_at": col("loaded_at")})
        counts = ngrams.aggregate_phrases(
            lines, {"cnt": "sum", "first_loaded_at": "min"}
        )
        self.counts.commit_batch(
            batch_id, lambda: counts.sortWithinPartitions("phrase")
        )

    def result(self) -> DataFrame:
        ngram_order = text.phrase_order("phrase").alias("n")
        counts = ngrams.group_stored_phrases(self.counts.changes()).agg(
            F.sum("cnt").alias("cnt"), F.min("first_loaded_at").alias("first_loaded_at")
        )
        pruned_counts = ngrams.prune_counts(counts)
        return pruned_counts.select("phrase", ngram_order, "cnt", "first_loaded_at")


class ModelStream(TableStream):
    """Maintains the model, ``(context, word, probability, pos)``, as count lines arrive.

    Only the contexts affected by a batch are rebuilt, and only changed rows are written. Each count
    is stored under both contexts that need it: the full phrase and its prefix (leading words).
    """

    inputs = ("count_lines",)

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.lines = SeenKeys(spark, f"{base_dir}/lines", "run_id bigint, line string")
        self.counts = AggregateTable(
            spark,
            f"{base_dir}/counts",
            "context string, phrase string, cnt bigint",
            {"cnt": F.sum},
            sorted_by="context",
        )
        self.model = UpsertTable(
            spark,
            f"{base_dir}/model",
            "context string, word string, probability double, pos int",
            ["context", "word"],
            sorted_by="context",
        )

    def changes(self, count_lines: DataFrame) -> DataFrame:
        return count_lines.filter(formats.PHRASE_COUNTS.is_valid())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        phrase = col("phrase")
        contexts = array(phrase, when(phrase.contains(" "), text.leading_words(phrase)))
        with self.lines.unseen(batch, batch_id) as lines:
            counts = parse_lines(lines, formats.PHRASE_COUNTS, "drop")
            counts = counts.withColumn("context", explode(contexts)).dropna(
                subset="context"
            )
            self.counts.commit_batch(batch_id, lambda: counts)
            self.model.commit_batch(batch_id, lambda: self._changed_cells(counts))

    def _changed_cells(self, new_counts: DataFrame) -> DataFrame:
        affected_keys = LookupKeys(new_counts.select("context"))
        counts = self.counts.read(affected_keys).drop("context").distinct()
        rebuilt_model = affected_keys.select(model_from_counts(counts))
        return self.model.difference(self.model.read(affected_keys), rebuilt_model)

    def result(self) -> DataFrame:
        return self.model.read()


class AnswerStream(TableStream):
    """Appends one ``(prompt_id, status, suggestions)`` row per prompt, using a static model."""

    inputs = ("prompt_log",)

    def __init__(self, spark: SparkSession, base_dir: str, model: DataFrame) -> None:
        super().__init__(spark, base_dir)
        lookup = suggestions.suggestion_lists(model)
        self._lists = materialize(
            lookup.withColumn("suggestions", col("suggestions.label"))
        )
        self.prompts = SeenKeys(spark, f"{base_dir}/prompts", "prompt_id bigint")
        self.answers = AppendOnlyTable(
            spark,
            f"{base_dir}/answers",
            "prompt_id bigint, status string, suggestions array<string>",
        )

    def changes(self, prompts: DataFrame) -> DataFrame:
        return suggestions.classify_prompts(prompts, suggestions.BOX_MIN_LENGTH)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        status = (
            when(col("context").isNull(), "rejected")
            .when(col("suggestions").isNull(), "miss")
            .otherwise("hit")
        )
        columns = {"status": status, "suggestions": coalesce("suggestions", array())}
        with self.prompts.unseen(batch, batch_id) as prompts:
            self.answers.commit_batch(
                batch_id,
                lambda: skew_join(prompts, self._lists, "context", "left").withColumns(
                    columns
                ),
            )

    def result(self) -> DataFrame:
        return self.answers.read()
