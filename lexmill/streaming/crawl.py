"""Streams that incrementally update the search index and the link table during a crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct

from lexmill.functions import formats
from lexmill.operators.graph import arc_degrees, with_reverse_arcs
from lexmill.operators.partitioning import union_all
from lexmill.operators.ranking import top_k_per_group
from lexmill.operators.relevance import extract_term_positions
from lexmill.sources.ledgers import UpsertTable, LookupKeys, AggregateTable
from lexmill.sources.scratch import materialize
from lexmill.sources.text_files import parse_lines
from lexmill.streaming.base import SeenKeys, TableStream


class IndexStream(TableStream):
    """Maintains ``(term, title, tf, record_id)`` for the latest revision of each title."""

    inputs = ("article_lines",)

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.revisions = AggregateTable(
            spark,
            f"{base_dir}/revisions",
            "title string, revision struct<fetched_at timestamp, record_id bigint>",
            {"revision": F.max},
            sorted_by="title",
        )
        self.index = UpsertTable(
            spark,
            f"{base_dir}/index",
            "term string, title string, tf bigint, record_id bigint",
            ["term", "title"],
            sorted_by="title",
        )

    def changes(self, article_lines: DataFrame) -> DataFrame:
        articles = parse_lines(article_lines, formats.ARTICLES, "drop")
        return articles.withColumn("revision", struct("fetched_at", "record_id"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        latest_articles = materialize(
            top_k_per_group(batch, ["title"], [desc("revision")], 1)
        )
        self.revisions.commit_batch(batch_id, lambda: latest_articles)
        self.index.commit_batch(
            batch_id, lambda: self._changed_entries(latest_articles)
        )

    def _changed_entries(self, articles: DataFrame) -> DataFrame:
        revisions = self.revisions.read(LookupKeys(articles.select("title")))
        current = articles.join(revisions, ["title", "revision"], "semi")
        occurrences = extract_term_positions(current, "title", "record_id").dropna(
            subset="term"
        )
        entries = occurrences.groupBy("term", "title", "record_id").agg(
            count("*").alias("tf")
        )
        return self.index.difference(
            self.index.read(LookupKeys(current.select("title"))), entries
        )

    def result(self) -> DataFrame:
        return self.index.read()


class LinkStream(TableStream):
    """Maintains the distinct edges and ``(vertex, out_degree, in_degree, first_seen_at)``."""

    inputs = ("arc_lines",)

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.arcs = SeenKeys(spark, f"{base_dir}/arcs", "src string, dst string")
        self.degrees = AggregateTable(
            spark,
            f"{base_dir}/degrees",
            "vertex string, out_degree bigint, in_degree bigint, first_seen_at timestamp",
            {"out_degree": F.sum, "in_degree": F.sum, "first_seen_at": F.min},
        )

    def changes(self, arc_lines: DataFrame) -> DataFrame:
        return parse_lines(arc_lines, formats.ARCS, "drop")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        by_vertex = with_reverse_arcs(batch, "crawled_at").groupBy(
            col("src").alias("vertex")
        )
        first_seen = by_vertex.agg(F.min("crawled_at").alias("first_seen_at"))
        with self.arcs.unseen(batch.select("src", "dst"), batch_id) as edges:
            self.degrees.commit_batch(
                batch_id, lambda: union_all(arc_degrees(edges), first_seen)
            )

    def result(self) -> DataFrame:
        return self.degrees.read()
