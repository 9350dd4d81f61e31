"""Jobs that count n-grams in books, build and store a next-word model, and serve suggestions.

Each stage records its input fingerprint and settings. Rerunning a job skips the stages that already
completed with the same fingerprint and settings, and recomputes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lexmill.functions import formats, text
from lexmill.operators import ngrams, suggestions
from lexmill.operators.language_model import (
    SHORT_MAX_ORDER,
    SHORT_TOP_N,
    TOP_N,
    language_model,
    model_from_counts,
)
from lexmill.operators.ngrams import MAX_ORDER, THRESHOLD
from lexmill.sources import text_files
from lexmill.sources.editions import (
    Version,
    VersionStore,
    fingerprint_content,
    fingerprint_inputs,
)
from lexmill.sources.ledgers import AggregateTable
from lexmill.sources.model_store import ModelStore, read_model
from lexmill.sources.scratch import materialize
from lexmill.sources.tables import read_with_schema
from lexmill.sources.text_files import OnMalformed


def _read_total_counts(
    spark: SparkSession, counts_dir: str, on_malformed: OnMalformed
) -> DataFrame:
    """Read ``(phrase, n, cnt)`` summed across runs, skipping the shuffle if already merged."""
    version = VersionStore(spark, counts_dir).current_if(is_merged=True)
    if version:
        counts = text_files.read_pairs(spark, version.path, "phrase", "cnt", "bigint")
    else:
        run_counts = text_files.read_ngram_counts(spark, counts_dir, on_malformed)
        counts = run_counts.groupBy("phrase").agg(F.sum("cnt").alias("cnt"))
    return counts.select("phrase", text.phrase_order("phrase").alias("n"), "cnt")


def count_phrases(
    spark: SparkSession,
    books_dir: str,
    counts_dir: str,
    *,
    max_order: int = MAX_ORDER,
    compression: str = "none",
) -> DataFrame:
    """Count the n-grams in a directory of text files and write sorted count files."""

    def write_counts(version: Version) -> None:
        counts = ngrams.count_ngrams(text_files.read_lines(spark, books_dir), max_order)
        text_files.write_ngram_counts(counts, version.path, compression)

    VersionStore(spark, counts_dir).publish_once(
        write_counts,
        books=fingerprint_inputs(spark, books_dir),
        max_order=max_order,
        is_merged=True,
    )
    return _read_total_counts(spark, counts_dir, "fail")


def merge_count_runs(
    spark: SparkSession,
    runs_dir: str,
    counts_dir: str,
    *,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Merge the count files from multiple runs into one set of count files."""
    merged = ngrams.merge_runs(
        text_files.read_ngram_counts(spark, runs_dir, on_malformed)
    )
    merged = materialize(merged)
    VersionStore(spark, counts_dir).publish(
        lambda version: text_files.write_ngram_counts(merged, version.path),
        is_merged=True,
    )
    return merged


def _counts_table(spark: SparkSession, table_dir: str) -> AggregateTable:
    return AggregateTable(spark, table_dir, "phrase string, cnt bigint", {"cnt": F.sum})


def import_counts(
    spark: SparkSession,
    counts_dir: str,
    table_dir: str,
    *,
    on_malformed: OnMalformed = "fail",
) -> None:
    """Import count files into a counts table idempotently, keyed by their content fingerprint."""
    _counts_table(spark, table_dir).commit(
        f"counts {fingerprint_content(text_files.read_lines(spark, counts_dir, 'run_id'))}",
        lambda: _read_total_counts(spark, counts_dir, on_malformed),
    )


def add_delivery(
    spark: SparkSession,
    books_dir: str,
    table_dir: str,
    *,
    delivery: str | None = None,
    threshold: int = THRESHOLD,
    max_order: int = MAX_ORDER,
) -> DataFrame:
    """Ingest a batch of books into a counts table and return the n-grams above the threshold.

    The idempotency key is ``delivery``, or the content fingerprint if no name is given.
    """
    table = _counts_table(spark, table_dir)

    def compute_sorted_counts() -> DataFrame:
        counts = ngrams.count_ngrams(text_files.read_lines(spark, books_dir), max_order)
        return counts.sortWithinPartitions("phrase")

    commit = table.commit(
        f"books {delivery or fingerprint_content(text_files.read_lines(spark, books_dir))}",
        compute_sorted_counts,
    )
    table.merge_small_commits()
    added_count = F.sum(
        when(col("commit_no") == commit.number, col("cnt")).otherwise(0)
    )
    totals = (
        ngrams.group_stored_phrases(table.changes(up_to=commit.number))
        .agg(
            (F.sum("cnt") - added_count).alias("old_cnt"),
            added_count.alias("added_cnt"),
        )
        .withColumn("cnt", col("old_cnt") + col("added_cnt"))
    )
    return ngrams.prune_counts(totals.drop("head"), threshold)


def build_model(
    spark: SparkSession,
    counts_dir: str,
    store_dir: str,
    *,
    top_n: int = TOP_N,
    threshold: int = THRESHOLD,
    max_order: int | None = None,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Build the next-word model from count files, replacing all builds in the store."""
    store = ModelStore(spark, store_dir)
    build = store.add_build(
        f"counts {fingerprint_inputs(spark, counts_dir)} {threshold=} {top_n=} {max_order=}",
        lambda: model_from_counts(
            _read_total_counts(spark, counts_dir, on_malformed),
            threshold,
            top_n,
            max_order,
        ),
        afresh=True,
    )
    return store.cells_of(build)


def build_short_model(
    spark: SparkSession,
    counts_dir: str,
    store_dir: str,
    *,
    top_n: int = SHORT_TOP_N,
    threshold: int = THRESHOLD,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Build and store a model from count files, limiting contexts to three words."""
    return build_model(
        spark,
        counts_dir,
        store_dir,
        top_n=top_n,
        threshold=threshold,
        max_order=SHORT_MAX_ORDER,
        on_malformed=on_malformed,
    )


def bulk_load_model(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str,
    *,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Bulk load staged model text into a store as sorted files and return its latest cells.

    Files in partitions such as ``build_no=7`` belong to that build; the rest go to the next build.
    """
    store = ModelStore(spark, store_dir)
    cells = text_files.read_model_text(spark, staging_dir, on_malformed)
    versioned_cells = cells.fillna({"build_no": store.next_build_no()})
    store.load(f"staged {fingerprint_inputs(spark, staging_dir)}", versioned_cells)
    return store.read()


def stage_and_load_model(
    spark: SparkSession,
    counts_dir: str,
    staging_dir: str,
    store_dir: str,
    *,
    top_n: int = SHORT_TOP_N,
    threshold: int = THRESHOLD,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Build the short-context model, stage it as text, and overwrite the store with it."""

    def write_staged_model(version: Version) -> None:
        counts = _read_total_counts(spark, counts_dir, on_malformed)
        model = model_from_counts(counts, threshold, top_n, SHORT_MAX_ORDER)
        text_files.write_model_text(model, version.path)

    VersionStore(spark, staging_dir).publish_once(
        write_staged_model,
        counts=fingerprint_inputs(spark, counts_dir),
        threshold=threshold,
        top_n=top_n,
    )
    store = ModelStore(spark, store_dir)
    cells = text_files.read_model_text(
        spark, staging_dir, "fail", formats.TRUSTED_MODEL_CELLS
    )
    first_build = cells.withColumn("build_no", lit(1))
    store.load(
        f"staged {fingerprint_inputs(spark, staging_dir)}", first_build, afresh=True
    )
    return store.read()


def train_model(
    spark: SparkSession,
    books_dir: str,
    counts_dir: str,
    store_dir: str,
    *,
    top_n: int = TOP_N,
    threshold: int = THRESHOLD,
    max_order: int = MAX_ORDER,
) -> DataFrame:
    """Write gzipped n-gram counts for the books, then build and store the model."""
    count_phrases(spark, books_dir, counts_dir, max_order=max_order, compression="gzip")
    return build_model(spark, counts_dir, store_dir, top_n=top_n, threshold=threshold)


def upsert_model(
    spark: SparkSession,
    books_dir: str,
    store_dir: str,
    *,
    top_n: int = TOP_N,
    threshold: int = THRESHOLD,
    max_order: int = MAX_ORDER,
) -> DataFrame:
    """Upsert a model built directly from books into a store and report the changes per cell."""
    store = ModelStore(spark, store_dir)
    build = store.add_build(
        f"books {fingerprint_inputs(spark, books_dir)} {threshold=} {top_n=} {max_order=}",
        lambda: language_model(
            text_files.read_lines(spark, books_dir), threshold, top_n, max_order
        ),
    )
    return store.build_report(build)


def import_store(spark: SparkSession, cells_table: str, store_dir: str) -> None:
    """Import a Parquet table of versioned cells into a store idempotently."""
    cells = read_with_schema(spark, cells_table, "model_cells")
    ModelStore(spark, store_dir).load(
        f"cells {fingerprint_inputs(spark, cells_table)}", cells
    )


def compact_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compact a store, keeping only the latest value of each cell."""
    return ModelStore(spark, store_dir).compact()


def suggest(spark: SparkSession, store_dir: str, prompt: str) -> DataFrame:
    """Look up ranked next-word suggestions for one prompt."""
    return suggestions.suggest(read_model(spark, store_dir), prompt).orderBy("pos")


def answer_prompts(
    spark: SparkSession, store_dir: str, prompts_table: str, *, min_length: int = 0
) -> DataFrame:
    """Look up ranked next-word suggestions for a Parquet table of prompts."""
    prompts = read_with_schema(spark, prompts_table, "prompt_log")
    return suggestions.autocomplete(read_model(spark, store_dir), prompts, min_length)


def text_to_suggestions(
    spark: SparkSession,
    books_dir: str,
    prompts_table: str,
    work_dir: str,
    *,
    top_n: int = TOP_N,
    threshold: int = THRESHOLD,
    min_length: int = suggestions.BOX_MIN_LENGTH,
) -> DataFrame:
    """Run the full pipeline, writing to the ``counts``, ``store`` and ``answers`` subdirectories."""
    store_dir = f"{work_dir}/store"
    train_model(
        spark,
        books_dir,
        f"{work_dir}/counts",
        store_dir,
        top_n=top_n,
        threshold=threshold,
    )
    output_store = VersionStore(spark, f"{work_dir}/answers")
    metadata = {
        "inputs": fingerprint_inputs(spark, store_dir, prompts_table),
        "min_length": min_length,
    }
    version = output_store.current_if(**metadata) or output_store.publish_table(
        answer_prompts(spark, store_dir, prompts_table, min_length=min_length),
        **metadata,
    )
    return output_store.read_table(version)
