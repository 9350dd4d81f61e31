"""Building, storing and evaluating next-word models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexmill.functions import formats
from lexmill.jobs import prediction
from lexmill.operators import language_model, model_evaluation, ngrams, smoothing
from lexmill.plans import inputs
from lexmill.sources import text_files
from lexmill.sources.landing import export_text
from lexmill.sources.model_store import ModelStore, write_model_store
from lexmill.sources.scratch import scratch_folder
from lexmill.sources.tables import read_table, table_path


def _copy_store(spark: SparkSession, data_dir: str) -> str:
    store_dir = scratch_folder(spark)
    prediction.import_store(spark, table_path(data_dir, "model_cells"), store_dir)
    return store_dir


def next_word_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and next-word probabilities for the frequent n-grams in the books."""
    counts = ngrams.count_ngrams(inputs.books(spark, data_dir))
    return language_model.next_word_probabilities(ngrams.prune_counts(counts))


def top_next_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent next words per context in the stored counts."""
    counts = ngrams.prune_counts(inputs.stored_counts(spark, data_dir))
    return language_model.top_next_words(language_model.next_word_probabilities(counts))


def book_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next-word model from the books."""
    return language_model.language_model(inputs.books(spark, data_dir))


def short_book_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 4-gram model from the books, with up to six predictions per context."""
    return language_model.language_model_4gram(inputs.books(spark, data_dir))


def models_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a separate model for each document language."""
    documents = read_table(spark, data_dir, "documents").select("lang", "text").dropna()
    return language_model.language_model(ngrams.explode_lines(documents), by=["lang"])


def stored_book_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the book text files, writing count files and then a new store."""
    books_dir = export_text(spark, data_dir, "book_lines")
    return prediction.train_model(
        spark, books_dir, scratch_folder(spark), scratch_folder(spark)
    )


def model_from_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model from previous runs' count files and write it to a new store."""
    counts_dir = export_text(spark, data_dir, "count_lines")
    return prediction.build_model(
        spark, counts_dir, scratch_folder(spark), on_malformed="drop"
    )


def short_model_from_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 4-gram model from previous runs' count files and write it to a new store."""
    counts_dir = export_text(spark, data_dir, "count_lines")
    store_dir = scratch_folder(spark)
    return prediction.build_short_model(
        spark, counts_dir, store_dir, on_malformed="drop"
    )


def staged_and_loaded_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the 4-gram model as text and bulk-load it into a new store."""
    counts_dir = export_text(spark, data_dir, "count_lines")
    return prediction.stage_and_load_model(
        spark,
        counts_dir,
        scratch_folder(spark),
        scratch_folder(spark),
        on_malformed="drop",
    ).drop("build_no")


def model_through_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a model from the stored counts and round-trip it through text files."""
    model_dir = scratch_folder(spark)
    model = language_model.model_from_counts(inputs.stored_counts(spark, data_dir))
    text_files.write_model_text(model, model_dir)
    cells = text_files.read_model_text(
        spark, model_dir, line_format=formats.TRUSTED_MODEL_CELLS
    )
    return cells.drop("build_no")


def model_through_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a model from the stored counts and round-trip it through a new store as build 1."""
    store_dir = scratch_folder(spark)
    model = language_model.model_from_counts(inputs.stored_counts(spark, data_dir))
    write_model_store(model, store_dir, build_no=1)
    return ModelStore(spark, store_dir).read()


def staged_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cells of the staged builds from their text files."""
    return text_files.read_model_text(
        spark, export_text(spark, data_dir, "staged_lines"), "drop"
    )


def staged_cells_in_new_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the staged builds into an empty store."""
    staging_dir = export_text(spark, data_dir, "staged_lines")
    store_dir = scratch_folder(spark)
    return prediction.bulk_load_model(
        spark, staging_dir, store_dir, on_malformed="drop"
    )


def store_after_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the staged builds into a copy of the store."""
    staging_dir = export_text(spark, data_dir, "staged_lines")
    store_dir = _copy_store(spark, data_dir)
    return prediction.bulk_load_model(
        spark, staging_dir, store_dir, on_malformed="drop"
    )


def store_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the book model into a copy of the store and report each cell's upsert status."""
    books_dir = export_text(spark, data_dir, "book_lines")
    return prediction.upsert_model(spark, books_dir, _copy_store(spark, data_dir))


def compacted_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the store, keeping the latest version of each cell."""
    return prediction.compact_store(spark, _copy_store(spark, data_dir))


def latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each stored cell."""
    return inputs.load_current_model(spark, data_dir)


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model as one sparse row per context."""
    return language_model.pack_model_rows(inputs.load_current_model(spark, data_dir))


def _load_split_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_evaluation.flag_holdout_lines(inputs.books(spark, data_dir))


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-word accuracy on held-out lines, by context length."""
    return model_evaluation.compute_holdout_accuracy(_load_split_books(spark, data_dir))


def book_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the perplexity of a smoothed bigram model on each book's held-out lines."""
    return model_evaluation.compute_book_perplexity(_load_split_books(spark, data_dir))


def kneser_ney_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trigram model from the books with Kneser-Ney smoothing."""
    return smoothing.kneser_ney_model(inputs.books(spark, data_dir))


def interpolation_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the n-gram interpolation weights that maximize held-out likelihood."""
    return smoothing.interpolation_weights(_load_split_books(spark, data_dir))
