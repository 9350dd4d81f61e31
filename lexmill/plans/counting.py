"""Plans for tokenization, n-gram counting and corpus statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexmill.jobs import prediction, validation
from lexmill.operators import corpus_statistics, ngrams
from lexmill.plans import inputs
from lexmill.sources import text_files
from lexmill.sources.landing import export_text
from lexmill.sources.scratch import scratch_folder


def validated_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw lines into valid and quarantined records, and return counts per table."""
    return validation.validate_inputs(spark, data_dir, scratch_folder(spark))


def lines_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the book lines from text files."""
    return text_files.read_lines(spark, export_text(spark, data_dir, "book_lines"))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line into words."""
    tokenized = ngrams.tokenize_letters(inputs.books(spark, data_dir))
    return tokenized.select("book_id", "line_no", "tokens")


def phrase_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every n-gram occurrence of one to five words."""
    return ngrams.extract_ngrams(inputs.books(spark, data_dir))


def phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each n-gram in the books."""
    return ngrams.count_ngrams(inputs.books(spark, data_dir))


def phrase_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count n-grams in the books' text files and write the results to count files."""
    books_dir = export_text(spark, data_dir, "book_lines")
    return prediction.count_phrases(spark, books_dir, scratch_folder(spark))


def counts_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each previous run's counts from its text files."""
    return text_files.read_ngram_counts(
        spark, export_text(spark, data_dir, "count_lines"), "drop"
    )


def counts_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored counts to text files and read back the raw lines."""
    output_dir = scratch_folder(spark)
    text_files.write_ngram_counts(inputs.stored_counts(spark, data_dir), output_dir)
    return text_files.read_lines(spark, output_dir)


def merged_count_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the count files from previous runs into one dataset."""
    runs_dir = export_text(spark, data_dir, "count_lines")
    return prediction.merge_count_runs(
        spark, runs_dir, scratch_folder(spark), on_malformed="drop"
    )


def counts_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import previous runs' counts into a table, then incrementally add the books' counts."""
    table_dir = scratch_folder(spark)
    runs_dir = export_text(spark, data_dir, "count_lines")
    prediction.import_counts(spark, runs_dir, table_dir, on_malformed="drop")
    return prediction.add_delivery(
        spark, export_text(spark, data_dir, "book_lines"), table_dir
    )


def frequent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored counts that exceed the pruning threshold."""
    return ngrams.prune_counts(inputs.stored_counts(spark, data_dir))


def short_phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored counts for n-grams of up to four words."""
    return ngrams.limit_order(inputs.stored_counts(spark, data_dir), 4)


def continuation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored counts with each n-gram split into context and next word."""
    return ngrams.split_context(inputs.stored_counts(spark, data_dir))


def word_frequency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the books' full vocabulary by frequency, with cumulative text coverage."""
    return corpus_statistics.word_frequency_ranks(inputs.books(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model size and text coverage at several pruning thresholds."""
    return corpus_statistics.threshold_sweep(
        ngrams.count_ngrams_by_head(inputs.books(spark, data_dir))
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bigrams by pointwise mutual information (PMI)."""
    return corpus_statistics.collocations(inputs.books(spark, data_dir))


def book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's top ten words and short phrases by TF-IDF."""
    return corpus_statistics.book_keywords(inputs.books(spark, data_dir))
