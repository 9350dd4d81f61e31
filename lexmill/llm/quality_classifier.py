"""Classify document quality by weighted k-nearest-neighbours voting over labelled documents.

Texts are converted to TF-IDF vectors over hashed words and word shapes, then reduced to a few
latent dimensions by truncated SVD (Deerwester et al., 1990). The labelled vectors are broadcast for
an exact, brute-force neighbour search that runs in blocks. No text is shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from lexmill.llm.columns import unique_column_name
from lexmill.llm.labelled import labelled_sample, resolve_majority_labels
from lexmill.llm.texts import (
    join_strings,
    limit_arrow_batches,
    map_slices,
    lengths_to_offsets,
    ranges,
    iter_slices,
    split_words,
    to_utf8_bytes,
)

MAX_EXAMPLES = 8192
N_DIMENSIONS = 48
N_NEIGHBOURS = 9
MIN_SCORE = 0.3

N_WORD_TERMS, N_SHAPE_TERMS = 1024, 1024
N_TERMS = N_WORD_TERMS + N_SHAPE_TERMS

# Votes are weighted by similarity to this power, so a few close neighbours outweigh distant ones.
VOTE_POWER = 4

# Number of texts vectorized and compared at a time; keeps each dense matrix to a few MB.
_BLOCK_ROWS = 128
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_byte_classes() -> np.ndarray:
    """Map bytes to lowercase, uppercase and digit classes, plus one class per punctuation mark."""
    byte_classes = np.arange(256, dtype=np.uint64)
    byte_classes[128:] = ord("a")
    for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        byte_classes[list(chars.encode())] = ord(chars[0])
    return byte_classes


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> 29)) * _HASH_MULTIPLIER >> 32


def term_counts(texts: pa.BinaryArray) -> np.ndarray:
    """Return one row of hashed term counts per text. Each word adds a word term and a shape term.

    A shape encodes the character classes of the first and last bytes, a bucketed length and whether
    the word repeats the previous one.
    """
    words = split_words(texts, lowercase=False)
    data = np.frombuffer(join_strings(words.distinct), np.uint8)
    lengths = pc.binary_length(words.distinct).to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    byte_classes = _build_byte_classes()
    positions = ranges(np.zeros_like(starts), lengths).astype(np.uint64)
    word_hashes = np.add.reduceat(_mix_hash(positions << 8 | data), starts)
    length_buckets = np.minimum(lengths // 2, 5).astype(np.uint64)
    shapes = (
        byte_classes[data[starts]] << 24
        | byte_classes[data[starts + lengths - 1]] << 16
        | length_buckets << 8
    )

    word_terms = (word_hashes % N_WORD_TERMS).astype(np.int16)
    shape_terms = (
        _mix_hash(np.column_stack([shapes, shapes + 1])) % N_SHAPE_TERMS + N_WORD_TERMS
    )
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    row_offsets = words.owners * N_TERMS
    size = len(texts) * N_TERMS
    counts = np.bincount(row_offsets + word_terms[words.codes], minlength=size)
    shape_indices = row_offsets + shape_terms.astype(np.int16).take(
        2 * words.codes + is_repeat
    )
    counts += np.bincount(shape_indices, minlength=size)
    return counts.astype(np.float32).reshape(len(texts), N_TERMS)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix /= np.maximum(np.sqrt(np.einsum("rc,rc->r", matrix, matrix)), 1e-12)[:, None]
    return matrix


def _apply_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute L2-normalized TF-IDF rows in place. Square-root TF keeps them length-invariant."""
    return _normalize_rows(np.multiply(np.sqrt(counts, out=counts), idf, out=counts))


class QualityClassifier(NamedTuple):
    """A fitted k-NN model: IDF weights, latent basis, and the examples' unit vectors and labels."""

    idf: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    def embed(self, texts: pa.BinaryArray) -> np.ndarray:
        """Project texts into the latent space. Each vector has unit norm or is zero."""
        return _normalize_rows(_apply_tfidf(term_counts(texts), self.idf) @ self.basis)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the weighted fraction of positive neighbours, including all ties at rank k."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.examples.T
        kth = max(len(self.labels) - self.n_neighbours, 0)
        thresholds = np.partition(similarities, kth, axis=1)[:, kth, None]
        rows, neighbours = np.nonzero(
            similarities >= np.maximum(thresholds - 1e-6, 1e-3)
        )
        votes = similarities[rows, neighbours].astype(np.float64) ** VOTE_POWER
        total_votes = np.bincount(rows, votes, len(vectors))
        positive_votes = np.bincount(
            rows, votes * self.labels[neighbours], len(vectors)
        )
        scores = np.full(len(vectors), self.labels.mean())
        return np.divide(positive_votes, total_votes, out=scores, where=total_votes > 0)

    def scores(self, texts: pa.BinaryArray) -> pa.Array:
        """Return a quality score from 0 to 1 for each text in a block."""
        return pa.array(self.vote(self.embed(texts)))


def _partition_doc_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each term's document frequency. An extra final term holds the document count."""
    frequencies = np.zeros(N_TERMS + 1, np.int64)
    for texts in (
        chunk for batch in batches for chunk in iter_slices(batch[0], _BLOCK_ROWS)
    ):
        frequencies += np.append(
            np.count_nonzero(term_counts(texts), axis=0), len(texts)
        )
    yield pa.record_batch([np.arange(N_TERMS + 1), frequencies], ["term", "n"])


def _compute_idf(docs: DataFrame) -> np.ndarray:
    partial_counts = docs.select(to_utf8_bytes("text")).mapInArrow(
        _partition_doc_frequencies, "term long, n long"
    )
    totals = (
        partial_counts.groupBy("term").sum("n").toArrow().sort_by("term")[1].to_numpy()
    )
    totals = totals if len(totals) else np.zeros(N_TERMS + 1)
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _latent_basis(matrix: np.ndarray, n_dimensions: int) -> np.ndarray:
    """Compute the top right singular vectors using randomized SVD (Halko et al., 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (N_TERMS, n_dimensions + 16), np.float32
    )
    for _ in range(4):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    _, singular_values, components = np.linalg.svd(matrix @ basis, full_matrices=False)
    return basis @ components[singular_values > 1e-4][:n_dimensions].T


def _sparse_counts(texts: pa.BinaryArray) -> pa.ListArray:
    """Return each text's nonzero term counts, packed as ``count * N_TERMS + term``."""
    counts = term_counts(texts)
    rows, terms = np.nonzero(counts)
    entries = counts[rows, terms].astype(np.int64) * N_TERMS + terms
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))), entries
    )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_dimensions: int = N_DIMENSIONS,
    n_neighbours: int = N_NEIGHBOURS,
) -> QualityClassifier:
    """Fit a classifier on ``(doc_id, text)`` and ``(doc_id, label)`` rows.

    IDF weights are computed over all documents. The latent basis and the k-NN examples come from a
    sample of at most ``max_examples`` labelled documents, which bounds the broadcast size.
    """
    limit_arrow_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    idf = _compute_idf(docs)
    entries = map_slices(
        _sparse_counts, to_utf8_bytes("text"), pa.list_(pa.int64()), _BLOCK_ROWS
    )
    sample = labelled_sample(docs, resolve_majority_labels(labels), max_examples)
    example = struct(xxhash64("text").alias("hash"), "label", entries.alias("entries"))
    grouped_by_id = sample.select("doc_id", example.alias("example")).groupBy("doc_id")
    examples = grouped_by_id.agg(F.min("example").alias("example")).select("example.*")
    examples = examples.toArrow().sort_by("hash")

    counts = np.zeros((len(examples), N_TERMS), np.float32)
    for row, packed in zip(counts, examples["entries"]):
        frequencies, terms = np.divmod(packed.values.to_numpy(), N_TERMS)
        row[terms] = frequencies
    matrix = _apply_tfidf(counts, idf)
    basis = _latent_basis(matrix, n_dimensions)
    vectors = _normalize_rows(matrix @ basis)
    return QualityClassifier(
        idf, basis, vectors, examples["label"].to_numpy(), n_neighbours
    )


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, output_col: str = "score"
) -> DataFrame:
    """Add a quality score for each full text, from 0 (low quality) to 1 (high quality).

    A text with no similar examples, such as an empty one, falls back to the fraction of positive
    examples, or to 0.5 if there are no examples at all.
    """
    limit_arrow_batches(docs.sparkSession)
    classifier_bc = docs.sparkSession.sparkContext.broadcast(tuple(classifier))

    def score_batch(texts: pa.BinaryArray) -> pa.Array:
        return QualityClassifier(*classifier_bc.value).scores(texts)

    return docs.withColumn(
        output_col,
        map_slices(score_batch, to_utf8_bytes("text"), pa.float64(), _BLOCK_ROWS),
    )


def drop_low_quality(
    docs: DataFrame, classifier: QualityClassifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, leaving their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        score_quality(docs, classifier, score_col)
        .filter(col(score_col) >= min_score)
        .drop(score_col)
    )
