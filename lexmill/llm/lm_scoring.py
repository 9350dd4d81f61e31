"""Score documents with a causal self-attention language model trained on the corpus itself.

Subwords are grouped into classes of roughly equal frequency. The network predicts the next class,
and that probability is multiplied by the subword's probability within its class (Goodman, 2001), so
the probabilities sum to one without a softmax over the vocabulary.

Training runs for one epoch, split into a few stages. In each stage, every task runs gradient
descent on its own shard from the same initial weights, and Spark averages the resulting weights
(McDonald, Hall and Mann, 2010). Sharding is by content hash, so it is independent of file layout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    xxhash64,
)

from lexmill.llm import attention, subwords
from lexmill.llm.attention import ModelConfig
from lexmill.llm.columns import null_to_empty
from lexmill.llm.texts import map_slices, iter_slices, split_words, to_utf8_bytes
from lexmill.llm.word_counts import (
    LOOKUP_FIELDS,
    N_COMMON_WORDS,
    CommonWords,
    count_words,
)
from lexmill.operators.partitioning import ensure_parallelism
from lexmill.sources.scratch import materialize

# One learning rate per stage; each stage trains on an equal fraction of the documents.
STAGE_LEARNING_RATES = (0.03, 0.015, 0.005)
SHARD_TOKENS = 2_000_000
MAX_SHARDS = 50_000
BATCH_WINDOWS = 160


class LanguageModel(NamedTuple):
    """Network weights, plus each subword's input id, class and within-class log probability."""

    shape: ModelConfig
    inputs: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    weights: attention.Weights

    def windows(self, ids: np.ndarray, lengths: np.ndarray) -> attention.Windows:
        """Build context windows from the texts' concatenated ids, including end tokens."""
        inputs = self.inputs.take(ids)
        classes = self.classes.take(ids)
        return attention.build_windows(
            inputs, classes, lengths, self.inputs[-1], self.shape
        )

    def unpack(self, packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Unpack texts into ids and lengths, appending the end token to each text."""
        return subwords.unpack(packed, end_id=len(self.inputs) - 1)

    def log10_probabilities(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the base-10 log probability of each text."""
        inputs, targets, text_indices = self.windows(ids, lengths)
        passes = (
            attention.ForwardPass(self.weights, *batch)
            for batch in _iter_batches(inputs, targets)
        )
        class_log_probs = np.bincount(
            text_indices, np.concatenate([p.log_likelihoods() for p in passes])
        )
        in_class_log_probs = np.add.reduceat(
            self.log_shares.take(ids), np.cumsum(lengths) - lengths
        )
        return (class_log_probs + in_class_log_probs) / math.log(10)


def _iter_batches(
    inputs: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(inputs), BATCH_WINDOWS):
        yield inputs[start : start + BATCH_WINDOWS], targets[
            start : start + BATCH_WINDOWS
        ]


def init_model(
    counts: np.ndarray,
    is_word_start: np.ndarray,
    config: ModelConfig = ModelConfig(),
    seed: int = 0,
) -> LanguageModel:
    """Initialize a model that predicts subwords from their smoothed unigram counts alone.

    Word-initial subwords are grouped separately when assigning classes. The most frequent subwords
    get a dedicated input id, and the rest share the other half of the input ids.
    """
    probs = counts + max(counts.sum() * 1e-4 / len(counts), 0.01)
    probs /= probs.sum()
    ranks = np.argsort(np.argsort(-probs, kind="stable"))
    n_dedicated = config.n_inputs // 2
    inputs = np.where(
        ranks < n_dedicated,
        ranks,
        n_dedicated + ranks % (config.n_inputs - n_dedicated),
    )

    order = np.lexsort([ranks, is_word_start])
    classes = np.empty(len(counts), np.int16)
    mass = probs[order] ** 0.75
    classes[order] = (np.cumsum(mass) - mass / 2) / mass.sum() * config.n_classes
    class_probs = np.bincount(classes, probs, config.n_classes)
    weights = attention.init_weights(config, class_probs + 1e-12, seed)
    in_class_log_probs = np.log(probs / class_probs[classes])
    return LanguageModel(
        config, inputs.astype(np.uint16), classes, in_class_log_probs, weights
    )


def _count_partition_subwords(
    n_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_ids, np.int64)
    for packed in (chunk for batch in batches for chunk in iter_slices(batch["ids"])):
        counts += np.bincount(subwords.unpack(packed, n_ids - 1)[0], minlength=n_ids)
    yield pa.record_batch([np.flatnonzero(counts), counts[counts > 0]], ["id", "count"])


def _count_subwords(encoded: DataFrame, n_ids: int) -> np.ndarray:
    partial_counts = encoded.select("ids").mapInArrow(
        partial(_count_partition_subwords, n_ids), "id long, count long"
    )
    ids, totals = partial_counts.groupBy("id").sum("count").toArrow().columns
    return np.bincount(ids.to_numpy(), totals.to_numpy(), n_ids)


def _train_shard(
    model: LanguageModel, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train for one pass over a shard and yield one row per weight, with the window count."""
    optimizer = attention.Adam(model.weights, rate)
    n_windows = 0
    for packed in (chunk for batch in batches for chunk in iter_slices(batch["ids"])):
        inputs, targets, _ = model.windows(*model.unpack(packed))
        order = np.random.default_rng(n_windows).permutation(len(inputs))
        for batch in _iter_batches(
            inputs.take(order, axis=0), targets.take(order, axis=0)
        ):
            optimizer.step(attention.ForwardPass(optimizer.weights, *batch).gradients())
        n_windows += len(inputs)
    if n_windows:
        indices = np.arange(len(optimizer.vector))
        columns = [
            indices,
            optimizer.vector.astype(np.float64),
            np.full_like(indices, n_windows),
        ]
        yield pa.record_batch(columns, ["place", "weight", "n_windows"])


def train(
    encoded: DataFrame, is_word_start: np.ndarray, config: ModelConfig = ModelConfig()
) -> LanguageModel:
    """Train on all tokens in a materialized DataFrame of packed ``ids`` and document ``digest``."""
    counts = _count_subwords(encoded, len(is_word_start))
    model = init_model(counts, is_word_start, config)
    n_stages = len(STAGE_LEARNING_RATES)
    n_shards = min(int(counts.sum()) // (n_stages * SHARD_TOKENS) + 1, MAX_SHARDS)
    shard_id = pmod(F.hash("digest"), lit(n_shards))
    weighted_mean = F.sum(col("weight") * col("n_windows")) / F.sum("n_windows")
    for stage, learning_rate in enumerate(STAGE_LEARNING_RATES):
        docs = encoded.select("digest", "ids").filter(
            pmod("digest", lit(n_stages)) == stage
        )
        shards = docs.repartitionById(n_shards, shard_id).sortWithinPartitions("digest")
        schema = "place bigint, weight double, n_windows bigint"
        shard_weights = shards.mapInArrow(
            partial(_train_shard, model, learning_rate), schema
        )
        means = (
            shard_weights.groupBy("place")
            .agg(weighted_mean.alias("mean"))
            .toArrow()
            .sort_by("place")
        )
        if len(means):
            vector = means["mean"].to_numpy().astype(np.float32)
            model = model._replace(weights=attention.unflatten(vector, model.weights))
    return model


def _encode_documents(
    docs: DataFrame, vocabulary: dict[bytes, int], common_words: CommonWords
) -> DataFrame:
    """Tokenize and encode each text once, for reuse in training and in both scores."""
    lookups_bc = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, tuple(common_words))
    )
    fields = pa.struct({**LOOKUP_FIELDS, "ids": pa.binary()})
    encoder_cache: list[subwords.SubwordEncoder] = []

    def encode(texts: pa.BinaryArray) -> pa.StructArray:
        if not encoder_cache:
            encoder_cache.append(subwords.SubwordEncoder(lookups_bc.value[0]))
        words = split_words(texts, lowercase=True)
        columns = [
            *CommonWords(*lookups_bc.value[1]).look_up(words),
            encoder_cache[0].encode(words),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(fields))

    encoded = docs.select(
        "doc_id",
        "held_out",
        monotonically_increasing_id().alias("row_no"),
        xxhash64("doc_id", null_to_empty("text")).alias("digest"),
        map_slices(encode, to_utf8_bytes("text"), fields).alias("encoded"),
    )
    return materialize(encoded.select("*", "encoded.*").drop("encoded"))


def score_documents(
    docs: DataFrame,
    held_out: Column,
    vocabulary_path: str | None = None,
    config: ModelConfig = ModelConfig(),
    n_common_words: int = N_COMMON_WORDS,
) -> DataFrame:
    """Score every ``(doc_id, text)`` row, training on those where ``held_out`` is not true.

    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, n_subwords)``.
    Tokens are the lowercased words plus one end token. Both scores are base-10 log probabilities:
    ``base_score`` from smoothed word counts and ``score`` from the network. An empty text has only
    the end token. Duplicate rows are each counted, and with no training rows all subwords are
    equally likely.
    """
    docs = ensure_parallelism(
        docs.select("doc_id", "text", nvl(held_out, lit(False)).alias("held_out"))
    )
    vocabulary = subwords.read_vocabulary(vocabulary_path)
    counts = count_words(docs.filter(~col("held_out")), n_common_words)
    encoded = _encode_documents(docs, vocabulary, counts.common)
    model = train(
        encoded.filter(~col("held_out")), subwords.word_start_mask(vocabulary), config
    )

    def score_batch(packed: pa.BinaryArray) -> pa.Array:
        return pa.array(model.log10_probabilities(*model.unpack(packed)))

    scored = encoded.withColumns(
        {
            "score": map_slices(score_batch, col("ids"), pa.float64()),
            "n_subwords": (length("ids") / subwords.ID_TYPE.itemsize + 1).cast("long"),
        }
    )
    log_counts = col("log_counts") + nvl("rare_gain", lit(0.0))
    return scored.join(
        counts.rare_word_gains(encoded, "row_no"), "row_no", "left"
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + nvl("n_rare", lit(0))).alias("n_known"),
        lit(counts.n_tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * counts.log_total).alias("base_score"),
        "score",
        "n_subwords",
    )
