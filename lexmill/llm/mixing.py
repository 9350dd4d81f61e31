"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source upsampled to 1.4 times its word count contributes one guaranteed copy of every document,
plus a sample for the remainder. Documents are ranked by their random odds divided by their
inclusion odds, and selected in that order until the sample reaches its target word count.

Only sizes and ranks are shuffled. They yield one cutoff per source, which is then applied row by
row. Skewed sources are sorted in slices, and there is no limit on the number of sources.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    nanvl,
    nvl,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from lexmill.llm.columns import (
    null_to_empty,
    unique_column_name,
    with_struct_fields,
    word_count,
)
from lexmill.operators.partitioning import skew_join
from lexmill.operators.ranking import add_running_sums
from lexmill.sources.scratch import materialize, materialize_with_metrics

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. Unlisted and null sources get ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = map_from_arrays(
            lit(list(weights)), lit(list(map(float, weights.values())))
        )
        return sources.withColumn(
            "weight", nvl(weight_map[col("source")], lit(default))
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted by name, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_running_sums(
            sources, [], [asc_nulls_last("source")], place=lit(1)
        )
        index = ((col("place") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", lit(list(map(float, weights)))[index]
        ).drop("place")

    return add_weights


def prefer_longer(size: Column) -> Column:
    """Return a preference that favours full documents over fragments; 0.5 at 100 words."""
    return size / (size + 100)


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    A budget of ``total_share`` times the corpus word count is split across sources by weight, with
    each source capped at ``max_copies`` copies.

    ``preference`` maps a document's size, or any of its columns, to a value from 0 to 1. Higher
    values make the document more likely to be sampled from its source.
    """

    weights: Weights
    total_share: float = 1.0
    max_copies: int = 2
    preference: Callable[[Column], Column] = prefer_longer
    seed: int = 0


def _sampling_attributes(config: MixConfig) -> Column:
    """Build a struct of a row's stratum, word count and deterministic random draw.

    The source is wrapped in a struct to make it a null-safe join key.
    """
    digest = xxhash64(lit(config.seed), "doc_id", null_to_empty("text"))
    return struct(
        struct("source").alias("stratum"),
        word_count("text").alias("size"),
        shiftrightunsigned(digest, 12).alias("draw"),
    )


def _clamped_preference(config: MixConfig, size: Column) -> Column:
    preference = nanvl(nvl(config.preference(size).cast("double"), lit(0.5)), lit(0.5))
    return greatest(least(preference, lit(1.0)), lit(0.0))


def compute_source_targets(
    sources: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Add ``target`` from ``source_size`` and ``weight``, redistributing any excess over a cap.

    Uses water-filling: each target is the minimum of its cap and a common level times its weight.
    Each source yields a candidate level by assuming that all sources sorted before it are capped.
    Wrong assumptions underestimate the level, so the maximum candidate is the correct one.
    """
    cap = col("source_size").cast("double") * max_copies
    weight = col("weight")
    sources, totals = materialize_with_metrics(
        sources, size=F.sum("source_size"), weight=F.sum(weight)
    )
    weighted = sources.filter(weight > 0).withColumn("full_at", cap / weight)
    weighted = add_running_sums(
        weighted, [], ["full_at", "source"], caps=cap, weights=weight
    )
    remaining_words = total_share * (totals["size"] or 0) - (col("caps") - cap)
    remaining_weight = greatest(
        (totals["weight"] or 0) - (col("weights") - weight), weight
    )
    level = weighted.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    return sources.withColumn("target", least(cap, level * weight))


def _pareto_rank() -> Column:
    """Compute the Pareto rank: random odds divided by inclusion odds.

    Inclusion probabilities start from the source's sampling rate and are biased towards preferred
    documents. They stay between 0 and 1, and the expected word count equals the sample size.
    """
    rate = col("sample_rate")
    inclusion_prob = rate + least(rate, 1 - rate) * (
        col("preference") - col("mean_preference")
    )
    uniform = (col("draw") + 0.5) / 2**52
    rank = try_divide(uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob)
    return nvl(rank, lit(float("inf")))


def _build_sampling_plans(doc_attrs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, guaranteed copy count and sampling rank cutoff."""
    mean_preference = try_divide(F.sum(col("preference") * col("size")), F.sum("size"))
    sources = doc_attrs.groupBy("stratum").agg(
        F.sum("size").alias("source_size"),
        count("*").alias("n_rows"),
        F.round(nvl(mean_preference, lit(0.5)), 6).alias("mean_preference"),
    )
    sources = config.weights(
        materialize(sources.withColumn("source", col("stratum.source")))
    )
    rate = nvl(try_divide("target", "source_size"), lit(0.0))
    plans = compute_source_targets(
        sources, config.total_share, config.max_copies
    ).withColumns({"certain": floor(rate), "sample_rate": rate - floor(rate)})
    sampled = plans.filter(col("sample_rate") > 0)
    ranked = skew_join(doc_attrs, sampled, "stratum", load=sampled, weight="n_rows")
    sample_size = (col("sample_rate") * col("source_size")).alias("sample_size")
    ranked = ranked.groupBy("stratum", sample_size, _pareto_rank().alias("rank"))
    ranked = materialize(ranked.agg(F.sum("size").alias("size")))
    ranked = add_running_sums(ranked, ["stratum"], ["rank"], reached=col("size"))
    reduces_error = col("reached") - col("size") / 2 < col("sample_size")
    cutoffs = (
        ranked.filter(reduces_error)
        .groupBy("stratum")
        .agg(F.max("rank").alias("last_rank"))
    )
    return materialize(plans.join(cutoffs, "stratum", "left"))


def _with_allocation(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each input row as a ``row`` struct, with its allocation in a ``share`` struct."""
    temp_col = unique_column_name(docs, "traits")
    attrs = col(temp_col)
    rows = docs.select("*", _sampling_attributes(config).alias(temp_col)).select(
        struct("*").dropFields(temp_col).alias("row"),
        *(attrs[field].alias(field) for field in ("stratum", "size", "draw")),
        _clamped_preference(config, attrs["size"]).alias("preference"),
    )
    plans = _build_sampling_plans(materialize(rows.drop("row")), config)
    is_sampled = nvl(_pareto_rank() <= col("last_rank"), lit(False))
    copies = (col("certain") + is_sampled.cast("int")).cast("int").alias("copies")
    joined = skew_join(rows, plans, "stratum", load=plans, weight="n_rows")
    return joined.select(
        "row", struct("size", "source_size", "target", copies).alias("share")
    )


def allocate_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to ``(doc_id, text, source)`` rows.

    Each source ends up within half a document of its target. Ranks are derived from ids and texts,
    so results are deterministic regardless of partitioning and duplicate rows get the same
    allocation. Null is treated as its own source. Sources with no words or no weight get no copies.
    """
    temp_col = unique_column_name(docs, "share")
    unpacked = _with_allocation(docs, config).select(
        "row.*", col("share").alias(temp_col)
    )
    return with_struct_fields(unpacked, col(temp_col)).drop(temp_col)


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row by its copy count from :func:`allocate_copies`, adding ``copy_no``."""
    temp_col = unique_column_name(docs, "copy")
    copy_numbers = F.slice(
        lit(list(range(1, config.max_copies + 1))), 1, col("share.copies")
    )
    exploded = _with_allocation(docs, config).select(
        "row.*", explode(copy_numbers).alias(temp_col)
    )
    return exploded.withColumn("copy_no", col(temp_col)).drop(temp_col)
