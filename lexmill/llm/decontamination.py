"""Detect benchmark contamination in documents using only native Spark operators.

A window is a contiguous sequence of a document's word shingles with the length of a benchmark item.
It matches an item of that length if their SimHash fingerprints are within a Hamming radius and their
weighted shingle overlap meets a threshold. The steps are:

1. Prune windows that cannot match *any* item because too few of their shingles occur in the
   benchmark. This does not affect the results and avoids shuffling clean text.
2. Fingerprint the remaining windows using prefix sums of their shingles' SimHash votes.
3. Look up fingerprints by multi-index hashing (Norouzi, Punjani and Fleet, 2012). Every fingerprint
   within the radius has at least one nearly equal block of bits, so none is missed.
4. Verify each candidate with the exact similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    arrays_zip,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    nvl,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lexmill.llm.columns import LookupTable, bind_once, document_key, null_to_empty
from lexmill.sources.scratch import materialize, materialize_with_metrics

# Weight of a shingle found in at most one item. It drops by one each time the item count doubles.
FULL_WEIGHT = 4

# Window start positions per tile, so no task holds the SimHash votes of an entire long document.
TILE_SHINGLES = 2048

# Benchmark shingles are stored in a Bloom filter of at most 2**20 64-bit words.
_FILTER_BITS = 20
_TILE_KEYS = ["key", "tile"]
_WINDOW_KEYS = [*_TILE_KEYS, "first", "size"]


@dataclass(frozen=True)
class MatchConfig:
    """Match settings. Similarity is the shared shingle weight divided by the larger total weight.

    At a similarity of 0.8, fingerprints differ in 13 bits on average and in at most 19 for 97% of
    pairs; at 0.9, that rises to 99.9% of pairs. Exact quotations always match.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 19
    n_blocks: int = 5

    @property
    def blocks(self) -> list[range]:
        """The bit range of each fingerprint block."""
        bounds = [64 * block // self.n_blocks for block in range(self.n_blocks + 1)]
        return [range(low, high) for low, high in zip(bounds, bounds[1:])]


def _tokenize(text: Column | str) -> Column:
    """Extract lowercase alphanumeric tokens, so matching ignores case, spacing and punctuation."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(r"[\p{L}\p{N}]++"), 0)


def _shingle_hash(pos: Column, n_words: int) -> Column:
    return xxhash64(*(get("words", pos + i) for i in range(n_words)))


def _explode_shingles(df: DataFrame, key: Column, n_words: int) -> DataFrame:
    """Explode ``text`` into one ``(key, words, place, shingle)`` row per shingle."""
    # Spark would inline a plain projection into the filters below and tokenize each text twice.
    tokenized = df.select(
        key.alias("key"), explode(array(_tokenize("text"))).alias("words")
    )
    last = F.size("words") - n_words
    exploded = tokenized.withColumn(
        "place", explode(when(last >= 0, sequence(lit(0), last)))
    )
    return exploded.withColumn("shingle", _shingle_hash(col("place"), n_words))


def _bloom_word_index(shingle: Column) -> Column:
    return shiftrightunsigned(shingle, 64 - _FILTER_BITS)


def _bloom_bit_mask(shingle: Column) -> Column:
    one = lit(1).cast("long")
    shifts = [shiftright(shingle, 6 * i).bitwiseAND(63).cast("int") for i in range(4)]
    bits = [call_function("shiftleft", one, shift) for shift in shifts]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _simhash_votes(weight: Column) -> list[Column]:
    bits = (bit_get("shingle", lit(bit)) for bit in reversed(range(64)))
    return [when(bit == 1, weight).otherwise(-weight) for bit in bits]


def _pack_bits(flags: Column) -> Column:
    """Pack 64 booleans into a long, most significant bit first."""
    return aggregate(
        flags,
        lit(0).cast("long"),
        lambda acc, bit: shiftleft(acc, 1).bitwiseOR(bit.cast("long")),
    )


def _bucket_key(block: range, fingerprint: Column) -> Column:
    """Build a join key from a block's bits, with window size and block offset in the high bits."""
    bits = shiftrightunsigned(fingerprint, block.start).bitwiseAND(2 ** len(block) - 1)
    return shiftleft(col("size").cast("long") * 64 + block.start, 32).bitwiseXOR(bits)


class BenchmarkIndex:
    """Materialized lookup tables for matching windows against ``(item_id, text)`` rows.

    Items with identical tokens are deduplicated, keeping the smallest id. Items shorter than one
    shingle are too short to indicate contamination and never match.
    """

    def __init__(self, items: DataFrame, config: MatchConfig = MatchConfig()) -> None:
        self.matching = config
        texts = items.groupBy(array_join(_tokenize("text"), " ").alias("text"))
        texts = texts.agg(F.min("item_id").alias("item_id"))
        item_key = struct("item_id", xxhash64("text").alias("item"))
        shingles = _explode_shingles(texts, item_key, config.shingle_words).select(
            "key.*", "shingle"
        )
        shingles = materialize(
            shingles.groupBy(*shingles.columns).agg(count("*").alias("n_in_item"))
        )

        weight = greatest(FULL_WEIGHT - floor(log2(count("*") + 0.5)), lit(1))
        self.weights = LookupTable(
            shingles.groupBy("shingle").agg(weight.cast("int").alias("weight"))
        )
        self.bags = LookupTable(shingles.drop("item_id"))

        tf_idf = col("weight") * col("n_in_item")
        summary = self.weights.join(shingles, ["shingle"]).groupBy("item", "item_id")
        summary = summary.agg(
            F.sum("n_in_item").cast("int").alias("size"),
            F.sum(tf_idf).alias("item_weight"),
            _pack_bits(
                array(*(F.sum(vote) > 0 for vote in _simhash_votes(tf_idf)))
            ).alias("item_print"),
        )
        summary, metrics = materialize_with_metrics(summary, sizes=collect_set("size"))
        self.sizes = sorted(metrics["sizes"]) or [1]
        self.items = LookupTable(summary.select("item", "item_id", "item_weight"))
        self.slots = LookupTable(
            summary.select("item", "item_print", self._near_slots().alias("slot"))
        )

    def _near_slots(self) -> Column:
        """Explode an item into all bucket keys within the per-block Hamming radius."""
        max_flips = self.matching.radius // self.matching.n_blocks

        def build_probe_keys(block: range) -> Column:
            bits = [1 << bit for bit in range(len(block))]
            masks = [
                sum(subset)
                for n in range(max_flips + 1)
                for subset in combinations(bits, n)
            ]
            mask_array = from_json(lit(str(masks)), "array<bigint>")
            base_key = _bucket_key(block, col("item_print"))
            return transform(mask_array, lambda mask: base_key.bitwiseXOR(mask))

        return explode(concat(*map(build_probe_keys, self.matching.blocks)))

    def possibly_known(self, shingles: DataFrame) -> DataFrame:
        """Filter to benchmark shingles without a shuffle. Bloom filter false positives may remain."""
        shingle = col("shingle")
        bloom = self.weights.rows.groupBy(_bloom_word_index(shingle).alias("word"))
        bloom = bloom.agg(bit_or(_bloom_bit_mask(shingle)).alias("bits"))
        has_bits = _bloom_bit_mask(shingle).bitwiseAND(bitwise_not("bits")) == 0
        return shingles.join(
            broadcast(bloom),
            (_bloom_word_index(shingle) == col("word")) & has_bits,
            "semi",
        )


def _find_candidate_tiles(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return ``(key, tile, cells)``: ordered shingles near benchmark hits, with prefix sums.

    A matching window has few non-benchmark shingles, so each of its shingles is near a hit.
    """
    n_words = index.matching.shingle_words
    max_size = index.sizes[-1]
    margin = int((1 - index.matching.min_similarity) * max_size + 1e-9)
    pos = col("place")
    hits = index.possibly_known(_explode_shingles(docs, document_key(), n_words))
    nearby_positions = sequence(
        greatest(pos - margin, lit(0)), least(pos + margin, F.size("words") - n_words)
    )
    nearby = hits.select("key", "words", explode(nearby_positions).alias("place"))
    nearby = nearby.select(
        "key", "place", _shingle_hash(pos, n_words).alias("shingle")
    ).distinct()
    nearby = index.weights.join(nearby, ["shingle"], "left")
    # A lambda keeps this out of the join's codegen; the fused method cost the JVM 500 MB to optimize.
    bounds = array(greatest(pos - max_size + 1, lit(0)), pos)
    tile_ids = bind_once(
        bounds, lambda x: sequence(*(floor(x[i] / TILE_SHINGLES) for i in (0, 1)))
    )
    nearby = nearby.withColumn("tile", explode(tile_ids))

    cumulative = (
        Window.partitionBy(*_TILE_KEYS)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weight = nvl("weight", lit(FULL_WEIGHT))
    cell = struct(
        "place",
        "shingle",
        weight.alias("weight"),
        F.sum(weight).over(cumulative).alias("total"),
        F.sum(nvl("weight", lit(0))).over(cumulative).alias("known"),
        array(
            *(
                F.sum(vote).over(cumulative).cast("int")
                for vote in _simhash_votes(weight)
            )
        ).alias("votes"),
    )
    grouped = nearby.select(*_TILE_KEYS, cell.alias("cell")).groupBy(*_TILE_KEYS)
    return materialize(grouped.agg(sort_array(collect_list("cell")).alias("cells")))


def _fingerprint_windows(tiles: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return ``(key, tile, first, size, fingerprint)``; ``first`` indexes the tile's cells."""
    first, size = col("first"), col("size")
    sized = tiles.withColumn("size", explode(lit(index.sizes))).filter(
        size <= F.size("cells")
    )
    windows = sized.withColumn(
        "first", explode(sequence(lit(0), F.size("cells") - size))
    )
    prev, start, end = (get("cells", i) for i in (first - 1, first, first + size - 1))

    def window_sum(field: str) -> Column:
        return end[field] - nvl(prev[field], lit(0))

    is_contiguous = end["place"] - start["place"] == size - 1
    starts_in_tile = floor(start["place"] / TILE_SHINGLES) == col("tile")
    may_match = (
        window_sum("known") / window_sum("total") >= index.matching.min_similarity
    )
    # Selecting the two sums with a generator keeps Spark from copying the tile for every window.
    sums = struct(end["votes"], nvl(prev["votes"], array_repeat(lit(0), 64)))
    candidates = windows.filter(is_contiguous & starts_in_tile & may_match)
    candidates = candidates.select(
        *_WINDOW_KEYS, inline(array(sums)).alias("after", "before")
    )
    fingerprint = _pack_bits(
        zip_with("after", "before", lambda after, before: after > before)
    )
    return materialize(
        candidates.select(*_WINDOW_KEYS, fingerprint.alias("fingerprint"))
    )


def find_candidate_items(windows: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Join each window to items of its ``size`` within the Hamming radius of its ``fingerprint``."""
    buckets = [
        _bucket_key(block, col("fingerprint")) for block in index.matching.blocks
    ]
    joined = index.slots.join(
        windows.withColumn("slot", explode(array(*buckets))), ["slot"]
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("item_print")))
    candidates = joined.filter(distance <= index.matching.radius)
    return candidates.select(
        *windows.columns, "item", distance.alias("distance")
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, tiles: DataFrame, index: BenchmarkIndex
) -> DataFrame:
    """Return ``(key, item_id, similarity, first_word, n_words, distance)`` for each best match."""
    fields = [
        col(f"cells.{name}").alias(name) for name in ("place", "shingle", "weight")
    ]
    slices = [
        F.slice(name, col("first") + 1, col("size")) for name in ("shingle", "weight")
    ]
    pair_keys = [*_TILE_KEYS, "first_word", "size", "item", "distance"]
    shingles = (
        candidates.join(tiles.select(*_TILE_KEYS, *fields), _TILE_KEYS)
        .withColumn("first_word", col("place")[col("first")])
        .select(*pair_keys, inline(arrays_zip(*slices)).alias("shingle", "weight"))
    )
    shingle_counts = shingles.groupBy(*shingles.columns).agg(count("*").alias("n"))
    n_shared = least("n", nvl("n_in_item", lit(0)))
    overlaps = index.bags.join(shingle_counts, ["item", "shingle"], "left").groupBy(
        *pair_keys
    )
    overlaps = overlaps.agg(
        F.sum(col("weight") * n_shared).alias("shared"),
        F.sum(col("weight") * col("n")).alias("window_weight"),
    )
    similarity = col("shared") / greatest("window_weight", "item_weight")
    match = struct(
        (-similarity).alias("order"),
        similarity.alias("similarity"),
        "first_word",
        (col("size") + index.matching.shingle_words - 1).alias("n_words"),
        "distance",
    )
    matches = index.items.join(overlaps, ["item"]).filter(
        similarity >= index.matching.min_similarity
    )
    best = matches.groupBy("key", "item", "item_id").agg(F.min(match).alias("best"))
    return best.select("key", "item_id", "best.*").drop("order")


def _find_matches(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    tiles = _find_candidate_tiles(docs, index)
    return _verify_candidates(
        find_candidate_items(_fingerprint_windows(tiles, index), index), tiles, index
    )


def find_contaminated_passages(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return ``(doc_id, item_id, similarity, first_word, n_words, distance)`` for each match.

    Each document-item pair reports its most similar window, with ties broken by earliest position.
    Duplicate input rows are reported once.
    """
    return _find_matches(docs, index).select("key.doc_id", "*").drop("key")


def contamination_report(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, similarity, first_word)`` for every row.

    The last three columns describe the best match and are null for clean, empty or null text.
    """
    best = F.min(struct(-col("similarity"), "item_id", "similarity", "first_word"))
    matches = (
        _find_matches(docs, index)
        .groupBy("key")
        .agg(count("*").alias("n"), best.alias("best"))
    )
    joined = docs.select(document_key().alias("key")).join(
        materialize(matches), "key", "left"
    )
    return joined.select(
        "key.doc_id",
        col("n").isNotNull().alias("contaminated"),
        nvl("n", lit(0)).alias("n_items"),
        "best.item_id",
        "best.similarity",
        "best.first_word",
    )


def drop_contaminated(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Drop rows whose text contains a benchmark item, leaving the other rows unchanged."""
    keyed_docs = docs.select(
        document_key().alias("key"), "doc_id", struct("*").alias("row")
    )
    contaminated = LookupTable(_find_matches(docs, index).select("key").distinct())
    return contaminated.join(keyed_docs, ["key"], "anti").select("row.*")
