"""URL filtering with static allow/block rules, falling back to mined rules.

FP-growth finds frequent itemsets of URL tokens among blocked examples. Itemsets that rarely occur
in allowed examples become rules. Rules are matched through an inverted index keyed by each rule's
rarest token, so a URL is checked against only a few candidate rules.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    bit_xor,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    least,
    length,
    lit,
    lower,
    nvl,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from lexmill.llm.columns import (
    LookupTable,
    null_to_empty,
    unique_column_name,
    with_struct_fields,
)
from lexmill.operators.partitioning import get_shuffle_partitions, skew_join, union_all
from lexmill.sources.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class MiningConfig:
    """Support and confidence thresholds for rule mining.

    A rule must match at least a ``min_support`` fraction of the blocked examples, and no fewer than
    ``min_examples``. At least a ``min_confidence`` fraction of its matches must be blocked.
    Confidence is smoothed with one extra allowed example, so a few chance matches yield no rule.
    """

    min_support: float = 0.005
    min_examples: int = 5
    min_confidence: float = 0.85


def _url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(null_to_empty(url), "://([^/?#]*+)([^?#]*+)", group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if the URL has no ``://``.
    """
    return _ascii_lower(_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Extract a URL's distinct alphabetic tokens, such as ``host:casino`` or ``query:ref``."""
    query = regexp_extract(null_to_empty(url), r"://[^?#]*+\??([^#]*+)", 1)
    parts = {"host:": url_host(url), "path:": url_path(url), "query:": query}

    def tokenize_part(prefix: str) -> Column:
        tokens = regexp_extract_all(lower(parts[prefix]), lit(r"\p{L}+"), 0)
        return transform(tokens, lambda token: concat(lit(prefix), token))

    return array_distinct(concat(*map(tokenize_part, parts)))


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``items`` are a subset of the row's ``tokens``."""
    postings = df.withColumn("anchor", explode("tokens"))
    candidates = LookupTable(rules).join(postings, ["anchor"])
    return candidates.filter(size(array_except("items", "tokens")) == 0)


def _frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return ``(items, anchor)`` for token sets found in at least ``min_count`` blocked examples.

    Tokens that occur in exactly the same blocked examples are bundled into one FP-growth item,
    since a long, frequently repeated URL would otherwise yield every subset of its tokens. Each
    such token is also emitted as a singleton itemset.
    """
    occurrences = baskets.select(
        xxhash64("tokens").alias("basket"),
        "n_blocked",
        "n",
        explode("tokens").alias("token"),
    )
    is_blocked = col("n_blocked") > 0
    tokens = occurrences.groupBy("token").agg(
        bit_xor(when(is_blocked, col("basket"))).alias("bundle"),
        F.sum("n_blocked").alias("support"),
        F.sum("n").alias("n_examples"),
    )
    tokens = LookupTable(tokens.filter(col("support") >= min_count))
    bundled = tokens.join(occurrences.filter(is_blocked), ["token"]).groupBy(
        "basket", "n_blocked"
    )
    bundled = bundled.agg(collect_set("bundle").alias("items"))
    transactions = materialize(
        _replicate_rows(bundled, col("n_blocked")).select("items")
    )
    n_partitions = get_shuffle_partitions(baskets.sparkSession)
    n_transactions = transactions.count()
    itemsets = tokens.rows.select(array(struct("n_examples", "token")).alias("members"))
    if n_transactions:
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / n_transactions, numPartitions=n_partitions
        )
        frequent = fp_growth.fit(transactions).freqItemsets.select("items")
        members = tokens.join(
            frequent.withColumn("bundle", explode("items")), ["bundle"]
        )
        sorted_members = sort_array(collect_list(struct("n_examples", "token"))).alias(
            "members"
        )
        itemsets = union_all(
            itemsets, members.groupBy("items").agg(sorted_members).select("members")
        ).distinct()
    rarest_first = col("members.token")
    return itemsets.select(
        sort_array(rarest_first).alias("items"), rarest_first[0].alias("anchor")
    )


def _replicate_rows(
    df: DataFrame, n_copies: Column, chunk_size: int = 10_000
) -> DataFrame:
    """Replicate each row ``n_copies`` times, spreading large counts across tasks in chunks."""
    starts = explode(
        sequence(lit(1).cast("long"), n_copies, lit(chunk_size).cast("long"))
    )
    chunks = df.withColumn("first", starts).repartition(*df.columns, "first")
    end = least(col("first") + chunk_size - 1, n_copies)
    return chunks.withColumn("repeat", explode(sequence("first", end))).select(
        *df.columns
    )


def mine_rules(examples: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine ``(items, anchor, support, confidence)`` block rules from ``(url, blocked)`` rows.

    Rows with a null ``blocked`` are ignored. Duplicate rows are counted separately.
    """
    labelled = examples.filter(col("blocked").isNotNull())
    baskets = labelled.groupBy(sort_array(url_tokens("url")).alias("tokens"))
    baskets = baskets.agg(count_if("blocked").alias("n_blocked"), count("*").alias("n"))
    baskets, metrics = materialize_with_metrics(baskets, n_blocked=F.sum("n_blocked"))
    min_count = max(
        config.min_examples,
        math.ceil(config.min_support * (metrics["n_blocked"] or 0)),
        1,
    )
    matches = _match_rules(baskets, _frequent_itemsets(baskets, min_count))
    rules = matches.groupBy("items", "anchor").agg(
        F.sum("n_blocked").alias("support"),
        (F.sum("n_blocked") / (F.sum("n") + 1)).alias("confidence"),
    )
    return rules.filter(col("confidence") >= config.min_confidence)


def apply_static_rules(urls: DataFrame, static_rules: DataFrame) -> DataFrame:
    """Return ``(url, rule, verdict)`` for each distinct ``url`` that matches a static rule.

    ``static_rules`` has ``(host, path, verdict)`` rows. A rule matches URLs on its host or any
    subdomain by path prefix. The longest rule takes precedence, and block rules win ties.
    """
    rules = static_rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        _ascii_lower(col("host")).alias("domain"),
        null_to_empty("path").alias("prefix"),
        "verdict",
    )
    rules = LookupTable(rules.distinct())
    max_labels = rules.rows.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    suffixes = [substring_index("host", ".", -n) for n in range(1, max_labels + 1)]
    domains = urls.select("url", url_host("url").alias("host"))
    domains = domains.select(
        "url", explode(array_distinct(array(*suffixes))).alias("domain")
    )
    matches = rules.join(domains, ["domain"]).filter(
        url_path("url").startswith(col("prefix"))
    )
    rule = concat("domain", "prefix")
    best_match = F.max(struct(length(rule), "verdict", rule.alias("rule"))).alias(
        "best"
    )
    return (
        matches.groupBy("url")
        .agg(best_match)
        .select("url", "best.rule", "best.verdict")
    )


def classify_urls(
    pages: DataFrame, static_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` to rows with a ``url``.

    ``rule`` is the static rule that determines the verdict, if any. Otherwise a URL is blocked if
    it matches a mined rule; ``mined_rule`` is the match with the highest confidence. A null URL or
    one without ``://`` has an empty host and path and is allowed. Each distinct URL is classified
    once, and the rows of a heavily skewed URL are spread across tasks.
    """
    urls = materialize(pages.select(null_to_empty("url").alias("url")).distinct())
    matches = _match_rules(urls.withColumn("tokens", url_tokens("url")), mined_rules)
    best_match = F.max(
        struct("confidence", -size("items"), array_join("items", " ").alias("name"))
    )
    mined_matches = matches.groupBy("url").agg(best_match["name"].alias("mined_rule"))
    url_rules = union_all(
        apply_static_rules(urls, static_rules), mined_matches
    ).groupBy("url")
    url_rules = url_rules.agg(
        *(F.max(c).alias(c) for c in ("rule", "verdict", "mined_rule"))
    )

    rows = pages.select(null_to_empty("url").alias("url"), struct("*").alias("row"))
    rows = rows.withColumn("salt", xxhash64(col("row").cast("string")))
    joined = skew_join(rows, materialize(url_rules), "url", "left")
    fallback_verdict = when(col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    result = struct(
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        "rule",
        nvl("verdict", fallback_verdict).alias("verdict"),
        "mined_rule",
    )
    temp_col = unique_column_name(pages, "judged")
    return with_struct_fields(
        joined.select("row.*", result.alias(temp_col)), col(temp_col)
    ).drop(temp_col)
