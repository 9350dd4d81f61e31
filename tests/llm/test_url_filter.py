"""Tests for URL allow/block lists, and for rule mining against brute force. URLs are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from lexmill.llm import plans, url_filter
from lexmill.session import temporary_settings
from tests.llm.corpus import write_corpus
from tests.rows import collect_sorted

EXAMPLES_SCHEMA = "url string, blocked boolean"
URL_LIST_SCHEMA = "host string, path string, verdict string"


def test_applies_longest_listed_match_and_falls_back_to_mined_rules(spark, tmp_path):
    expected = {
        "https://M.Example.ORG/es/x?q#f": (
            "m.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://casino.org/\n": ("casino.org", "/\n", "org/", "allow"),
        "x://com/de/a://b": ("com", "/de/a://b", "com/de/", "block"),
        "http://a.org?/es/": ("a.org", "", None, "allow"),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        "http://new-casino.test/": ("new-casino.test", "/", None, "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"http://{'a.' * 50_000}com/fr/": (
            f"{'a.' * 50_000}com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
    }
    labelled_pages = [
        (100 + i, f"http://{'casino' if i < 30 else 'news'}.net/{i}") for i in range(40)
    ]
    data_dir = write_corpus(
        tmp_path,
        pages=[*enumerate(expected), *enumerate(expected), *labelled_pages],
        labels=[(i, int(i >= 15), int(15 <= i < 30)) for i in range(40)]
        + [(None, 0, 1), (20,)],
    )
    actual = (
        plans.url_verdicts(spark, data_dir).filter("page_id < 100").drop("mined_rule")
    )
    assert collect_sorted(actual) == [
        (i, *row) for i, row in enumerate(expected.values()) for _ in range(2)
    ]


def test_mines_all_itemsets_meeting_min_support_and_confidence(frame, nothing_is_small):
    rng = Random(0)
    examples = []
    n_total = Counter()
    n_blocked = Counter()
    for _ in range(600):
        a = rng.choice(["free", "daily", "old"])
        b = rng.choice(["bets", "news", "pills"])
        path_segment = rng.choice(["en", "fr", "win"])
        blocked = (
            (a, b) == ("free", "bets") or path_segment == "win"
        ) and rng.random() < 0.93
        examples.append((f"http://{a}-{b}/{path_segment}/{rng.randrange(50)}", blocked))
        tokens = sorted([f"host:{a}", f"host:{b}", f"path:{path_segment}"])
        for items in (items for n in (1, 2, 3) for items in combinations(tokens, n)):
            n_total[items] += 1
            n_blocked[items] += blocked
    confidences = {
        items: n / (n_total[items] + 1) for items, n in n_blocked.items() if n >= 20
    }
    config = url_filter.MiningConfig(min_examples=20)
    rules = url_filter.mine_rules(
        frame(EXAMPLES_SCHEMA, [*examples, ("http://x/win", None)]), config
    )
    actual = {tuple(rule["items"]): rule.confidence for rule in rules.collect()}
    assert actual == pytest.approx(
        {items: c for items, c in confidences.items() if c >= 0.85}
    )

    urls = ["http://bets.free.test/", "http://bets.test/free", "http://ok.test/win"]
    pages = frame("url string, verdict int, found int, tokens int", urls)
    classified = url_filter.classify_urls(
        pages, frame(URL_LIST_SCHEMA, [("OK.test", None, "allow")]), rules
    )
    assert collect_sorted(
        classified.select("url", "verdict", "mined_rule", "found")
    ) == [
        (urls[0], "block", "host:bets host:free", None),
        (urls[1], "allow", None, None),
        (urls[2], "allow", "path:win", None),
    ]


def test_long_duplicate_url_does_not_cause_itemset_explosion(frame):
    url = "http://spam/" + "/".join(map("".join, product("abcdefgh", repeat=2)))
    assert (
        url_filter.mine_rules(frame(EXAMPLES_SCHEMA, [(url, True)] * 30)).count()
        == 65 + 1
    )


def test_hot_and_null_urls_do_not_skew_partitions(spark, frame, nothing_is_small):
    url_expr = "CASE id % 3 WHEN 0 THEN 'http://hot.test/' WHEN 1 THEN 'http://a.test/' || id END AS url"
    pages = spark.range(9000).selectExpr(
        "id AS row", url_expr, "map(1, id) AS salt", "7 AS _lane"
    )
    mined_rules = frame("items array<string>, anchor string, confidence double", [])
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, shuffle_conf):
        classified = url_filter.classify_urls(
            pages, frame(URL_LIST_SCHEMA, [("hot.test", "/", "block")]), mined_rules
        )
        rows = classified.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < 0.15 * len(rows)
    assert sorted((row.row, row.salt, row["_lane"], row.verdict) for row in rows) == [
        (i, {1: i}, 7, "allow" if i % 3 else "block") for i in range(9000)
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert plans.url_verdicts(spark, write_corpus(tmp_path)).collect() == []
