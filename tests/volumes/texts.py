"""Synthetic books and articles for tests, randomly sampled from a small vocabulary."""

from __future__ import annotations

from collections import Counter
from itertools import product
from random import Random

WORDS = ["".join(letters) for letters in product("abcdefghij", repeat=2)]
LINES = [" ".join(Random(i).choices(WORDS[:20], k=40)) for i in range(200)]
N_WORDS = 40 * len(LINES)

ARTICLES = [(f"title {i}", " ".join(Random(i).sample(WORDS, 50))) for i in range(600)]
ARTICLES_SCHEMA = "title string, body string"
N_POSTINGS = 50 * len(ARTICLES)


def expected_phrase_counts(lines: list[str], max_order: int = 5) -> Counter:
    """Count the n-grams of up to ``max_order`` words in lines of lowercase text."""
    return Counter(
        " ".join(words[start : start + order])
        for words in map(str.split, lines)
        for order in range(1, max_order + 1)
        for start in range(len(words) - order + 1)
    )
