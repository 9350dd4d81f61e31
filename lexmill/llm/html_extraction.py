"""Extract the main text of web pages by two-pass block classification (Pomikálek, 2011).

The first pass classifies each block independently by length, stop-word density and link density.
The second labels ambiguous blocks from the nearest good or bad blocks before and after them.

Semantic markup takes precedence: blocks marked as boilerplate are bad. If the article is marked,
only blocks inside it are classified, and its boundaries count as good neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from lexmill.llm.html_blocks import (
    ARTICLE,
    BY_NAME,
    MAIN,
    UNMARKED,
    Block,
    Element,
    extract_blocks,
)
from lexmill.llm.stop_words import STOP_WORDS
from lexmill.llm.texts import map_texts

GOOD = "good"
NEAR_GOOD = "near-good"
SHORT = "short"
NOT_PROSE = "not prose"
BAD = "bad"


@dataclass(frozen=True)
class BlockRules:
    """Block thresholds. Lengths are in characters; densities are fractions of words or characters."""

    short_length: int = 70
    long_length: int = 160
    low_stop_density: float = 0.1
    high_stop_density: float = 0.18
    max_link_density: float = 0.33
    max_article_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS


def _detect_article_marking(blocks: Sequence[Block]) -> int:
    """Return the strongest article marking that covers enough of the page's text."""
    char_counts = [0.0] * (ARTICLE + 1)
    for block in blocks:
        if not block.element.is_furniture:
            char_counts[block.element.marking] += len(block.text) * (
                1 - block.link_density
            )
    for marking, min_fraction in ((ARTICLE, 0.1), (MAIN, 0.1), (BY_NAME, 0.4)):
        if sum(char_counts[marking:]) > min_fraction * sum(char_counts):
            return marking
    return UNMARKED


def _is_excluded(element: Element, marking: int) -> bool:
    is_title = marking != UNMARKED and element.is_heading
    return (
        element.is_furniture
        or element.marking < marking
        or (element.is_header and not is_title)
    )


def _classify_block(block: Block, marking: int, rules: BlockRules) -> str:
    """Classify a block independently of its neighbours (first pass)."""
    max_density = (
        rules.max_article_link_density if marking >= MAIN else rules.max_link_density
    )
    is_copyright = (
        "©" in block.text and marking < MAIN and len(block.text) < 2 * rules.long_length
    )
    if (
        _is_excluded(block.element, marking)
        or block.link_density > max_density
        or is_copyright
    ):
        return BAD
    if len(block.text) < rules.short_length:
        return SHORT
    words = block.text.lower().split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return GOOD
    if stop_density >= rules.low_stop_density:
        return NEAR_GOOD
    return SHORT if block.element.is_heading else NOT_PROSE


def _neighbour_labels(labels: Sequence[str], edge_label: str) -> list[tuple[str, str]]:
    """Return the nearest good or bad label before and after each position."""

    def preceding_labels(seq: Sequence[str]) -> list[str]:
        filled = accumulate(
            [edge_label, *seq], lambda acc, x: x if x in (GOOD, BAD) else acc
        )
        return list(filled)[:-1]

    return list(zip(preceding_labels(labels), reversed(preceding_labels(labels[::-1]))))


def _good_container_ids(blocks: Sequence[Block], labels: Sequence[str]) -> set[int]:
    return {
        block.element.box for block, label in zip(blocks, labels) if label == GOOD
    } - {0}


def _classify_non_prose(
    blocks: Sequence[Block], labels: list[str], edge_label: str, rules: BlockRules
) -> list[str]:
    """Reclassify blocks with low stop-word density.

    Within good text they may be tables or listings, so they are treated like short blocks. On a
    page with no prose, long ones are assumed to be in a language missing from the stop-word list.
    """
    if GOOD not in labels:
        labels = [
            (
                GOOD
                if label == NOT_PROSE and len(block.text) >= rules.long_length
                else label
            )
            for block, label in zip(blocks, labels)
        ]
    good_ids = _good_container_ids(blocks, labels)
    fallbacks = (
        SHORT if edge_label == GOOD or block.element.box in good_ids else BAD
        for block in blocks
    )
    return [
        fallback if label == NOT_PROSE else label
        for label, fallback in zip(labels, fallbacks)
    ]


def _reclassify_by_context(
    blocks: Sequence[Block], labels: list[str], edge_label: str
) -> list[str]:
    """Reclassify ambiguous blocks using their neighbours' labels (second pass).

    A near-good block is kept if it has a good neighbour or the page has no good blocks. A short
    block needs two good neighbours. One is enough inside a marked article, in a container with good
    text, or for a heading that precedes the good neighbour.
    """
    has_good = GOOD in labels
    labels = [
        (
            label
            if label != NEAR_GOOD
            else GOOD if GOOD in neighbours or not has_good else BAD
        )
        for label, neighbours in zip(labels, _neighbour_labels(labels, edge_label))
    ]
    good_ids = _good_container_ids(blocks, labels)

    def classify_short_block(element: Element, prev_label: str, next_label: str) -> str:
        if prev_label == next_label:
            return prev_label
        is_content_heading = element.is_heading and next_label == GOOD
        return (
            GOOD
            if edge_label == GOOD or element.box in good_ids or is_content_heading
            else BAD
        )

    return [
        classify_short_block(block.element, *neighbours) if label == SHORT else label
        for block, label, neighbours in zip(
            blocks, labels, _neighbour_labels(labels, edge_label)
        )
    ]


def main_text(page: str, rules: BlockRules = BlockRules()) -> str:
    """Return the main text of a page, one line per good block."""
    blocks, edge_label = extract_blocks(page), BAD
    marking = _detect_article_marking(blocks)
    if marking != UNMARKED:
        blocks = [block for block in blocks if not _is_excluded(block.element, marking)]
        edge_label = GOOD
    labels = [_classify_block(block, marking, rules) for block in blocks]
    labels = _reclassify_by_context(
        blocks, _classify_non_prose(blocks, labels, edge_label, rules), edge_label
    )
    return "\n".join(
        block.text for block, label in zip(blocks, labels) if label == GOOD
    )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add ``text``, the article extracted from each row's full ``html``, and its length ``n_chars``.

    Character references are decoded and whitespace within a block is collapsed. Pages that are
    null, empty or have no article produce an empty string. No shuffle is required.
    """

    def extract(page: bytes) -> str:
        return main_text(page.decode(errors="replace"), rules)

    extracted = pages.withColumn("text", map_texts(extract, "html", pa.string()))
    return extracted.withColumn("n_chars", length("text").cast("long"))
