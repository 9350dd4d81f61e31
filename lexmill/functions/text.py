"""Column expressions for text normalization and tokenization.

There are two tokenizers by design. Prediction uses *words*, which are runs of ASCII letters. Search
uses *terms*, which preserve accents, non-Latin scripts and symbols such as ``$`` and ``+``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring_index,
    trim,
)

ColumnOrName = Column | str

# Noise removed from article bodies: escaped line breaks, punctuation, digits and markup tags.
NOISE_PATTERN = r"\\n|[\p{P}0-9]"
MARKUP_PATTERN = rf"<[^>]*+>|{NOISE_PATTERN}"

# Characters trimmed from both ends of prompts and bodies: control characters and the space.
TRIM_CHARS = "".join(map(chr, range(0x21)))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase runs of ASCII letters.

    Non-ASCII characters become spaces first, since lowercasing would map the Kelvin sign to ``k``.
    """
    ascii_only = regexp_replace(text, r"[^\x00-\x7f]", " ")
    return regexp_extract_all(lower(ascii_only), lit("[a-z]+"), 0)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and control characters."""
    return trim(text, lit(TRIM_CHARS))


def plain_text(body: ColumnOrName) -> Column:
    """Replace each tag or noise match in an article body with a space, then lowercase it.

    Tag matching stops at the last ``>``; beyond it, every unclosed ``<`` would scan to the end.
    """
    suffix = substring_index(body, ">", -1)
    prefix = left(body, length(body) - length(suffix))
    cleaned = regexp_replace(prefix, MARKUP_PATTERN, " "), regexp_replace(
        suffix, NOISE_PATTERN, " "
    )
    return lower(concat(*cleaned))


def split_on_whitespace(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace, omitting empty tokens."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def terms(body: ColumnOrName) -> Column:
    """Tokenize an article body or query into search terms, preserving their order."""
    return split_on_whitespace(plain_text(body))


def may_contain_term(body: ColumnOrName, term: str) -> Column:
    """Return a cheap prefilter for bodies that contain ``term``, with no false negatives."""
    # Lowercasing a sigma depends on the adjacent characters, which removing markup can change.
    prefix = re.split("[σς]", term)[0]
    return lower(body).contains(prefix)


def prompt_context(prompt: ColumnOrName) -> Column:
    """Return the model lookup key for a prompt: its full text, trimmed and lowercased."""
    return lower(trim_whitespace(prompt))


def is_accepted(prompt: ColumnOrName, min_length: int) -> Column:
    """Return whether the raw prompt is non-null and at least ``min_length`` characters long."""
    return coalesce(length(prompt) >= min_length, lit(False))


def phrase_order(phrase: ColumnOrName) -> Column:
    """Return the n-gram order of a phrase, computed as its number of spaces plus one."""
    return octet_length(phrase) - octet_length(replace(phrase, lit(" "))) + 1


def last_word(phrase: ColumnOrName) -> Column:
    """Return the substring after a phrase's last space."""
    return substring_index(phrase, " ", -1)


def leading_words(phrase: ColumnOrName) -> Column:
    """Return the substring before a phrase's last space; empty for a single word."""
    return left(phrase, length(phrase) - length(last_word(phrase)) - 1)


def last_items(items: ColumnOrName, count: Column | int) -> Column:
    """Return the last ``count`` items of an array, or the whole array if it is shorter."""
    return F.slice(items, greatest(size(items) - count + 1, lit(1)), count)
