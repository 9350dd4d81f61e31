"""Detect and mask PII using native Spark expressions, row by row and without a shuffle.

A regex finds candidate spans, a validator such as a checksum confirms each one, and nearby keywords
raise or lower its score. Patterns use possessive quantifiers and start only where a match is
possible, so long runs of digits or letters take linear time and do not grow the stack.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    forall,
    get,
    least,
    left,
    length,
    lit,
    nvl,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from lexmill.llm.columns import bind_once, null_to_empty, prefix_sums

CONTEXT_CHARS = 40
CONTEXT_SCORE_ADJUSTMENT = 0.25
MIN_SCORE = 0.5

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = split(reverse(digits), "").cast("array<int>")
    terms = transform(
        reversed_digits, lambda d, i: when(i % 2 == 0, d).otherwise(doubled[d])
    )
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Check whether an IBAN has valid check digits (ISO 7064)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(account, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _card_validator(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    def validate(span: Column) -> Column:
        has_valid_length = (length(span) >= min_digits) & length(
            _extract_digits(span)
        ).between(min_digits, max_digits)
        return when(has_valid_length, passes_luhn(_extract_digits(span))).otherwise(
            False
        )

    return validate


def _is_ipv4_address(span: Column) -> Column:
    return forall(split(span, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(span: Column) -> Column:
    return length(_extract_digits(span)).between(8, 15)


def _is_social_security_number(span: Column) -> Column:
    return ~span.rlike("^(000|666|9)|-00-|0000$")


def _always_valid(_: Column) -> Column:
    return lit(True)


@dataclass(frozen=True)
class Recognizer:
    """A detector for one PII type. Each leftmost non-overlapping match is validated once.

    ``supporting`` and ``opposing`` are whole-word patterns that, when found near a span, raise or
    lower its score by ``CONTEXT_SCORE_ADJUSTMENT``. Every match must contain at least one character
    from ``needs``, which is used to prefilter texts.
    """

    kind: str
    pattern: str
    validate: Callable[[Column], Column]
    score: float
    supporting: str
    opposing: str = "dummy|example|invoice|isbn|order|sample|serial|tracking|version"
    needs: str = string.digits


# Country codes by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SA|SE|SK",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
}
_IBAN_PATTERN = "|".join(
    [
        *(
            rf"(?:{c})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}"
            for n, c in _IBAN_LENGTHS.items()
        ),
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: [A-Z0-9]{1,3})?)",
    ]
)
_CARD_KEYWORDS = (
    "amex|card|carte|credit|debit|karte|kreditkarte|mastercard|tarjeta|visa"
)
_PHONE_KEYWORDS = "call|cell|fax|mobile|phone|tel|telefon|teléfono|telephone|téléphone"

# PII types that are reported regardless of context.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        0.75,
        "contact|correo|courriel|email|kontakt|mail",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4_address,
        0.75,
        "address|adresse|client|host|ip|login|server",
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", _card_validator(16, 19), 0.75, _CARD_KEYWORDS
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.75, _PHONE_KEYWORDS, needs="+"
    ),
)

# PII types that opposing keywords suppress or, at the lower score, that need a supporting keyword.
CONTEXTUAL_RECOGNIZERS = (
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{_IBAN_PATTERN})(?![A-Za-z0-9])",
        passes_mod_97,
        0.625,
        "account|bank|compte|cuenta|iban|konto|transfer",
        opposing="dummy|example|sample",
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        _card_validator(13, 15),
        0.375,
        _CARD_KEYWORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        _is_social_security_number,
        0.625,
        "social security|ssn|taxpayer",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+]|[0-9][ .-])"
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}-[0-9]{4}(?![0-9])",
        _always_valid,
        0.625,
        _PHONE_KEYWORDS,
    ),
)

RECOGNIZERS = HIGH_CONFIDENCE_RECOGNIZERS + CONTEXTUAL_RECOGNIZERS


def _confidence_score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context_chars = lit(CONTEXT_CHARS)
    context = concat_ws(" ", right(before, context_chars), left(after, context_chars))
    has_supporting, has_opposing = (
        context.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})").cast("int")
        for keywords in (recognizer.supporting, recognizer.opposing)
    )
    return least(
        recognizer.score + CONTEXT_SCORE_ADJUSTMENT * (has_supporting - has_opposing),
        lit(1.0),
    )


def _find_recognizer_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return the validated, scored spans for one recognizer.

    Spark returns matches without offsets, so these come from prefix sums of match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            score = _confidence_score(recognizer, gaps[i], gaps[i + 1])
            candidate = struct(
                lit(recognizer.kind), end - length(matches[i]), end, score
            )
            return when(recognizer.validate(matches[i]), candidate)

        strides = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        candidates = transform(prefix_sums(strides), build_span)
        return F.filter(candidates, lambda candidate: candidate.isNotNull()).cast(
            _SPANS_SCHEMA
        )

    def build_spans_if_matched(matches: Column) -> Column:
        gaps = split(text, recognizer.pattern)
        return when(
            size(matches) > 0, bind_once(gaps, lambda gaps: build_spans(matches, gaps))
        )

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return coalesce(
        bind_once(matches, build_spans_if_matched), array().cast(_SPANS_SCHEMA)
    )


def find_pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return a text's PII spans as ``(kind, start, end, score)``, by recognizer and then start.

    Offsets are zero-based code point positions with exclusive ends. Different kinds may overlap.
    """
    spans = concat(
        *(
            _find_recognizer_spans(null_to_empty(text), recognizer)
            for recognizer in recognizers
        )
    )
    accepted_spans = F.filter(spans, lambda span: span["score"] >= min_score)
    required_chars = "".join(
        sorted({char for recognizer in recognizers for char in recognizer.needs})
    )
    has_required_char = null_to_empty(text).rlike(f"[{re.escape(required_chars)}]")
    return when(has_required_char, accepted_spans).otherwise(
        array().cast(_SPANS_SCHEMA)
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans share one tag."""

    def to_boundaries(span: Column) -> Column:
        tag = concat(lit("["), upper(span["kind"]), lit("]"))
        opening = struct(
            span["start"].alias("at"), lit(1).alias("step"), tag.alias("tag")
        )
        closing = struct(
            span["end"].alias("at"), lit(-1).alias("step"), tag.alias("tag")
        )
        return array(opening, closing)

    def build_masked_text(boundaries: Column, characters: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            indices = sequence(start, stop - 1)
            substring = array_join(transform(indices, lambda i: characters[i]), "")
            return when(start < stop, substring)

        def render_segment(depth: Column, i: Column) -> Column:
            next_start = nvl(get(boundaries, i + 1)["at"], size(characters))
            is_mask_start = (depth == 1) & (boundaries[i]["step"] == 1)
            unmasked = slice_text(boundaries[i]["at"], next_start)
            return when(depth == 0, unmasked).when(is_mask_start, boundaries[i]["tag"])

        segments = transform(prefix_sums(boundaries["step"]), render_segment)
        return concat_ws("", slice_text(lit(0), boundaries[0]["at"]), segments)

    def apply_masks(boundaries: Column) -> Column:
        masked = bind_once(
            split(text, ""),
            lambda characters: build_masked_text(boundaries, characters),
        )
        return when(size(boundaries) > 0, masked).otherwise(text)

    return bind_once(sort_array(flatten(transform(spans, to_boundaries))), apply_masks)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column with the PII in each row's full ``text``; empty for null text."""
    return docs.withColumn("spans", find_pii_spans("text", recognizers, min_score))


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace PII in ``text`` with tags. Null texts and texts without PII are unchanged."""
    spans = find_pii_spans("text", recognizers, min_score)
    return docs.withColumn("text", mask_spans(col("text"), spans))
