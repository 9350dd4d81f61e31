"""Tests for PII handling against reference regexes. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re
import time
from random import Random

from lexmill.llm import pii, plans
from tests.llm.corpus import DOCS_SCHEMA, uses_python_workers, write_corpus
from tests.rows import read_table_rows, collect_sorted


def _extract_digits(span: str) -> list[int]:
    return [int(char) for char in span if char.isdigit()]


def _is_card_number(span: str) -> bool:
    digits = _extract_digits(span)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 8 <= len(_extract_digits(span)) <= 15,
    ),
}


def _expected_pii(text: str | None) -> tuple:
    spans_by_kind = {
        kind: [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(regex, text or "")
            if is_valid(m[0])
        ]
        for kind, (regex, is_valid) in REFERENCE_DETECTORS.items()
    }
    serialized = ",".join(span for spans in spans_by_kind.values() for span in spans)
    return (
        *map(len, spans_by_kind.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def test_high_confidence_pii_types_match_reference_regexes(spark, small_dir, tmp_path):
    fragments = [
        "a@b.c",
        "_d@e.f",
        "@",
        ".",
        "-",
        " ",
        " ",
        "+",
        "1",
        "25",
        "0000000000007",
        "999",
    ]
    fragments += [
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "😀",
        "é",
        "\n",
        " order ",
    ]
    rng = Random(0)
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(2000)),
    ]
    texts += [row["text"] for row in read_table_rows(small_dir, "documents")]
    actual = plans.personal_data(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    assert collect_sorted(actual) == [
        (i, *_expected_pii(text)) for i, text in enumerate(texts)
    ]
    assert not uses_python_workers(actual)


def test_validates_checksums_and_scores_spans_by_context(frame):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 NOW": [("iban", 4, 31, 0.625)],
        "IBAN BE68 5390 0754 7034 EURO": [("iban", 5, 24, 0.875)],
        "pay GB83WEST12345698765432": [],
        "an example: GB82WEST12345698765432": [],
        "Amex 378282246310005": [("short_card", 5, 20, 0.625)],
        "Amex 378282246310006, scorecard": [],
        "scorecard 378282246310005": [],
        "SSN 219-09-9999 or 666-09-9999": [("ssn", 4, 15, 0.875)],
        "serial 219-09-9999": [],
        "(555) 010-0199 is my phone": [("local_phone", 0, 14, 0.875)],
        "call +1 (555) 010-0199": [("phone", 5, 22, 1.0)],
        "version 1.2.3.4": [("ip", 8, 15, 0.5)],
    }
    actual = pii.detect_pii(frame("text string, spans int", expected)).collect()
    assert {text: list(map(tuple, spans)) for text, spans in actual} == expected


def test_masks_overlapping_and_adjacent_spans_and_preserves_other_text(frame):
    expected = {
        "😀 a@b.c, é 1.2.3.4": "😀 [EMAIL], é [IP]",
        "x.4111111111111111@1.2.3.4!": "[EMAIL]!",
        "a@b.c+1 555 010 0199\n": "[EMAIL][PHONE]\n",
        " 12 clean\t": " 12 clean\t",
        "": "",
        None: None,
    }
    docs = frame(
        "spans string, text string", [(text, text) for text in [*expected, *expected]]
    )
    actual = pii.mask_pii(docs).collect()
    assert len(actual) == 2 * len(expected) and dict(actual) == expected
    assert pii.mask_pii(docs.limit(0)).collect() == []


def test_masks_long_tokens_and_many_spans_in_near_linear_time(frame):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 100_000,
        "é a@b.c 12, " * 20_000,
    ]
    start = time.monotonic()
    actual = collect_sorted(pii.mask_pii(frame(DOCS_SCHEMA, enumerate(texts))))
    assert actual == list(
        enumerate([*texts[:2], "[EMAIL].", "é [EMAIL] 12, " * 20_000])
    )
    assert time.monotonic() - start < 60
