"""Tests for tokenizers, line formats and text file readers and writers."""

from __future__ import annotations

import time
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from lexmill.functions import text
from lexmill.functions.dates import utc_date
from lexmill.functions.formats import validated_text_field
from lexmill.sources import text_files
from tests.rows import write_text_file, collect_sorted


@pytest.mark.parametrize(
    ("function", "given", "expected"),
    [
        (text.words, "Don't stop-2 café", ["don", "t", "stop", "caf"]),
        (text.words, "a\N{KELVIN SIGN}b İc", ["a", "b", "c"]),
        (text.words, " 1 ", []),
        (
            text.terms,
            r"<p>Cloud cloud,</p>\ncloud9 rain",
            ["cloud", "cloud", "cloud", "rain"],
        ),
        (text.terms, "Sun's $5 a+b &amp; 1 < 2", ["sun", "s", "$", "a+b", "amp", "<"]),
        (text.terms, "a\xa0b\x0bc «É» ٣", ["a\xa0b", "c", "é", "٣"]),
        (text.terms, "ΟΔΟΣ.Α İ", ["οδος", "α", "i̇"]),
        (text.plain_text, r"a<b<c>d\\ne", "a d  e"),
        (text.prompt_context, "\x00\tThe  Cat! \n", "the  cat!"),
        (text.prompt_context, "\xa0the", "\xa0the"),
        (text.phrase_order, "é  b", 3),
        (text.leading_words, "é b c", "é b"),
        (text.leading_words, "a", ""),
        (text.last_word, "a ", ""),
        (utc_date, datetime(1969, 12, 31, 23, 59, tzinfo=UTC), date(1969, 12, 31)),
    ],
)
def test_expression(spark, function, given, expected):
    assert spark.range(1).select(function(lit(given))).first()[0] == expected


def test_plain_text_handles_unmatched_angle_brackets_in_linear_time(frame):
    bodies = frame("body string", ["<b>1</b>" + "a < " * 250_000])
    start = time.monotonic()
    assert bodies.select(text.plain_text("body")).first()[0] == "   " + "a < " * 250_000
    assert time.monotonic() - start < 15


# The malformed lines are synthetic test data.
READERS = [
    (
        text_files.read_ngram_counts,
        "when\tmany",
        "a i\t03000000000\tx",
        (1, "a i", 3 * 10**9, 2),
    ),
    (text_files.read_articles, "1\tAlpha", '1\t"Alpha\tx\t', ('"Alpha', "")),
    (text_files.read_edges, "a", "\ta b extra", ("a", "b")),
    (
        text_files.read_model_text,
        "the\tcat",
        "the\tcat_1.0E-4",
        (None, "the", "cat", 1e-4),
    ),
]


@pytest.mark.parametrize(("read", "malformed", "valid", "record"), READERS)
def test_reader_fails_on_or_drops_malformed_lines(
    spark, tmp_path, read, malformed, valid, record
):
    input_dir = write_text_file(tmp_path, valid, malformed, "")
    assert collect_sorted(read(spark, input_dir, "drop")) == [record]
    with pytest.raises(SparkRuntimeException, match="malformed"):
        read(spark, input_dir).collect()
    with pytest.raises(ValueError, match="on_malformed"):
        read(spark, input_dir, "ignore")


def test_count_lines_are_deduplicated_per_run(spark, tmp_path):
    write_text_file(tmp_path / "run_id=4", "a\t2", "a\t2")
    write_text_file(tmp_path / "run_id=5", "a\t2")
    counts = text_files.read_ngram_counts(spark, str(tmp_path))
    assert collect_sorted(counts) == [(4, "a", 2, 1), (5, "a", 2, 1)]


def test_model_text_round_trip_preserves_precision(spark, frame, tmp_path):
    rows = [
        ("a b", f"w{i}", p) for i, p in enumerate([1 / 3, 1e-4, 5e-324, 1.0, 1.7e308])
    ]
    model_dir = str(tmp_path / "model")
    model = frame("context string, word string, probability double", rows)
    text_files.write_model_text(model, model_dir)
    assert (
        collect_sorted(text_files.read_model_text(spark, model_dir).drop("build_no"))
        == rows
    )


def test_ranking_files_are_in_rank_order(frame, tmp_path):
    rows = [("a", 0.5, 2), ("z", 0.5, 1), ("m", 0.0, 3)]
    ranking = frame("title string, score double, pos int", rows)
    text_files.write_ranking(
        ranking.repartition(3), str(tmp_path / "out"), "title", "score"
    )
    written = "".join(part.read_text() for part in sorted(tmp_path.glob("out/part-*")))
    assert written == "z\t0.5\na\t0.5\nm\t0.0\n"


@pytest.mark.parametrize("field", ["a\tb", "a\nb", "a\rb", None])
def test_text_field_validation_rejects_delimiters_and_nulls(frame, field):
    with pytest.raises(SparkRuntimeException, match="tab or line break"):
        frame("key string", [field]).select(validated_text_field("key")).collect()
