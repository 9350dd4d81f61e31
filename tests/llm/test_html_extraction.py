"""Tests for main-text extraction from semantic, plain and malformed HTML. Pages are synthetic."""

from __future__ import annotations

import html
import re
import time

import pytest

from lexmill.llm import plans
from lexmill.llm.html_extraction import extract_main_text, main_text
from tests.llm.corpus import make_prose
from tests.rows import read_table_rows, collect_sorted

FIRST = make_prose(1, 60)
SECOND = make_prose(2, 60)
OTHER = make_prose(3, 60)
MENU_HTML = '<div><a href="/a">Home</a> | <a href="/b">About us</a></div>'


def test_removes_boilerplate_even_when_it_contains_prose():
    page = f"""<html><head><title>Site</title><style>p {{}}</style></head>
        <body class="has-sidebar"><header><p>{OTHER}</p></header><nav>{MENU_HTML}</nav>
        <div id="cookieNotice">{OTHER}</div><script>let end = "</p>";</script>
        <article><header><h1>Title</h1><p>By nobody</p></header><p>{FIRST}</p>
        <div class="ad-slot">{OTHER}</div><p>Short.</p><form><p>{OTHER}</p></form>
        <p hidden>{OTHER}</p><p><a href="/c">Read the next story</a></p><!-- <p>{OTHER} -->
        <section class="comments"><article><p>{OTHER}</p></article></section></article>
        <div>{OTHER}</div><aside>{OTHER}</aside><footer>{OTHER}</footer>"""
    assert main_text(page) == f"Title\n{FIRST}\nShort."


def test_short_blocks_inherit_class_of_nearest_classified_neighbours():
    page = f"""{MENU_HTML}<p>Welcome!</p>{MENU_HTML}<h2>Title</h2><p>{FIRST}<p>Yes.<p>No.<p>{SECOND}</p>
        <p>Print this</p>{MENU_HTML}<p>Goodbye</p>"""
    assert main_text(page) == f"Title\n{FIRST}\nYes.\nNo.\n{SECOND}"


def test_keeps_short_trailing_block_in_content_container():
    assert main_text(f"<div><p>{FIRST}</p><p>The end.</p></div><div>Imprint</div>") == (
        f"{FIRST}\nThe end."
    )


def test_drops_short_article_block_only_between_boilerplate_blocks():
    page = f"<article><p>Lead</p>{MENU_HTML}<p>See also</p>{MENU_HTML}<p>{FIRST}"
    assert main_text(page) == f"Lead\n{FIRST}"


def test_keeps_text_without_stop_words_within_content_or_as_fallback():
    table = "12 | 34 | " * 20
    cjk_text = "文字" * 100
    assert (
        main_text(f"<div><p>{FIRST}<p>{table}</div><p>{table}")
        == f"{FIRST}\n{table.strip()}"
    )
    assert (
        main_text(f"{MENU_HTML}<h1>題</h1><p>{cjk_text}</p>{MENU_HTML}")
        == f"題\n{cjk_text}"
    )


def test_drops_long_blocks_with_low_stop_word_or_high_link_density():
    keywords = " ".join(f"keyword{i}" for i in range(40))
    assert main_text(f"<p>{keywords}<p>{FIRST}<p><a href=x>{SECOND}</a>") == FIRST


def test_keeps_medium_length_block_only_next_to_content():
    medium_text = (
        "This is the kind of line that has the words of prose but is not all that long."
    )
    assert (
        main_text(f"<p>{FIRST}<p>{medium_text}</p>{MENU_HTML}")
        == f"{FIRST}\n{medium_text}"
    )
    assert (
        main_text(f"<p>{FIRST}</p>{MENU_HTML}<p>{medium_text}</p>{MENU_HTML}") == FIRST
    )


@pytest.mark.parametrize(
    ("inner", "expected"),
    [
        ("<p> a \n\t b&nbsp;c </p>", "a b c"),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x1F600;", "<b> &amp; é😀"),
        ("<p>un<b>broken</b> <i>word<p>next", "unbroken word\nnext"),
        ("one<br>two<br> <br>three", "one two\nthree"),
        ('<p title="a > b">1 < 2 > 0</p>', "1 < 2 > 0"),
        ("<ul><li>a<li>b</ul></div></span>c", "a\nb\nc"),
        ("<P>kept<SCRIPT>if (a < b) {}</Script > too<!-- unclosed", "kept too"),
        (f"&#{'9' * 5000};x", "\ufffdx"),
    ],
)
def test_decodes_text_and_splits_into_blocks(inner, expected):
    assert main_text(f"<main>{inner}") == expected


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<!--", "<div>", "<b></i>", "&", "<p><b>"]
)
def test_pathological_markup_parses_in_linear_time(piece):
    start = time.process_time()
    main_text(piece * 50_000)
    assert time.process_time() - start < 5


def test_handles_edge_case_rows_and_column_name_collisions(frame):
    long_text = make_prose(4, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "<main>😀"),
        (None, "<main>😀"),
        (5, f"<p>{long_text}"),
    ]
    pages = frame(
        "page_id long, html string, text int, n_chars string, result int", rows
    )
    actual = extract_main_text(pages)
    assert actual.columns == pages.columns
    expected = [(None, "😀", 1)] * 2 + [
        (1, "", 0),
        (2, "", 0),
        (5, long_text, len(long_text)),
    ]
    assert collect_sorted(actual.select("page_id", "text", "n_chars")) == expected
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    expected = []
    for row in read_table_rows(medium_dir, "pages"):
        blocks = re.split(
            "<[^>]+>", re.search("(?s)<article>(.*)</article>", row["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert collect_sorted(plans.page_texts(spark, medium_dir)) == sorted(expected)
