"""A small dataset covering the edge cases that the table formats allow.

All data, including the malformed lines, is synthetic. Each table is skewed, with one hot key
holding about a third of the rows, and some rows are heavily duplicated.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from random import Random

START = datetime(2024, 3, 1, 23, 30, tzinfo=UTC)
WORDS = (
    "the a cloud clouds cloudy rain ran cat cats sat then there storm sun snow".split()
)
TOPIC_WORDS = [
    "hail sleet frost thaw gale mist".split(),
    "oven yeast crust broth spice ladle".split(),
    "chord tempo flute choir motif cello".split(),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "123",
    "Don't STOP-2 café",
    "\N{KELVIN SIGN}elvin İstanbul ΟΔΟΣ",
    "the\N{NO-BREAK SPACE}cat",
    "the  cat",
    "\tThe Cat ",
    "the cat!",
    "\U0001f600\U0001f600\U0001f600",
    "\x01the\x1f",
    "the " * 40,
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = Random(7)
    builders = {
        "book_lines": _make_book_lines,
        "count_lines": _counts,
        "model_cells": _cells,
        "staged_lines": _make_staged_lines,
        "prompt_log": _make_prompts,
        "article_lines": _make_articles,
        "arc_lines": _make_edges,
        "page_titles": _make_pages,
        "search_log": _make_searches,
        "relevance_labels": _make_labels,
        "documents": _make_documents,
    }
    tables = {name: build(rng) for name, build in builders.items()}
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _skewed_choice(rng: Random, hot_value, other_values):
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _random_phrase(rng: Random, max_words: int) -> str:
    return " ".join(
        _skewed_choice(rng, "the", WORDS) for _ in range(rng.randint(1, max_words))
    )


def _timestamp_at(**offset) -> datetime:
    return START + timedelta(**offset)


def _make_book_lines(rng: Random) -> list[tuple]:
    lines = [*EDGE_CASE_TEXTS * 3, *(_random_phrase(rng, 9) for _ in range(300))]
    rows = [
        (
            _skewed_choice(rng, 1, [2, 3, 4, 2**40]),
            line_no,
            line,
            _timestamp_at(minutes=rng.randrange(3000)),
        )
        for line_no, line in enumerate(lines, 1)
    ]
    return [
        *rows,
        *rows[50:51] * 20,
        (9, 10, None, _timestamp_at(days=9)),
        (8, 20, "zebra quark", START),
    ]


def _counts(rng: Random) -> list[tuple]:
    edge_cases = [
        *(
            None,
            "",
            "the",
            "the\t",
            "\t4",
            "the\t1.5",
            "the\t-3",
            "the\t٣",
            "the\t" + "9" * 19,
        ),
        *(
            "the\t007\textra",
            "the \t9",
            " the\t9",
            "the  cat\t5",
            "The\t4",
            "the a_b\t900",
        ),
        *(
            "big\t900000000000000000",
            "big rare\t3",
            "a b c d e\t4",
            "a b c d e f\t3",
            "x y\t0",
        ),
    ]
    lines = [
        *edge_cases,
        *(f"{_random_phrase(rng, 3)}\t{rng.randint(1, 4)}" for _ in range(400)),
    ]
    rows = [(_skewed_choice(rng, 1, [-2, 3, 2**40]), line) for line in lines]
    return rows + rows[-1:] * 200


def _cells(rng: Random) -> list[tuple]:
    keys = {
        (_random_phrase(rng, 2), rng.choice(WORDS), rng.choice([1, 5, 2**35]))
        for _ in range(200)
    }
    keys |= {("the cat", word, 5) for word in ('"\\', "～", "\U0001f600", "sat then")}
    keys |= {("", "blank", 1), ("the the the the", "end", 1), ("οδος", "x", 1)}
    rows = [(*key, rng.choice([0.5, 0.25, 1e-4, 1.5])) for key in sorted(keys)]
    return rows + rows[-1:] * 90


def _make_staged_lines(rng: Random) -> list[tuple]:
    edge_cases = [
        *(None, "", "the\tcat", "the\tcat_", "the\t_0.1", "\tcat_0.1", "the\ta_b_0.1"),
        *(
            "the\tcat_Infinity",
            "the\tcat_0,5",
            "the\tcat_0.5 ",
            "the\tcat_-1",
            "the\tcat_.5",
        ),
        *("the\tcat\t_0.1", "a_b\tcat_1", "the\ttiny_1.0E-4"),
    ]
    valid_lines = (
        f"{_random_phrase(rng, 1)}\t{rng.choice(WORDS)}_{rng.random()}"
        for _ in range(120)
    )
    rows = [(rng.choice([0, 5, 7]), line) for line in (*edge_cases, *valid_lines)]
    return rows + rows[-1:] * 60


def _make_events(rng: Random, texts: list[str | None]) -> list[tuple]:
    """Generate events on, or a microsecond off, a time grid so gaps often hit exact thresholds."""
    rows = []
    for i, text in enumerate(texts):
        event_time = _timestamp_at(
            seconds=30 * rng.randrange(240), microseconds=rng.choice([0, 0, 0, 1])
        )
        rows.append(
            (
                2**33 + i,
                _skewed_choice(rng, 1, [None, *range(2, 9)]),
                text,
                event_time,
                _timestamp_at(days=1),
            )
        )
    return rows + rows[-1:] * (len(rows) // 2) + rows[:30]


def _make_prompts(rng: Random) -> list[tuple]:
    truncated = [_random_phrase(rng, 3)[:-1] for _ in range(80)]
    complete = [_random_phrase(rng, 2) for _ in range(200)]
    rows = _make_events(rng, [*EDGE_CASE_TEXTS * 2, "the c\n", *truncated, *complete])
    session_prompts = ["the", "the cat", "the cat sat then", "the cat sat then more"]
    return rows + [
        (i, 77, text, _timestamp_at(seconds=60 * i), START)
        for i, text in enumerate(session_prompts)
    ]


def _make_searches(rng: Random) -> list[tuple]:
    typos = [
        "clud",
        "cloudd",
        "cloux",
        "clodu",
        "b",
        "cafe",
        "Cloud",
        "$",
        "hail the",
        "oven hail",
    ]
    topic_queries = [
        " ".join(rng.sample(rng.choice(TOPIC_WORDS), rng.randint(1, 3)))
        for _ in range(20)
    ]
    return _make_events(
        rng,
        [
            *EDGE_CASE_TEXTS,
            *typos,
            *topic_queries,
            *(_random_phrase(rng, 4) for _ in range(60)),
        ],
    )


def _make_title(page_id: int) -> str:
    return {0: "", 1: "Front", 2: "～", 3: "\U0001f600", 4: 'Say "é"'}.get(
        page_id, f"T{page_id}"
    )


def _make_articles(rng: Random) -> list[tuple]:
    edge_case_bodies = [
        *(text.replace("\t", " ") for text in EDGE_CASE_TEXTS if text is not None),
        r"<p>Cloud cloud,</p>\ncloud9 rain &amp; $5 a+b \\n 1 < 2 <b> 3 > <cut",
        '<link to="T9">The Cat</link><link to="Front">front</link><link to="T9"><i>no</i></link>',
    ]
    lines = [
        None,
        "",
        "1\tShort",
        "1\tShort\tx",
        "1\tFifth\tx\tcloud\tignored",
        "1\tGone\tx\t",
    ]
    lines += [
        f"0\t{_make_title(i)}\tx\t{body}"
        for i, body in enumerate(reversed(edge_case_bodies))
    ]
    for _ in range(90):
        page_id = _skewed_choice(rng, 1, range(5, 60))
        topic_text = " ".join(rng.choices(TOPIC_WORDS[page_id % 3], k=6))
        link = f'<link to="{_make_title(_skewed_choice(rng, 1, range(20)))}">{_random_phrase(rng, 2)}</link>'
        lines.append(
            f"{page_id}\t{_make_title(page_id)}\tx\t{_random_phrase(rng, 12)} {topic_text} {link}"
        )
    lines += [*lines[-3:], *(f"0\tCopy {i}\tx\tthe same few words" for i in range(12))]
    rng.shuffle(lines)
    return [
        (record_id, line, _timestamp_at(hours=rng.randrange(3)))
        for record_id, line in enumerate(lines)
    ]


def _make_edges(rng: Random) -> list[tuple]:
    edge_cases = [
        None,
        "",
        " ",
        "lonely",
        "\t1 \x0b 2 extra",
        "1\N{NO-BREAK SPACE}2 3",
        "o o",
        "01 1",
    ]
    chain_and_cycle = [
        "5 c0",
        *(f"c{i} c{i + 1}" for i in range(12)),
        "6 r1",
        "r1 r2",
        "r2 r3",
        "r3 r1",
    ]
    disconnected_edges = ["～ \U0001f600", "\U0001f600 ～", "x y", "y z"]
    random_edges = [
        f"{_skewed_choice(rng, 2, range(40))} {_skewed_choice(rng, 1, range(60))}"
        for _ in range(260)
    ]
    lines = [
        *edge_cases,
        *chain_and_cycle,
        *disconnected_edges,
        *random_edges,
        *["7 1"] * 100,
    ]
    rows = [(1, line, _timestamp_at(days=rng.randrange(12))) for line in lines]
    return [*rows, (2, None, _timestamp_at(days=14))]


def _make_pages(rng: Random) -> list[tuple]:
    topics = ["weather", "cooking", "music"]
    rows = [
        (str(i), _make_title(i), topics[i % 3] if i % 7 else None) for i in range(3, 55)
    ]
    aliases = [(f"alias{i}", "Front", None) for i in range(25)]
    return [
        *rows,
        *aliases,
        ("1", "Front", None),
        ("2", None, "Music"),
        ("alone", "t9", ""),
    ]


def _make_labels(rng: Random) -> list[tuple]:
    terms = ["hail", "oven", "the", "absent", "Cloud"]
    rows = [
        (
            i,
            _skewed_choice(rng, "cloud", terms),
            _make_title(rng.randrange(70)),
            rng.choice([None, 0, 1, 2, 3]),
        )
        for i in range(150)
    ]
    return [*rows, (-5, "useless", "T9", 0), (201, "skipped", "T9", None)]


def _make_documents(rng: Random) -> list[tuple]:
    separators = ["\n", "\r", "\r\n", "\n\n", " "]
    texts = [
        rng.choice(separators).join(_random_phrase(rng, 6) for _ in range(4))
        for _ in range(60)
    ]
    languages = [None, "", "de", "EN"]
    return [
        (i, text, _skewed_choice(rng, "en", languages))
        for i, text in enumerate(EDGE_CASE_TEXTS + texts)
    ]
