"""Tests for stream recovery after mid-batch failures and for late-arriving data."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lexmill.jobs import prediction, streams
from lexmill.plans import streams_sql
from lexmill.sources.tables import SCHEMAS, table_path
from tests.awkward_tables import START, make_edge_case_tables
from tests.comparison import assert_matches_sql
from tests.rows import make_arrow_table, collect_sorted
from tests.stopping import stopped_at_commit


def _write_input_batch(base_dir: Path, table: str, rows: list[tuple]) -> str:
    input_dir = base_dir / table
    input_dir.mkdir(exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    pq.write_table(
        make_arrow_table(SCHEMAS[table], rows), input_dir / f"{file_index}.parquet"
    )
    return str(input_dir)


@pytest.mark.parametrize(
    ("follow", "tables", "commit", "sql"),
    [
        (streams.follow_books, ["book_lines"], 1, "LIVE_PHRASE_COUNTS"),
        (streams.follow_counts, ["count_lines"], 2, "LIVE_MODEL"),
        (streams.follow_prompts, ["prompt_log"], 2, "LIVE_ANSWERS"),
        (streams.follow_trends, ["prompt_log"], 2, "LIVE_TRENDS"),
        (streams.follow_sessions, ["prompt_log"], 1, "LIVE_SESSIONS"),
        (streams.follow_searches, ["prompt_log", "search_log"], 2, "LIVE_ATTRIBUTION"),
        (streams.follow_articles, ["article_lines"], 2, "LIVE_INDEX"),
        (streams.follow_links, ["arc_lines"], 2, "LIVE_DEGREES"),
    ],
)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, awkward_dir, tmp_path, follow, tables, commit, sql
):
    rows = make_edge_case_tables()
    job_dirs = [str(tmp_path / "stream")]
    if follow is streams.follow_prompts:
        job_dirs.insert(0, str(tmp_path / "store"))
        prediction.import_store(
            spark, table_path(awkward_dir, "model_cells"), job_dirs[0]
        )

    input_dirs = [
        _write_input_batch(tmp_path, table, rows[table][::2]) for table in tables
    ]
    with stopped_at_commit(commit):
        follow(spark, *input_dirs, *job_dirs)
    for table in tables:
        _write_input_batch(tmp_path, table, rows[table][1::2])
    assert_matches_sql(
        follow(spark, *input_dirs, *job_dirs), getattr(streams_sql, sql), awkward_dir
    )


def _run_stream_per_batch(
    spark, run_stream, base_dir: Path, table: str, *batches: list[tuple]
):
    for rows in batches:
        yield run_stream(
            spark, _write_input_batch(base_dir, table, rows), str(base_dir / "stream")
        )


def test_late_prompt_merges_two_sessions(spark, tmp_path):
    early, late, last = [
        (m, 1, f"at {m}", START + timedelta(minutes=m), START) for m in (0, 5, 10)
    ]
    results = _run_stream_per_batch(
        spark,
        streams.follow_sessions,
        tmp_path,
        "prompt_log",
        [early, last],
        [late, early],
    )
    sessions = [
        collect_sorted(result.select("n_prompts", "last_prompt")) for result in results
    ]
    assert sessions == [[(1, "at 0"), (1, "at 10")], [(3, "at 10")]]
    seen_ids_df = spark.read.parquet(f"{tmp_path}/stream/prompts/edition-*").drop(
        "commit_no"
    )
    assert collect_sorted(seen_ids_df) == [(0,), (5,), (10,)]


def test_word_falling_out_of_top_n_is_removed_from_model(spark, tmp_path):
    first = [(1, "a\t20"), *((1, f"a {word}\t4") for word in "bcdef"), (1, "a g\t2")]
    second = [(2, "a\t20"), (2, "a g\t8"), (1, "a g\t2")]
    results = _run_stream_per_batch(
        spark, streams.follow_counts, tmp_path, "count_lines", first, second
    )
    before, after = results
    assert collect_sorted(before.select("word", "probability")) == [
        (word, 0.2) for word in "bcdef"
    ]
    assert collect_sorted(after.select("word", "probability")) == [
        *((w, 0.1) for w in "bcde"),
        ("g", 0.25),
    ]


def test_only_newer_article_replaces_index_entries(spark, tmp_path):
    hour = timedelta(hours=1)
    first = [(1, "1\tKept\tx\tnew new", START), (2, "2\tEmptied\tx\twords", START)]
    second = [(3, "1\tKept\tx\told", START - hour), (4, "2\tEmptied\tx\t...", START)]
    _, after = _run_stream_per_batch(
        spark, streams.follow_articles, tmp_path, "article_lines", first, second
    )
    assert collect_sorted(after) == [("new", "Kept", 2, 1)]
