"""Tests for job output, idempotent reruns and failure recovery."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lexmill import cli
from lexmill.jobs import links, prediction, search, validation
from lexmill.session import temporary_settings
from lexmill.sources.editions import VersionStore, load_table, resolve_data_path
from lexmill.sources.model_store import ModelStore
from lexmill.sources.tables import table_path
from tests.rows import (
    collect_dict,
    read_table_rows,
    write_text_file,
    collect_sorted,
    write_tables,
)
from tests.stopping import stopped_at_commit

BOOK = ["The cat sat.", "the cat sat", "THE CAT SAT!", "the cat ran"]
BOOK_MODEL = [
    ("cat", "sat", 0.75, 1),
    ("the", "cat", 1.0, 1),
    ("the cat", "sat", 0.75, 1),
]


@pytest.fixture
def books_dir(tmp_path) -> str:
    return write_text_file(tmp_path / "books", *BOOK)


@pytest.fixture
def many_files(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def _count_committed_versions(spark, path) -> int:
    return len(list(VersionStore(spark, str(path))))


def _list_part_files(spark, path) -> list[Path]:
    return sorted(Path(resolve_data_path(spark, str(path))).rglob("part-*"))


def _keys_per_file(spark, path, *keys: str) -> list[list[tuple]]:
    tables = (
        pq.read_table(part, columns=list(keys))
        for part in _list_part_files(spark, path)
    )
    return [list(zip(*table.to_pydict().values())) for table in tables if len(table)]


def test_count_files_are_sorted_and_recomputed_only_if_needed(
    spark, books_dir, tmp_path, many_files
):
    output_dir = str(tmp_path / "counts")
    with stopped_at_commit(1):
        prediction.count_phrases(spark, books_dir, output_dir)
    prediction.count_phrases(spark, books_dir, output_dir)
    assert (
        collect_dict(prediction.count_phrases(spark, books_dir, output_dir).drop("n"))[
            "the cat"
        ]
        == 4
    )
    assert _count_committed_versions(spark, output_dir) == 1
    files = [
        part.read_text().splitlines() for part in _list_part_files(spark, output_dir)
    ]
    assert len(files) > 1 and all(lines == sorted(lines) for lines in files)

    write_text_file(tmp_path / "books", "the", name="more.txt")
    assert (
        collect_dict(prediction.count_phrases(spark, books_dir, output_dir).drop("n"))[
            "the"
        ]
        == 5
    )
    assert (
        prediction.count_phrases(spark, books_dir, output_dir, max_order=1).count() == 4
    )


def test_merge_reads_only_latest_version_of_each_run(spark, tmp_path):
    for run_id, line in [(1, "a a a a"), (1, "a a"), (2, "a b")]:
        books_dir = write_text_file(tmp_path / "books", line)
        prediction.count_phrases(
            spark, books_dir, f"{tmp_path}/runs/run_id={run_id}", max_order=1
        )
    merged = prediction.merge_count_runs(
        spark, f"{tmp_path}/runs", f"{tmp_path}/merged"
    )
    assert collect_sorted(merged) == [("a", 1, 3, 2), ("b", 1, 1, 1)]
    output_text = "".join(
        part.read_text() for part in _list_part_files(spark, tmp_path / "merged")
    )
    assert output_text == "a\t3\nb\t1\n"


@pytest.mark.parametrize("commit", [2, 3])
def test_pipeline_resumes_after_completed_stages(
    spark, books_dir, awkward_dir, tmp_path, commit
):
    args = (spark, books_dir, table_path(awkward_dir, "prompt_log"), str(tmp_path))
    with stopped_at_commit(commit):
        prediction.text_to_suggestions(*args)
    suggestions = collect_sorted(prediction.text_to_suggestions(*args))
    assert (
        suggestions
        and collect_sorted(prediction.text_to_suggestions(*args)) == suggestions
    )
    assert all(
        _count_committed_versions(spark, tmp_path / name) == 1
        for name in ("counts", "store", "answers")
    )
    assert ModelStore(spark, f"{tmp_path}/store").changes().count() == len(BOOK_MODEL)


def test_uncommitted_staging_data_is_not_loaded(spark, tmp_path):
    counts_dir = write_text_file(
        tmp_path / "counts", "a\t3000000000000", "a b_c\t3", "a \t6"
    )
    paths = (str(tmp_path / "staging"), str(tmp_path / "store"))
    with stopped_at_commit(1):
        prediction.stage_and_load_model(spark, counts_dir, *paths)
    with pytest.raises(FileNotFoundError):
        prediction.bulk_load_model(spark, *paths)
    with stopped_at_commit(2):
        prediction.stage_and_load_model(spark, counts_dir, *paths)
    loaded = prediction.stage_and_load_model(spark, counts_dir, *paths)
    assert collect_sorted(loaded) == [("a", "", 2e-12, 1), ("a", "b_c", 1e-12, 1)]
    assert _count_committed_versions(spark, paths[0]) == 1


def test_bulk_load_writes_sorted_disjoint_ranges_once(spark, tmp_path, many_files):
    lines = [f"context {i % 40}\tword{i}_0.5" for i in range(400)]
    staging_dir = write_text_file(tmp_path / "staging", *lines)
    store_dir = str(tmp_path / "store")
    for _ in range(2):
        assert prediction.bulk_load_model(spark, staging_dir, store_dir).count() == 400
    files = _keys_per_file(spark, store_dir, "context", "word")
    assert _count_committed_versions(spark, store_dir) == 1 and len(files) > 1
    assert all(keys == sorted(keys) for keys in files)
    assert all(
        prev_keys[-1][0] < next_keys[0][0] for prev_keys, next_keys in pairwise(files)
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_oversized_context_gets_dedicated_range_partition(
    spark, tmp_path, many_files, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("lexmill.sources.model_store.MAX_FILE_CELLS", 200)
    lines = [f"context {i if i % 2 else 400}\tword{i}_0.5" for i in range(800)]
    store_dir = str(tmp_path / "store")
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        prediction.bulk_load_model(
            spark, write_text_file(tmp_path / "staging", *lines), store_dir
        )
    files = _keys_per_file(spark, store_dir, "context", "word")
    keys = [key for file_keys in files for key in file_keys]
    assert len(keys) == 800 and keys == sorted(keys) and max(map(len, files)) < 150
    for part, file_keys in zip(_list_part_files(spark, store_dir), files, strict=True):
        is_dedicated_range = part.parent.name == "range_no=1"
        assert {context == "context 400" for context, _ in file_keys} == {
            is_dedicated_range
        }


def test_pipeline_uses_only_latest_input_and_settings(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", {"prompt_log": [(1, 1, "when")]})

    def get_suggested_words(next_words: str, **settings) -> str:
        books_dir = write_text_file(
            tmp_path / next_words, *[f"when {word}" for word in next_words] * 3
        )
        paths = (books_dir, table_path(data_dir, "prompt_log"), str(tmp_path / "work"))
        suggestions = prediction.text_to_suggestions(spark, *paths, **settings)
        return "".join(word for _, word, _, _ in collect_sorted(suggestions))

    actual = [
        get_suggested_words("abc"),
        get_suggested_words("xy"),
        get_suggested_words("xy", top_n=1),
        get_suggested_words("xy"),
    ]
    assert actual == ["abc", "xy", "x", "xy"]


def test_restaging_with_higher_threshold_removes_stale_cells(spark, tmp_path):
    counts_dir = write_text_file(tmp_path / "counts", "a\t40", "a b\t20", "a c\t3")
    paths = (counts_dir, str(tmp_path / "staging"), str(tmp_path / "store"))
    assert prediction.stage_and_load_model(spark, *paths).count() == 2
    reloaded = prediction.stage_and_load_model(spark, *paths, threshold=10)
    assert collect_sorted(reloaded) == [("a", "b", 0.5, 1)]


def test_reuploaded_files_are_not_double_counted(spark, tmp_path):
    table_dir = str(tmp_path / "table")
    for upload_dir in (tmp_path / "first", tmp_path / "second"):
        prediction.import_counts(
            spark, write_text_file(upload_dir / "counts", "rare\t2"), table_dir
        )
        books_dir = write_text_file(upload_dir / "books", "rare", "rare", "rare")
        assert collect_sorted(prediction.add_delivery(spark, books_dir, table_dir)) == [
            ("rare", 2, 3, 5)
        ]


def test_current_pointer_references_latest_important_pages(spark, empty_dir, tmp_path):
    output_dir = tmp_path / "out"
    for k, edge_lines in [(3, ["a b", "b c", "c a"]), (2, ["x z", "y z", "z z"])]:
        paths = (
            write_text_file(tmp_path / "arcs", *edge_lines),
            table_path(empty_dir, "page_titles"),
        )
        links.publish_important_pages(spark, *paths, str(output_dir), k=k)
    parts = sorted((output_dir / (output_dir / "_CURRENT").read_text()).glob("part-*"))
    lines = [
        line.split("\t") for part in parts for line in part.read_text().splitlines()
    ]
    assert [(vertex, round(float(rank), 9)) for vertex, rank in lines] == [
        ("z", 2.7),
        ("x", 0.15),
    ]


def test_upsert_is_idempotent(spark, books_dir, tmp_path):
    store_dir = str(tmp_path / "store")
    write_text_file(tmp_path / "staging" / "build_no=7", "the\tcat_0.5", "the\tdog_0.5")
    prediction.bulk_load_model(spark, str(tmp_path / "staging"), store_dir)
    for _ in range(2):
        assert collect_sorted(
            prediction.upsert_model(spark, books_dir, store_dir, max_order=2)
        ) == [
            ("cat", "sat", 0.75, 8, None, "added"),
            ("the", "cat", 1.0, 8, 0.5, "overwritten"),
            ("the", "dog", 0.5, 7, 0.5, "kept"),
        ]


def test_rare_phrases_accumulate_across_batches_without_double_counting(
    spark, tmp_path
):
    books_dir = write_text_file(tmp_path / "books", "rare", "rare")
    table_dir = str(tmp_path / "table")
    assert (
        prediction.add_delivery(spark, books_dir, table_dir, delivery="monday").count()
        == 0
    )
    for _ in range(2):
        report = prediction.add_delivery(
            spark, books_dir, table_dir, delivery="tuesday"
        )
        assert collect_sorted(report) == [("rare", 2, 2, 4)]


def test_rank_articles_overwrites_previous_output(spark, tmp_path):
    dump_dir = write_text_file(
        tmp_path / "dump", "1\tA\tx\tsun rain", "2\tB\tx\train rain"
    )
    for term in ("sun", "rain"):
        search.rank_articles(spark, dump_dir, str(tmp_path / "out"), term)
    output_text = "".join(
        part.read_text() for part in _list_part_files(spark, tmp_path / "out")
    )
    assert output_text == "B\t0.0\nA\t0.0\n"


def test_index_files_are_sorted_by_term(spark, awkward_dir, tmp_path, many_files):
    search.build_inverted_index(
        spark, table_path(awkward_dir, "article_lines"), str(tmp_path)
    )
    files = _keys_per_file(spark, tmp_path, "term", "record_id")
    keys = [key for file_keys in files for key in file_keys]
    assert len(files) > 1 and keys == sorted(keys)


def test_invalid_rows_are_quarantined_unchanged(spark, awkward_dir, tmp_path):
    validation.validate_inputs(spark, awkward_dir, str(tmp_path))
    lines = {
        row["record_id"]: row["line"]
        for row in read_table_rows(awkward_dir, "article_lines")
    }
    for row in load_table(spark, f"{tmp_path}/valid/article_lines").collect():
        assert lines.pop(row.record_id).split("\t")[1:4:2] == [row.title, row.body]
    rejected = load_table(spark, f"{tmp_path}/quarantine/article_lines").collect()
    assert {row.record_id: row.line for row in rejected} == lines
    assert all(row.reason == ("malformed" if row.line else "empty") for row in rejected)


@pytest.mark.parametrize(
    ("job", "settings"),
    [
        (links.rank_linked_pages, {"iterations": 6}),
        (links.rank_all_pages, {"iterations": 3}),
        (links.rank_until_settled, {"damping": 0.5}),
    ],
)
def test_pagerank_resumes_from_last_checkpoint(
    spark, empty_dir, tmp_path, job, settings
):
    paths = [write_text_file(tmp_path / "arcs", "a b", "b a", "b c", "d a")]
    paths += (
        [] if job is links.rank_linked_pages else [table_path(empty_dir, "page_titles")]
    )

    def list_checkpoints(run_name: str) -> list[int]:
        versions = VersionStore(spark, f"{tmp_path}/{run_name}/progress")
        return [version.facts["iteration"] for version in versions]

    expected = collect_dict(job(spark, *paths, f"{tmp_path}/whole", **settings))
    with stopped_at_commit(len(list_checkpoints("whole"))):
        job(spark, *paths, f"{tmp_path}/resumed", **settings)
    assert 0 < list_checkpoints("resumed")[0] < list_checkpoints("whole")[0]
    assert collect_dict(
        job(spark, *paths, f"{tmp_path}/resumed", **settings)
    ) == pytest.approx(expected)
    assert list_checkpoints("resumed") == list_checkpoints("whole")


def test_cli_commands_read_upstream_output(spark, books_dir, tmp_path, capsys):
    cli.main(["count-phrases", books_dir, f"{tmp_path}/counts", "--show", "0"])
    cli.main(
        ["build-model", f"{tmp_path}/counts", f"{tmp_path}/store", "--threshold=0"]
    )
    capsys.readouterr()
    cli.main(["suggest", f"{tmp_path}/store", " The Cat"])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|sat|0.75|1|\n|ran|0.25|2|" in stdout


def test_cli_runs_plan_by_name_and_saves_output(spark, empty_dir, tmp_path):
    cli.main(["run-plan", "links.graph_counts", empty_dir, "--save", str(tmp_path)])
    assert collect_sorted(load_table(spark, str(tmp_path))) == [(0, 0, 0, 0, 0)]


@pytest.mark.parametrize(
    "extra", [["--max-order", "5"], ["surplus"], ["--top-n", "many"]]
)
def test_cli_rejects_invalid_arguments(extra):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["build-short-model", "in", "out", *extra])
