"""Tests for scratch tables, versioned outputs, incremental tables and the model store."""

from __future__ import annotations

from contextvars import Context
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lexmill.session import temporary_settings
from lexmill.sources.editions import (
    VersionStore,
    load_table,
    resolve_data_path,
    save_table,
)
from lexmill.sources.folders import Folder, fingerprint
from lexmill.sources.ledgers import (
    UpsertTable,
    LookupKeys,
    AppendOnlyTable,
    AggregateTable,
)
from lexmill.sources.model_store import ModelStore, read_model, write_model_store
from lexmill.sources.scratch import (
    CHECKPOINT_SETTING,
    LoopState,
    materialize,
    scratch_folder,
    scratch_scope,
)
from tests.rows import collect_dict, write_text_file, collect_sorted

MODEL_SCHEMA = "context string, word string, probability double"


def _first_file(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://"))


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_file = _first_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = _first_file(materialize(spark.range(3)))
        assert scoped_file.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
    assert outer_file.exists() and not scoped_file.exists()


def test_loop_state_keeps_only_latest_checkpoint(spark):
    loop_state = LoopState()
    first_df, _ = loop_state.store(spark.range(3))
    second_df, _ = loop_state.store(first_df.filter("id > 1"))
    assert collect_sorted(second_df) == [(2,)] and not _first_file(first_df).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        Context().run(scratch_folder, SimpleNamespace(conf={}, sparkContext=context))


def test_interrupted_write_is_not_visible(spark, tmp_path):
    def write_and_fail(version):
        spark.range(9).write.parquet(version.path)
        raise InterruptedError

    store = VersionStore(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        store.publish(write_and_fail)
    with pytest.raises(FileNotFoundError):
        resolve_data_path(spark, str(tmp_path))

    save_table(spark.range(1), str(tmp_path))
    with pytest.raises(InterruptedError):
        store.publish(write_and_fail)
    assert collect_sorted(load_table(spark, str(tmp_path))) == [(0,)]


def test_fingerprint_detects_changed_and_added_files(spark, tmp_path):
    original = fingerprint(spark, write_text_file(tmp_path, "a"))
    assert fingerprint(spark, str(tmp_path)) == original
    changed = fingerprint(spark, write_text_file(tmp_path, "ab"))
    write_text_file(tmp_path / "deeper", "c")
    assert len({original, changed, fingerprint(spark, str(tmp_path))}) == 3


@pytest.fixture
def eager_merging(monkeypatch):
    monkeypatch.setattr("lexmill.sources.ledgers.MERGE_FAN_IN", 2)


def test_aggregates_are_correct_after_compaction_and_batch_replay(
    spark, frame, tmp_path, eager_merging
):
    schema = "key string, total bigint, low bigint"
    table = AggregateTable(spark, str(tmp_path), schema, {"total": F.sum, "low": F.min})
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        rows = [("a", 1, batch_id), (f"k{batch_id % 2}", batch_id, 0)]
        table.commit_batch(batch_id, partial(frame, schema, rows))
    assert collect_sorted(table.read()) == [("a", 5, 0), ("k0", 6, 0), ("k1", 4, 0)]
    assert len(table.live_commits()) == 2


def test_compaction_preserves_deletes(spark, frame, tmp_path, eager_merging):
    schema = "key string, value int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"])
    states = [{"a": 1, "b": None}] * 4 + [
        {"b": None, "c": 3},
        {"b": 2, "c": 3},
        {"a": 9, "b": 2},
    ]
    for batch_id, state in enumerate(states):
        desired_df = frame(schema, state.items())
        table.commit_batch(
            batch_id, partial(table.difference, table.read(), desired_df)
        )
        assert collect_dict(table.read()) == state


def test_manifests_superseded_by_compaction_are_not_read(spark, tmp_path, monkeypatch):
    table = AppendOnlyTable(spark, str(tmp_path), "key string")
    for metadata in [{}] * 20 + [{"covers_from": 2}, {}]:
        table.editions.publish(lambda _: None, **metadata)
    read_calls, read_json = [], Folder.read_json
    monkeypatch.setattr(
        Folder, "read_json", lambda *args: read_calls.append(args) or read_json(*args)
    )
    monkeypatch.delattr(Folder, "names")
    assert [commit.number for commit in table.live_commits()] == [22, 21, 1] and len(
        read_calls
    ) == 3


@pytest.mark.parametrize("pointer", ["", "edition-000001"])
def test_latest_version_is_found_with_empty_or_stale_pointer(spark, tmp_path, pointer):
    store = VersionStore(spark, str(tmp_path))
    for _ in range(3):
        store.publish(lambda _: None)
    Folder(spark, str(tmp_path)).write_text("_CURRENT", pointer)
    assert store.current().number == 3


def test_key_lookup_prunes_files(spark, frame, tmp_path, eager_merging):
    table = AggregateTable(
        spark, str(tmp_path), "key string, n bigint", {"n": F.sum}, "key"
    )
    df = spark.range(5000).selectExpr("string(id) AS key", "id AS n")
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, shuffle_settings):
        for batch_id in range(3):
            table.commit_batch(batch_id, lambda: df)
    result_df = table.read(
        LookupKeys(frame("key string", ["0", "3333", "999", "absent", None]))
    )
    assert collect_dict(result_df) == {"0": 0, "3333": 9999, "999": 2997}
    scanned_files = set(result_df.inputFiles()) & set(table.read().inputFiles())
    assert (len(scanned_files), len(table.read().inputFiles())) == (6, 80)


def test_store_merges_new_cells_into_existing_build(spark, frame, tmp_path):
    for word in ("sat", "ran", "sat"):
        write_model_store(frame(MODEL_SCHEMA, [("cat", word, 0.5)]), str(tmp_path), 1)
    assert collect_sorted(
        ModelStore(spark, str(tmp_path)).changes().select("word")
    ) == [("ran",), ("sat",)]


def test_store_upserts_by_context_and_word(spark, frame, tmp_path):
    first_build = frame(
        MODEL_SCHEMA, [("the cat", "sat", 0.4), ("the cat", "ran", 0.4)]
    )
    write_model_store(first_build, str(tmp_path), 1)
    write_model_store(frame(MODEL_SCHEMA, [("the cat", "sat", 0.5)]), str(tmp_path), 3)
    write_model_store(frame(MODEL_SCHEMA, [("the cat", "sat", 0.9)]), str(tmp_path), 2)
    store = ModelStore(spark, str(tmp_path))
    expected = [("the cat", "ran", 0.4, 1), ("the cat", "sat", 0.5, 3)]
    snapshot_df = store.read()
    assert collect_sorted(snapshot_df) == expected
    assert collect_sorted(store.read_as_of(1).drop("build_no")) == collect_sorted(
        first_build
    )

    for _ in range(2):
        assert collect_dict(store.compact().select("word", "n_builds")) == {
            "ran": 1,
            "sat": 3,
        }
    assert len(store.live_commits()) == 1 and store.next_build_no() == 4
    assert collect_sorted(store.read()) == collect_sorted(snapshot_df) == expected


def test_read_model_raises_for_missing_store(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_model(spark, str(tmp_path / "mistyped"))
