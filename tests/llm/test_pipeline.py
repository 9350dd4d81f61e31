"""End-to-end pipeline tests on handcrafted cases. The email address is synthetic."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from lexmill.llm.__main__ import main
from lexmill.llm.tables import read_table
from lexmill.sources.editions import load_table
from lexmill.sources.scratch import materialize
from tests.llm.corpus import make_low_quality_text, make_prose, write_corpus
from tests.rows import collect_sorted


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    texts = {
        i: make_low_quality_text(i, 90) if i % 4 == 0 else make_prose(i, 90)
        for i in range(120)
    }
    benchmark_text = make_prose(900, 30)
    long_text = make_prose(901, 50_000)
    texts |= {
        200: long_text,
        201: f"{long_text} more",
        202: texts[1],
        203: f"{make_prose(902, 60)} {benchmark_text}",
    }
    texts |= {
        204: f"{make_prose(903, 60)} ann@mail.test",
        205: None,
        206: "",
        None: make_prose(904, 60),
    }
    rows = [
        (i, text, None, None if i == 3 else f"s{(i or 0) % 3}")
        for i, text in texts.items()
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[*rows, rows[5]],
        labels=[(i, int(i % 4 > 0)) for i in range(100)],
        benchmark=[(1, benchmark_text)],
    )
    colliding_cols = dict.fromkeys(
        ["score", "key", "row", "spans", "size", "label"], lit("extra")
    )
    docs = read_table(spark, data_dir, "documents").withColumns(colliding_cols)
    input_dtypes = docs.dtypes
    ids = Counter([*texts, 5])
    dropped_ids = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        remaining_ids = Counter(row.doc_id for row in docs.select("doc_id").collect())
        assert docs.dtypes == input_dtypes
        dropped_ids.append(sorted(ids - remaining_ids))
        ids = remaining_ids
    assert dropped_ids == [list(range(0, 120, 4)), [5, 201, 202, 206], [203], []]

    mixed = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, data_dir).collect()
    texts[204] = texts[204].replace("ann@mail.test", "[EMAIL]")
    assert all(
        row.text == texts[row.doc_id] and row["size"] == "extra" for row in mixed
    )
    assert all(row.n_chars == (row.text and len(row.text)) for row in mixed)
    assert {row.doc_id for row in mixed} == set(ids) and {
        row.copy_no for row in mixed
    } == {1, 2}


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    mixed = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy_no"]
    assert mixed.collect() == []


def test_cli_runs_plan(spark, tmp_path):
    data_dir = write_corpus(tmp_path / "data", pages=[(1, None, "<main>Hello")])
    main(["page-texts", data_dir, str(tmp_path / "out")])
    assert collect_sorted(load_table(spark, str(tmp_path / "out"))) == [
        (1, None, "Hello", 5)
    ]
