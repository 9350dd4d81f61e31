"""Check the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col

from lexmill.jobs import prediction, search
from lexmill.operators.partitioning import PrepartitionedTable
from lexmill.plans import counting, inputs, models, searches
from lexmill.sources.tables import table_path


@pytest.fixture
def explained(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_phrase_counts_prunes_columns_and_shuffles_phrases_once(
    spark, small_dir, explained
):
    plan = explained(counting.phrase_counts(spark, small_dir))
    assert "ReadSchema: struct<line:string>" in plan
    assert plan.count("hashpartitioning") == 1 and "partial_count" in plan
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Python|Arrow|lambdafunction", plan)


def test_top_words_limit_is_applied_before_shuffle(spark, small_dir, explained):
    plan = explained(models.book_model(spark, small_dir))
    assert re.search(r"row_number\(\), 5, Partial", plan)
    assert plan.count("hashpartitioning") == 2


def test_best_titles_avoids_global_sort(spark, small_dir, explained):
    assert "TakeOrderedAndProject" in explained(searches.best_titles(spark, small_dir))


def test_prompt_filter_is_pushed_down_to_store_scan(
    spark, small_dir, tmp_path, explained
):
    prediction.import_store(spark, table_path(small_dir, "model_cells"), str(tmp_path))
    plan = explained(prediction.suggest(spark, str(tmp_path), " The Cat"))
    assert re.search(r"PushedFilters: .*EqualTo\(context,the cat\)", plan)


def test_term_filter_is_pushed_down_to_index_scan(
    spark, small_dir, tmp_path, explained
):
    search.build_inverted_index(
        spark, table_path(small_dir, "article_lines"), str(tmp_path)
    )
    plan = explained(search.look_up_term(spark, str(tmp_path), "cloud"))
    assert re.search(r"PushedFilters: .*EqualTo\(term,cloud\)", plan)


def test_join_does_not_shuffle_or_sort_prepartitioned_side(spark, small_dir):
    edges = inputs.edges(spark, small_dir)
    with PrepartitionedTable(edges, "src") as prepartitioned:
        joined = prepartitioned.join(edges.select(col("dst").alias("src")))
        plan = joined._jdf.queryExecution().executedPlan().toString()
    plan_above_scan = plan[: plan.index("InMemoryTableScan")]
    assert "SortMergeJoin" in plan_above_scan
    assert not re.search(r"Exchange|Sort \[", plan_above_scan)
