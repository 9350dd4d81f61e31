"""Check that skew handling spreads hot keys across partitions without changing results."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    udf,
)

from lexmill.operators.partitioning import (
    PrepartitionedTable,
    materialized_skew_join,
    many_to_many_join,
    is_broadcastable,
    skew_join,
    with_group_totals,
)
from lexmill.operators.ranking import add_running_sums
from lexmill.operators.suggestions import autocomplete, lookup_contexts
from lexmill.session import temporary_settings
from tests.rows import collect_sorted


@pytest.fixture
def many_tasks(spark, nothing_is_small):
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Build a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END AS key"
    return spark.range(12_000).selectExpr("id", key_expr)


@pytest.fixture
def lookup(spark) -> DataFrame:
    return spark.range(900).selectExpr("int(id) AS key", "-id AS value")


def _largest_partition_fraction(df: DataFrame) -> float:
    sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_splits_hot_keys(many_tasks, skewed, lookup, how):
    unsalted = skewed.join(lookup, "key", how)
    salted = skew_join(skewed, lookup, "key", how)
    assert collect_sorted(salted) == collect_sorted(unsalted)
    assert (
        _largest_partition_fraction(salted)
        < 0.15
        < 0.33
        < _largest_partition_fraction(unsalted)
    )


def test_skew_join_rejects_join_type_that_duplicates_lookup_rows(skewed, lookup):
    with pytest.raises(ValueError, match="full"):
        skew_join(skewed, lookup, "key", "full")


def test_many_to_many_join_handles_output_skew(spark, many_tasks):
    df = spark.range(20_000).selectExpr("id", "if(id < 200, 0, id) AS key")
    joined = many_to_many_join(df, df.toDF("partner", "key"), ["key"])
    assert joined.count() == 200 * 200 + 19_800
    assert _largest_partition_fraction(joined) < 0.15


@pytest.mark.parametrize("answer", [autocomplete, lookup_contexts])
def test_hot_context_is_split_across_partitions(spark, many_tasks, answer):
    context_expr = "string(if(id % 3 = 0, 0, id)) AS context"
    model = spark.range(12_000).selectExpr(
        context_expr, "string(id) AS word", "0.5D AS probability"
    )
    suggestions = answer(
        model, spark.range(100).selectExpr("id AS prompt_id", "string(id) AS prompt")
    )
    assert suggestions.distinct().count() == 4000 + 66
    assert _largest_partition_fraction(suggestions) < 0.15


def test_materialized_skew_join_evaluates_input_once(spark, many_tasks, skewed, lookup):
    n_calls = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda key: n_calls.add(1) or key, "long", useArrow=False)
    joined = materialized_skew_join(
        skewed.select(counting_udf("key").alias("key")), lookup, ["key"], "left"
    )
    assert joined.count() == n_calls.value == 12_000


def test_with_group_totals_splits_hot_keys(many_tasks, skewed):
    df = skewed.dropna()
    actual = with_group_totals(df, ["key"], total=F.sum("id"))
    assert collect_sorted(actual) == collect_sorted(
        df.select("*", F.sum("id").over(Window.partitionBy("key")))
    )
    assert _largest_partition_fraction(actual) < 0.15


def test_prepartitioned_table_splits_hot_keys_and_unpersists_on_exit(
    spark, many_tasks, skewed, lookup
):
    with PrepartitionedTable(skewed, "key") as prepartitioned:
        assert collect_sorted(prepartitioned.join(lookup)) == collect_sorted(
            skewed.join(lookup, "key")
        )
        assert _largest_partition_fraction(prepartitioned.join(lookup)) < 0.15
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_exploded_dataframe_is_not_broadcastable(spark, lookup):
    assert is_broadcastable(lookup)
    assert not is_broadcastable(spark.range(10**9))
    assert not is_broadcastable(lookup.select(explode(sequence("key", lit(10**7)))))


@pytest.mark.parametrize("group", [[], ["key"]])
def test_running_sums_match_window_functions(many_tasks, skewed, group):
    window = Window.partitionBy(*group).orderBy(desc("id"))
    expected = skewed.select("*", count("*").over(window), F.sum("id").over(window))
    actual = add_running_sums(skewed, group, [desc("id")], pos=lit(1), total=col("id"))
    assert collect_sorted(actual) == collect_sorted(expected)
