"""Top-k, row numbering and running sums that do not require a group to fit in a single task.

Every ``order`` must break all ties within a group, so that results are deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from lexmill.operators.partitioning import SaltPlan, get_shuffle_partitions
from lexmill.sources.scratch import materialize

Order = Sequence[Column | str]

# Scores are compared at this precision so that floating-point summation order cannot affect ties.
SCORE_DECIMALS = 6


def by_score(score_col: str, tie_breaker: str) -> Order:
    """Return a sort order of rounded score descending, then ``tie_breaker`` ascending."""
    return [F.round(score_col, SCORE_DECIMALS).desc(), tie_breaker]


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows, numbered in ``pos``. Each task emits only its local top ``k``."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.withColumn("pos", row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered in ``pos``.

    Spark's window group limit keeps only ``k`` rows per group in each task before the shuffle, so
    skewed groups cost no more than others. It applies only up to a configured threshold; for larger
    ``k``, this falls back to :func:`add_row_numbers`, which range-partitions skewed data.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k > threshold:
        return add_row_numbers(df, group_cols, order).filter(col("pos") <= k)
    pos = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("pos", pos).filter(col("pos") <= k)


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order: Order
) -> DataFrame:
    """Add a ``pos`` column with the 1-based row number within each group."""
    numbered = add_running_sums(df, group_cols, order, pos=lit(1))
    return numbered.withColumn("pos", col("pos").cast("int"))


def add_running_sums(
    df: DataFrame, group_cols: Sequence[str], order: Order, **value_exprs: Column
) -> DataFrame:
    """Add a running sum of each expression per group, or globally if ``group_cols`` is empty.

    If a group is too large for one task, the table is range-partitioned into evenly sized slices.
    Each slice computes local running sums and offsets its first group by that group's total from
    earlier slices.
    """
    if group_cols and not SaltPlan.measure(df, group_cols).hot:
        return df.withColumns(_running_sum_columns(group_cols, order, value_exprs))
    n_slices = get_shuffle_partitions(df.sparkSession)
    sliced = df.repartitionByRange(n_slices, *group_cols, *order)
    sliced = materialize(sliced.withColumn("_slice", spark_partition_id()))
    sliced = sliced.withColumn("_group", struct(lit(0).alias("_all"), *group_cols))
    offsets = broadcast(_compute_slice_offsets(sliced, value_exprs))
    sums = [
        (local_sum + coalesce(f"_carried_{name}", lit(0))).alias(name)
        for name, local_sum in _running_sum_columns(
            ["_slice", *group_cols], order, value_exprs
        ).items()
    ]
    repartitioned = sliced.repartitionById(n_slices, "_slice")
    return repartitioned.join(offsets, ["_group", "_slice"], "left").select(
        *df.columns, *sums
    )


def _running_sum_columns(
    group_cols: Sequence[str],
    order: Order,
    value_exprs: Mapping[str, Column],
    frame_end: int = 0,
) -> dict[str, Column]:
    window = Window.partitionBy(*group_cols).orderBy(*order)
    frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
    return {name: F.sum(expr).over(frame) for name, expr in value_exprs.items()}


def _compute_slice_offsets(
    sliced: DataFrame, value_exprs: Mapping[str, Column]
) -> DataFrame:
    """Compute the running-sum offsets that each slice carries over from earlier slices.

    Only a slice's first group can start in an earlier slice, so there is at most one row per slice.
    """
    totals = {f"_carried_{name}": F.sum(expr) for name, expr in value_exprs.items()}
    offsets = _running_sum_columns(
        ["_group"], ["_slice"], {name: col(name) for name in totals}, -1
    )
    return (
        sliced.groupBy("_group", "_slice")
        .agg(*(total.alias(name) for name, total in totals.items()))
        .withColumns(offsets)
        .dropna(how="all", subset=list(totals))
    )
