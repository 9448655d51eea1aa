"""Top-k lists and row numbers, without sorting a large group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

from jamgauge.operators.series import RunningAggregate, with_running_aggregates
from jamgauge.session import ROWS_PER_SLICE, get_tuning
from jamgauge.sources.scratch import materialize


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first k rows of each group, with a 1-based `rank`.

    Spark also applies the `row_number` limit before the shuffle, so a group's task receives at
    most k rows from each upstream task, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def with_global_row_number(df: DataFrame, order_by: str, output_col: str) -> DataFrame:
    """Prepend a 1-based global row number, ordered by a unique column.

    Input larger than one slice is numbered within range partitions. The range boundaries are
    sampled, so the partitions are materialized to keep counting and numbering consistent.
    """
    rows = df
    if df.count() > get_tuning(df.sparkSession, ROWS_PER_SLICE):
        partitioned = df.repartitionByRange(order_by).withColumn(
            "slice", spark_partition_id()
        )
        rows = materialize(partitioned, "ranges")
    numbered = with_running_aggregates(
        rows.withColumn("one", lit(1)),
        [],
        [order_by],
        number=RunningAggregate("sum", "one"),
    )
    return numbered.select(col("number").alias(output_col), *df.columns)
