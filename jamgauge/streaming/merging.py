"""Merge a micro-batch into a time-partitioned table, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from jamgauge.sources.table import Table
from jamgauge.streaming.base import cached


def merge_partial_aggregates(
    table: Table,
    partial_aggs: DataFrame,
    batch_id: int,
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Merge partial aggregates into the table and return all rows of the affected partitions.

    The table itself holds the state, so no watermark is needed and late data is never dropped.
    """
    keys = [name for name in partial_aggs.columns if name not in agg_funcs]
    aggs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    if not table.exists():
        return table.replace(partial_aggs.groupBy(*keys).agg(*aggs), batch_id).read()
    with cached(partial_aggs):
        partitions = table.partitions_of(partial_aggs)
        table.replace_partitions(
            table.plus(partial_aggs, partitions).groupBy(*keys).agg(*aggs), batch_id
        )
    return table.read(partitions)
