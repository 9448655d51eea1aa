"""Optimizer barrier that prevents repeated evaluation of expensive column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but prevent downstream filters from re-evaluating them.

    Predicate pushdown inlines a projection's expressions into the filter once per reference, so a
    filter on five parsed fields would parse each document six times. Spark doesn't push filters on
    generated columns below the generator, and this one emits exactly one row per input row.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    computed_struct = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(*passthrough_cols, inline(array(computed_struct)))
