"""Exact quantiles for groups of any size.

Spark's `percentile` keeps all distinct values of a group in one task's memory. This module builds
a histogram first, then ranks its values with a window, slice by slice for large groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    count,
    floor,
    least,
    lit,
    log1p,
    signum,
    when,
)

from jamgauge.operators.series import (
    RunningAggregate,
    is_sliced,
    with_running_aggregates,
    slice_keys,
    slice_hot_keys,
)
from jamgauge.operators.skew import salted_join
from jamgauge.sources.scratch import materialize

# Values are sliced on a logarithmic scale, where the first unit spans 0 to about 400.
_LOG_UNIT = 6.0
# The relative error of the distinct counts that decide whether to slice.
_APPROX_TOLERANCE = 0.2


def histogram(
    df: DataFrame, keys: Sequence[str], value: Column, **aggregates: Column
) -> DataFrame:
    """Aggregate by group and distinct `value`; by default, compute only the row count `n`.

    Only the first key is used to decide whether a group needs slicing, as it is far cheaper to count.
    """
    position = signum("value") * log1p(least(F.abs("value"), lit(1e300))) / _LOG_UNIT
    distinct_count = approx_count_distinct("value", _APPROX_TOLERANCE)
    values = slice_hot_keys(
        df.withColumn("value", value), keys[:1], position, distinct_count
    )
    counts = values.groupBy(*slice_keys(values, keys), "value").agg(
        *[
            aggregate.alias(name)
            for name, aggregate in {"n": count("*"), **aggregates}.items()
        ]
    )
    return materialize(counts, "histogram") if is_sliced(counts) else counts


def with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add per-group row counts to a histogram: `below` (rows with a smaller value) and `total`."""
    return with_running_aggregates(
        counts,
        keys,
        ["value"],
        below=RunningAggregate("sum", "n", "through"),
        total=RunningAggregate("sum", "n", "all"),
    ).withColumn("below", col("below") - col("n"))


def quantile(q: float, window: WindowSpec | None = None) -> Column:
    """Aggregate a `with_cumulative_counts` group to its interpolated value at q * (total - 1)."""

    def group_max(column: Column) -> Column:
        return F.max(column) if window is None else F.max(column).over(window)

    position = q * (col("total") - 1)
    lower = group_max(when(col("below") <= floor(position), col("value")))
    upper = group_max(when(col("below") <= ceil(position), col("value")))
    fraction = group_max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )


def top_mean(one_in: int) -> Column:
    """Aggregate a `with_cumulative_counts` group to the mean of its top ceil(total / one_in) rows."""
    top_n = ceil(col("total") / one_in)
    n_included = least("n", col("below") + col("n") - (col("total") - top_n))
    return F.sum(when(n_included > 0, n_included * col("value"))) / F.max(top_n)


def medians(
    counts: DataFrame, keys: Sequence[str], output_col: str, min_rows: int = 1
) -> DataFrame:
    """Return the median and n_readings of each histogram group with at least `min_rows` rows."""
    eligible = with_cumulative_counts(counts, keys).filter(col("total") >= min_rows)
    return eligible.groupBy(*keys).agg(
        quantile(0.5).alias(output_col), F.sum("n").alias("n_readings")
    )


def medians_and_deviations(
    counts: DataFrame, keys: Sequence[str], min_rows: int
) -> DataFrame:
    """Like `medians`, but return both `median` and `mad`, the median absolute deviation."""
    deviation = F.abs(col("value") - col("median"))
    keys_with_median = [*keys, "median"]
    if is_sliced(counts):
        group_medians = materialize(
            medians(counts, keys, "median", min_rows), "medians"
        )
        joined = salted_join(
            counts.drop("slice"), group_medians, keys, spread_by="value"
        )
        deviations = histogram(joined, keys_with_median, deviation, n=F.sum("n"))
    else:
        deviations = (
            with_cumulative_counts(counts, keys)
            .filter(col("total") >= min_rows)
            .withColumn("median", quantile(0.5, Window.partitionBy(*keys)))
            .select(*keys_with_median, deviation.alias("value"), "n")
        )
    return medians(deviations, keys_with_median, "mad")
