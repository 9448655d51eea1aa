"""Skew-resistant window operations that spread a hot key's rows across tasks.

A window partitioned by location sorts that location's whole history in one task, and one location
may hold a third of the data. `slice_hot_keys` detects such keys first. If there are none, the
operators here use plain windows. Otherwise the series gets a `slice` column:

* It is null for a regular key.
* For a hot key it numbers consecutive ranges of bounded size. Windows run within slices, and a
  second step over one or two rows per slice propagates the results across slice boundaries.

How a series is sliced never changes a result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
)

from jamgauge.functions import clock
from jamgauge.operators.skew import find_hot_keys, num_slices_for, with_key_sizes
from jamgauge.session import ROWS_PER_SLICE, get_tuning

Summaries = Mapping[str, Callable[[str], Column]]


def slice_hot_keys(
    df: DataFrame, keys: Sequence[str], position: Column, size: Column | None = None
) -> DataFrame:
    """If there are hot keys, add `slice`, which for each is non-decreasing in `position`.

    Each whole unit of `position`, such as a day, is split into as many equal-width slices as the
    key's largest unit needs. This eagerly scans `df` to count its rows, or to compute the `size`
    aggregate if given, so slice before aggregating rather than after.
    """
    hot_keys = find_hot_keys(
        df, keys, floor(position), count("*") if size is None else size
    )
    if not hot_keys:
        return df
    slices_per_unit = num_slices_for(
        col("key_size"), get_tuning(df.sparkSession, ROWS_PER_SLICE)
    )
    with_sizes = with_key_sizes(df, keys, hot_keys)
    return with_sizes.withColumn("slice", floor(position * slices_per_unit)).drop(
        "key_size"
    )


def is_sliced(series: DataFrame) -> bool:
    return "slice" in series.columns


def slice_keys(series: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the partition columns for a window over the series."""
    return [*keys, "slice"] if is_sliced(series) else list(keys)


def reduce_hot_keys(
    series: DataFrame, reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `reducer` to the rows of hot keys only. Other keys aren't worth the extra shuffle."""
    if not is_sliced(series):
        return series
    is_hot = col("slice").isNotNull()
    # The null literal lets Spark prune this scan when a query selects only the hot keys.
    regular_rows = series.filter(~is_hot).withColumn("slice", lit(None).cast("bigint"))
    return regular_rows.unionByName(reducer(series.filter(is_hot)))


def steps(
    series: DataFrame, keys: Sequence[str], order_by: str, where: Column
) -> DataFrame:
    """Add `previous`, the key's preceding row, and filter by `where`, which may reference it.

    `previous` is a struct, or null for a key's first row. `order_by` must be unique within a key.
    """
    row = struct(
        *[name for name in series.columns if name not in slice_keys(series, keys)]
    )
    slice_window = Window.partitionBy(*slice_keys(series, keys)).orderBy(order_by)
    with_previous = series.withColumn("previous", lag(row).over(slice_window))
    if not is_sliced(series):
        return with_previous.filter(where)
    at_boundary = col("slice").isNotNull() & (
        col("previous").isNull() | col("ends_slice")
    )
    # The first and last rows of a key's slices share one partition; other rows stay split by slice.
    boundary_window = Window.partitionBy(
        *keys, when(~at_boundary, col("slice"))
    ).orderBy(order_by)
    return (
        with_previous.withColumn(
            "ends_slice", lead(order_by).over(slice_window).isNull()
        )
        .filter(at_boundary | where)
        .withColumn("previous", coalesce("previous", lag(row).over(boundary_window)))
        .filter(where)
        .drop("ends_slice")
    )


def _merge_adjacent_runs(
    partial_runs: DataFrame,
    partition_keys: Sequence[str],
    value_col: str,
    max_gap_seconds: int | None,
    aggregates: Summaries,
) -> DataFrame:
    """Merge adjacent partial runs per partition. Only an `open` one can extend its predecessor."""
    window = Window.partitionBy(*partition_keys).orderBy("start_ts")
    prev_last_ts = lag("last_ts").over(window)
    continues_run = col("open") & (lag(value_col).over(window) == col(value_col))
    if max_gap_seconds is not None:
        continues_run &= clock.is_within_seconds(
            prev_last_ts, "start_ts", max_gap_seconds
        )
    flagged = partial_runs.withColumns(
        {
            "starts": when(continues_run, 0).otherwise(1),
            "open": prev_last_ts.isNull(),
            "next_ts": coalesce("next_ts", lead("start_ts").over(window)),
            "next_value": coalesce("next_value", lead(value_col).over(window)),
        }
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        flagged.withColumn("run", F.sum("starts").over(cumulative_window))
        .groupBy(*partition_keys, "run", value_col)
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("last_ts").alias("last_ts"),
            max_by("next_ts", "start_ts").alias("next_ts"),
            max_by("next_value", "start_ts").alias("next_value"),
            F.sum("n_readings").alias("n_readings"),
            bool_or("open").alias("open"),
            *[aggregate(name).alias(name) for name, aggregate in aggregates.items()],
        )
    )


def runs(
    timeline: DataFrame,
    value_col: str,
    max_gap_seconds: int | None = None,
    aggregates: Summaries | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Return each location's maximal runs of consecutive readings with the same `value_col`.

    A run has start_ts, last_ts, n_readings, its starting slice if any, and the next_ts and
    next_value of the following reading. `aggregates` maps additional columns to `F.min`, `F.max` or
    `F.sum`. Runs that don't satisfy `where` are dropped as soon as they are known to be complete.
    """
    aggregates = aggregates or {}
    where = lit(True) if where is None else where
    singleton_runs = timeline.withColumns(
        {
            "start_ts": col("event_ts"),
            "last_ts": col("event_ts"),
            "next_ts": lit(None),
            "next_value": lit(None),
            "n_readings": lit(1),
            "open": lit(True),
        }
    )
    partition_keys = slice_keys(timeline, ["location"])
    merged_runs = _merge_adjacent_runs(
        singleton_runs, partition_keys, value_col, max_gap_seconds, aggregates
    )
    if is_sliced(timeline):
        # Only a slice's first and last runs can cross a boundary, so only they share a partition.
        is_hot = col("slice").isNotNull()
        at_boundary = is_hot & (col("open") | col("next_ts").isNull())
        partial_runs = merged_runs.filter(at_boundary | where).withColumn(
            "apart", when(~at_boundary, col("slice"))
        )
        aggregates = {**aggregates, "slice": F.min}
        merged_runs = _merge_adjacent_runs(
            partial_runs, ["location", "apart"], value_col, max_gap_seconds, aggregates
        )
    return merged_runs.filter(where).drop("apart", "run", "open")


class RunningAggregate(NamedTuple):
    """A column aggregate over a key's rows before, through or after the current row, or all rows.

    'last' returns the last non-null value and supports only the 'before' and 'through' frames.
    """

    aggregate: Literal["sum", "min", "max", "last"]
    column: str
    rows: Literal["before", "through", "after", "all"] = "through"


def _null_safe_add(a: Column, b: Column) -> Column:
    return coalesce(a + b, a, b)


# Each entry pairs an aggregate function with a combiner for two nullable partial results.
_AGGREGATES = {
    "sum": (F.sum, _null_safe_add),
    "min": (F.min, least),
    "max": (F.max, greatest),
    "last": (
        partial(last, ignorenulls=True),
        lambda earlier, later: coalesce(later, earlier),
    ),
}


def _window_frame(
    keys: Sequence[str], order_by: Sequence[str], rows: str
) -> WindowSpec:
    # Spark evaluates an unbounded-following frame in quadratic time, so 'after' reverses the sort.
    direction = desc if rows == "after" else asc
    end = {"through": Window.currentRow, "all": Window.unboundedFollowing}.get(rows, -1)
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, end)


def _compute_slice_carry(
    series: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return a `carried` struct per slice: the key's other slices' contribution to each aggregate."""
    slice_totals, carry_exprs = [], []
    for name, (agg_type, column, rows) in aggregates.items():
        aggregate, _ = _AGGREGATES[agg_type]
        cross_slice_window = _window_frame(
            keys, ["slice"], "before" if rows == "through" else rows
        )
        if agg_type == "last":
            slice_total = max_by(
                column, when(col(column).isNotNull(), struct(*order_by))
            )
        else:
            slice_total = aggregate(column)
        slice_totals.append(slice_total.alias(name))
        carry_exprs.append(aggregate(name).over(cross_slice_window).alias(name))
    return (
        series.filter(col("slice").isNotNull())
        .groupBy(*keys, "slice")
        .agg(*slice_totals)
        .select(*keys, "slice", struct(*carry_exprs).alias("carried"))
    )


def with_running_aggregates(
    series: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each key's whole series; null where the frame has no values.

    A sliced series is read twice, so materialize it first if it is expensive to compute.
    """
    window_exprs, combined_exprs = {}, {}
    for name, (agg_type, column, rows) in aggregates.items():
        aggregate, combine = _AGGREGATES[agg_type]
        window_exprs[name] = aggregate(column).over(
            _window_frame(slice_keys(series, keys), order_by, rows)
        )
        # For 'all', the carried value already includes the row's own slice.
        combine = coalesce if rows == "all" else combine
        combined_exprs[name] = combine(col("carried")[name], col(name))
    if not is_sliced(series):
        return series.withColumns(window_exprs)
    return (
        series.withColumns(window_exprs)
        .join(
            _compute_slice_carry(series, keys, order_by, aggregates),
            [*keys, "slice"],
            "left",
        )
        .withColumns(combined_exprs)
        .drop("carried")
    )
