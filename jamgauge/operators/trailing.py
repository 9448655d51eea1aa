"""Rolling sums over a trailing time window, computed per location at each reading.

Spark recomputes a sliding frame for every row, which is quadratic in the readings per window. That
is still fastest for most locations, so only the densest use a linear algorithm: every window is a
prefix (head) of one fixed period plus a suffix (tail) of the previous one, and two running sums give
both parts. Nothing is subtracted, so an extreme value can't corrupt later windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    when,
    zeroifnull,
)

from jamgauge.functions import clock
from jamgauge.operators.barrier import with_columns_barrier
from jamgauge.operators.series import RunningAggregate, with_running_aggregates
from jamgauge.operators.skew import (
    find_oversized_keys,
    salted_join,
    num_slices_for,
    with_key_sizes,
)
from jamgauge.session import ROWS_PER_SLICE, get_tuning
from jamgauge.sources.scratch import materialize

_MICROSECONDS = 1_000_000
# A single task processes a location's entire period if it fits within this many slices.
_SLICES_PER_TASK = 5


def _aggregate_inputs() -> dict[str, Column]:
    return {
        "count": col("value").isNotNull().cast("bigint"),
        "sum": zeroifnull("value"),
    }


def _sum_by_range_frame(readings: DataFrame, seconds: int) -> DataFrame:
    location_window = Window.partitionBy("location").orderBy(
        clock.to_microseconds("event_ts")
    )
    trailing_frame = location_window.rangeBetween(1 - seconds * _MICROSECONDS, 0)
    return readings.withColumns(
        {name: F.sum(name).over(trailing_frame) for name in _aggregate_inputs()}
    )


def _explode_heads_and_tails(rows: DataFrame, seconds: int) -> DataFrame:
    """Emit each row twice at the same `offset`: as a head in its period and a tail in the next."""
    offset = clock.to_microseconds("event_ts") % (seconds * _MICROSECONDS)
    is_own_period = col("own")
    return (
        with_columns_barrier(
            rows, period=clock.time_bucket("event_ts", seconds), offset=offset
        )
        .withColumn("own", explode(lit([True, False])))
        .withColumn("period", col("period") + (~is_own_period).cast("int"))
        .withColumns(
            {
                f"head_{name}": when(is_own_period, col(name))
                for name in _aggregate_inputs()
            }
        )
        .withColumns(
            {
                f"tail_{name}": when(~is_own_period, col(name))
                for name in _aggregate_inputs()
            }
        )
    )


def _combine_heads_and_tails(partial_sums: DataFrame, columns: list[str]) -> DataFrame:
    totals = {
        name: col(f"head_{name}") + zeroifnull(f"tail_{name}")
        for name in _aggregate_inputs()
    }
    return partial_sums.filter("own").withColumns(totals).select(*columns)


def _sum_by_periods(readings: DataFrame, seconds: int) -> DataFrame:
    period_window = Window.partitionBy("location", "period")
    head_frame = period_window.orderBy("offset")
    tail_frame = period_window.orderBy(desc("offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    running_sums = {
        f"{part}_{name}": F.sum(f"{part}_{name}").over(frame)
        for part, frame in (("head", head_frame), ("tail", tail_frame))
        for name in _aggregate_inputs()
    }
    return _combine_heads_and_tails(
        _explode_heads_and_tails(readings, seconds).withColumns(running_sums),
        readings.columns,
    )


def _sum_by_sliced_periods(readings: DataFrame, seconds: int) -> DataFrame:
    """Like `_sum_by_periods`, for when one period or timestamp has too many rows for a task."""
    keys = ["location", "event_ts"]
    timestamp_totals = readings.groupBy(*keys, "key_size").agg(
        count("*").alias("n_readings"),
        *[F.sum(name).alias(name) for name in _aggregate_inputs()],
    )
    num_slices = num_slices_for(
        col("key_size"), get_tuning(readings.sparkSession, ROWS_PER_SLICE)
    )
    sliced_df = _explode_heads_and_tails(
        materialize(timestamp_totals, "moments"), seconds
    ).withColumn("slice", floor(col("offset") / (seconds * _MICROSECONDS) * num_slices))
    running_sums = {
        f"{part}_{name}": RunningAggregate("sum", f"{part}_{name}", frame)
        for part, frame in (("head", "through"), ("tail", "after"))
        for name in _aggregate_inputs()
    }
    partial_sums = with_running_aggregates(
        sliced_df, ["location", "period"], ["offset", "own"], **running_sums
    )
    window_sums = materialize(
        _combine_heads_and_tails(
            partial_sums, [*keys, "n_readings", *_aggregate_inputs()]
        ),
        "sums",
    )
    base_df = readings.drop("key_size", *_aggregate_inputs())
    return salted_join(base_df, window_sums, keys, spread_by="reading_id")


def trailing_sums(readings: DataFrame, seconds: int) -> DataFrame:
    """Replace `value` with its rolling `count` and `sum` per location.

    The window is (event_ts - seconds, event_ts], including all readings with the same timestamp.
    """
    rows = readings.withColumns(_aggregate_inputs()).drop("value")
    oversized_keys = find_oversized_keys(
        rows, ["location"], clock.time_bucket("event_ts", seconds)
    )
    if not oversized_keys:
        return _sum_by_range_frame(rows, seconds)
    fits_in_task = oversized_keys.largest <= _SLICES_PER_TASK * get_tuning(
        rows.sparkSession, ROWS_PER_SLICE
    )
    linear_sum_fn = _sum_by_periods if fits_in_task else _sum_by_sliced_periods
    rows = with_key_sizes(rows, ["location"], oversized_keys)
    is_dense = col("key_size").isNotNull()
    sparse_sums = _sum_by_range_frame(rows.filter(~is_dense), seconds).drop("key_size")
    return sparse_sums.unionByName(
        linear_sum_fn(rows.filter(is_dense), seconds).drop("key_size")
    )
