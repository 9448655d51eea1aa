"""Historical dashboard KPIs as of each refresh tick.

Instead of building a snapshot per tick, each reading contributes a delta from its location's
previous state, and the totals are running sums of those deltas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log10,
    rint,
    try_divide,
    when,
)

from jamgauge.functions import clock
from jamgauge.functions.congestion import level_code
from jamgauge.functions.numbers import finite_or_null, is_finite
from jamgauge.operators import snapshot
from jamgauge.operators.readings import filter_dated, filter_displayable
from jamgauge.operators.series import (
    RunningAggregate,
    reduce_hot_keys,
    with_running_aggregates,
    slice_hot_keys,
)
from jamgauge.rules import LEVELS, TICK_SECONDS
from jamgauge.sources.scratch import materialize

# Speeds are summed separately per magnitude bucket, each spanning this many digits.
_DIGITS_PER_MAGNITUDE = 9


def _magnitude_bucket(speed: Column) -> Column:
    return when(F.abs(speed) < 10**_DIGITS_PER_MAGNITUDE, 0).otherwise(
        floor(log10(F.abs(speed)) / _DIGITS_PER_MAGNITUDE)
    )


def _find_outlier_magnitudes(readings: DataFrame) -> list[int]:
    """Return the nonzero magnitude buckets present in the data: usually none, and at most 34."""
    speed = col("current_speed")
    outliers = readings.filter(
        ((speed >= 10**_DIGITS_PER_MAGNITUDE) | (speed <= -(10**_DIGITS_PER_MAGNITUDE)))
        & is_finite(speed)
    )
    return sorted(
        row[0] for row in outliers.select(_magnitude_bucket(speed)).distinct().collect()
    )


def _metric_contributions(
    vehicles: Column, level: Column, speed: Column, magnitudes: list[int]
) -> dict[str, Column]:
    """Return one location's contribution to each network total.

    Totals are updated incrementally, which would accumulate floating-point error. To limit this,
    speeds are summed as exact integers plus small remainders, and outliers as exact decimals.
    """
    is_outlier = _magnitude_bucket(speed) > 0
    contributions = {
        "n_locations": vehicles.isNotNull().cast("bigint"),
        **{
            f"n_{name.lower()}": (level == code).cast("bigint")
            for code, name in enumerate(LEVELS, start=1)
        },
        "all_vehicles": vehicles.cast("bigint"),
        "n_speeds": speed.isNotNull().cast("bigint"),
        "whole_speeds": when(~is_outlier, rint(speed).try_cast("bigint")),
        "speed_remainders": when(~is_outlier, speed - rint(speed)),
    }
    for bucket in magnitudes:
        scaled = when(
            _magnitude_bucket(speed) == bucket,
            speed / 10.0 ** (bucket * _DIGITS_PER_MAGNITUDE),
        )
        contributions[f"speeds_{bucket}"] = scaled.cast("decimal(28, 18)")
    return {name: coalesce(value, lit(0)) for name, value in contributions.items()}


def _compute_tick_deltas(
    readings: DataFrame, tick_seconds: int, magnitudes: list[int]
) -> DataFrame:
    """Compute the change in each network total per `tick`.

    Hot location keys are first reduced to the few relevant readings per tick, then sliced.
    """
    state_cols = ("vehicles", "level", "speed")
    order_cols = snapshot.STORED_ORDER
    valid_readings = filter_dated(filter_displayable(readings)).select(
        "location",
        *order_cols,
        clock.ceil_time_bucket("event_ts", tick_seconds).alias("tick"),
        "vehicles",
        level_code().alias("level"),
        finite_or_null("current_speed").alias("speed"),
    )
    updates = reduce_hot_keys(
        slice_hot_keys(
            valid_readings, ["location"], clock.to_fractional_days("event_ts")
        ),
        lambda hot_rows: snapshot.select_candidates(
            hot_rows, order_cols, state_cols, keys=["tick", "location"]
        ),
    )
    prev_state = {
        f"old_{name}": RunningAggregate("last", name, "before") for name in state_cols
    }
    updates = with_running_aggregates(updates, ["location"], order_cols, **prev_state)
    old = _metric_contributions(
        *[col(f"old_{name}") for name in state_cols], magnitudes
    )
    new = _metric_contributions(
        *[coalesce(name, f"old_{name}") for name in state_cols], magnitudes
    )
    return updates.groupBy("tick").agg(
        *[F.sum(new[name] - old[name]).alias(name) for name in new]
    )


def compute_kpi_history(
    readings: DataFrame, tick_seconds: int = TICK_SECONDS
) -> DataFrame:
    """Compute the KPIs at every tick that has at least one reading."""
    magnitudes = _find_outlier_magnitudes(readings)
    deltas = materialize(
        _compute_tick_deltas(readings, tick_seconds, magnitudes), "changes"
    )
    running_sums = {
        name: RunningAggregate("sum", name) for name in deltas.drop("tick").columns
    }
    by_day = deltas.withColumn("slice", floor(col("tick") * tick_seconds / clock.DAY))
    totals = with_running_aggregates(by_day, [], ["tick"], **running_sums)
    mean_speed = try_divide(col("whole_speeds") + col("speed_remainders"), "n_speeds")
    for bucket in magnitudes:
        scaled_contribution = try_divide(
            col(f"speeds_{bucket}").cast("double"), "n_speeds"
        )
        mean_speed += scaled_contribution * 10.0 ** (bucket * _DIGITS_PER_MAGNITUDE)
    return totals.select(
        clock.time_bucket_start("tick", tick_seconds).alias("tick"),
        "n_locations",
        "n_high",
        "n_medium",
        "n_low",
        (col("all_vehicles") / col("n_locations")).alias("avg_vehicles"),
        mean_speed.alias("avg_speed_kmh"),
    )
