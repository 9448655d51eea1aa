"""Comparison of congestion levels with the control room's incident log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    min_by,
    stack,
    struct,
    when,
    zeroifnull,
)

from jamgauge.functions import clock
from jamgauge.functions.congestion import is_high
from jamgauge.operators.readings import filter_known_level, filter_named
from jamgauge.operators.series import (
    RunningAggregate,
    with_running_aggregates,
    slice_hot_keys,
)
from jamgauge.rules import STALE_SECONDS
from jamgauge.sources.scratch import materialize

# Incident kinds that indicate a blocked road.
BLOCKAGE_KINDS = ("accident", "closure")


def filter_incidents(incidents: DataFrame, *kinds: str) -> DataFrame:
    """Return incidents of the given kinds that have a location and a valid time range."""
    has_valid_range = col("start_ts") < col("end_ts")
    return filter_named(incidents).filter(col("kind").isin(*kinds) & has_valid_range)


def _asof_join_incident_bounds(incidents: DataFrame, readings: DataFrame) -> DataFrame:
    """Return start and end rows for each incident, with its location's aggregates as of that time.

    Boundary rows are unioned with the readings and sort before readings with the same timestamp.
    Running aggregates then cover all incidents in one pass, regardless of duration or overlap.
    """
    timeline = (
        filter_known_level(readings)
        .groupBy("location", "event_ts")
        .agg(max_by(is_high().cast("int"), "reading_id").alias("high"))
        .withColumn("reading", lit(1))
    )
    bounds = stack(lit(2), lit(-1), "start_ts", lit(1), "end_ts").alias(
        "sign", "event_ts"
    )
    boundary_rows = incidents.select("incident_id", "kind", "location", bounds)
    events = materialize(
        timeline.unionByName(boundary_rows, allowMissingColumns=True), "filed-entries"
    )
    event_ts = col("event_ts")
    events = events.withColumns(
        {
            "seen_at": when(col("reading") == 1, event_ts),
            "high_at": when(col("high") == 1, event_ts),
        }
    )
    return with_running_aggregates(
        slice_hot_keys(events, ["location"], clock.to_fractional_days("event_ts")),
        ["location"],
        ["event_ts", "reading"],
        readings=RunningAggregate("sum", "reading"),
        highs=RunningAggregate("sum", "high"),
        last_seen=RunningAggregate("max", "seen_at"),
        last_high=RunningAggregate("max", "high_at"),
        next_high=RunningAggregate("min", "high_at", "after"),
    ).filter(col("reading").isNull())


def compute_detection_latency(incidents: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the detection outcome and time to the first HIGH reading per accident or closure.

    The outcome is 'unobserved' if there are no readings in the period, 'missed' if none is HIGH,
    'already_high' if the last prior reading was HIGH and not stale, and 'flagged' otherwise.
    """
    sign = col("sign")
    start_state = min_by(
        struct("event_ts", "last_seen", "last_high", "next_high"), sign
    )
    incident_stats = (
        _asof_join_incident_bounds(
            filter_incidents(incidents, *BLOCKAGE_KINDS), readings
        )
        .groupBy("incident_id", "location", "kind")
        .agg(
            F.sum(sign * zeroifnull("readings")).alias("n_readings"),
            F.sum(sign * zeroifnull("highs")).alias("n_high"),
            start_state.alias("start"),
        )
    )
    was_high = col("start.last_high") == col("start.last_seen")
    is_fresh = clock.is_within_seconds(
        "start.last_seen", "start.event_ts", STALE_SECONDS
    )
    outcome = (
        when(col("n_readings") == 0, "unobserved")
        .when(col("n_high") == 0, "missed")
        .when(was_high & is_fresh, "already_high")
        .otherwise("flagged")
    )
    lag = when(
        col("n_high") > 0, clock.seconds_between("start.event_ts", "start.next_high")
    )
    return incident_stats.withColumns({"lag_seconds": lag, "outcome": outcome}).drop(
        "start"
    )
