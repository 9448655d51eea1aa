"""Polling health metrics per sweep and per location, and allocation of the request budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    sqrt,
    try_divide,
    when,
)

from jamgauge.functions import clock
from jamgauge.functions.congestion import speed_ratio
from jamgauge.operators import responses
from jamgauge.operators.readings import hourly, filter_plausible
from jamgauge.sources.scratch import materialize


def _outcome_counts() -> list[Column]:
    outcome = col("outcome")
    return [
        count_if(outcome == "ok").alias("n_usable"),
        count_if(outcome == "no_response").alias("n_timeouts"),
        count_if(outcome == "http_error").alias("n_http_errors"),
        count_if(outcome.isin("bad_body", "no_speeds")).alias("n_bad_bodies"),
    ]


def compute_sweep_health(flow_responses: DataFrame) -> DataFrame:
    """Compute the poll, location and outcome counts and the duration of each polling sweep."""
    duration = clock.seconds_between(F.min("fetched_at"), F.max("fetched_at"))
    return (
        responses.parse_distinct(flow_responses)
        .groupBy("timestamp")
        .agg(
            count("*").alias("n_polls"),
            count_distinct("location").alias("n_locations"),
            *_outcome_counts(),
            duration.alias("duration_seconds"),
        )
    )


def compute_location_health(flow_responses: DataFrame) -> DataFrame:
    """Compute each location's poll outcome counts and the duration of its current failure streak.

    The producer silently skips failed polls, so the dashboard can't show this.
    """
    last_usable = F.max(when(col("outcome") == "ok", col("fetched_at")))
    failing_since = coalesce(last_usable, F.min("fetched_at"))
    return (
        responses.parse_distinct(flow_responses)
        .groupBy("location")
        .agg(
            count("*").alias("n_polls"),
            *_outcome_counts(),
            last_usable.alias("last_usable_at"),
            clock.seconds_between(failing_since, F.max("fetched_at")).alias(
                "failing_seconds"
            ),
        )
    )


def build_polling_plan(readings: DataFrame) -> DataFrame:
    """Reallocate the current request budget across locations according to their volatility.

    `volatility` is the root mean square of the hour-over-hour change in the speed ratio. If ratios
    follow random walks, polling in proportion to it minimizes the squared error between polls.
    Every location gets a baseline of one poll per hour so that none goes stale. A location that
    never reported in two consecutive hours has no volatility estimate and keeps its current rate.
    """
    ratio = speed_ratio(col("current_speed"), col("freeflow_speed"))
    location_window = Window.partitionBy("location").orderBy("hour_start")
    is_consecutive = clock.is_within_seconds(
        lag("hour_start").over(location_window), "hour_start", clock.HOUR
    )
    location_stats = (
        hourly(
            filter_plausible(readings),
            count("*").alias("polls"),
            avg(ratio).alias("ratio"),
        )
        .withColumn(
            "change",
            when(is_consecutive, col("ratio") - lag("ratio").over(location_window)),
        )
        .groupBy("location")
        .agg(
            avg("polls").alias("polls_per_hour"),
            sqrt(avg(col("change") ** 2)).alias("volatility"),
        )
    )
    location_stats = materialize(location_stats, "volatilities")
    with_volatility = location_stats.filter(col("volatility").isNotNull())
    extra_polls_per_unit = with_volatility.agg(
        try_divide(F.sum(col("polls_per_hour") - 1), F.sum("volatility"))
    ).scalar()
    planned_rate = coalesce(
        1 + extra_polls_per_unit * col("volatility"), "polls_per_hour"
    )
    return location_stats.withColumn("planned_per_hour", planned_rate).withColumn(
        "planned_interval_seconds", clock.HOUR / col("planned_per_hour")
    )
