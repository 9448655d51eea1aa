"""Congestion level durations and transitions per location.

All analyses use readings with a known level, deduplicated by location and timestamp. Readings more
than an hour apart aren't treated as consecutive, since the level during the gap is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    struct,
    when,
)

from jamgauge.functions import clock
from jamgauge.functions.congestion import is_high, level_code, level_name
from jamgauge.functions.numbers import finite_or_null
from jamgauge.operators.readings import filter_known_level, build_timeline
from jamgauge.operators.series import runs, steps
from jamgauge.rules import LEVELS, STALE_SECONDS


def _has_next_before_stale() -> Column:
    """Return whether the next reading occurs before the run's last reading becomes stale."""
    return clock.is_within_seconds("last_ts", "next_ts", STALE_SECONDS)


def _compute_level_runs(readings: DataFrame) -> DataFrame:
    """Run-length encode readings by `level`, adding `next_level`. This yields far fewer rows."""
    timeline = build_timeline(filter_known_level(readings), level=level_code())
    return runs(timeline, "level", STALE_SECONDS).withColumns(
        {"level": level_name(col("level")), "next_level": level_name(col("next_value"))}
    )


def time_in_level(readings: DataFrame) -> DataFrame:
    """Compute the seconds spent at each level per location and day.

    A level lasts until the next reading, capped at one hour. A location's final reading has zero
    duration. Intervals that cross midnight are split between days.
    """
    stale_at = col("last_ts") + clock.interval(STALE_SECONDS)
    end_ts = least(coalesce("next_ts", "last_ts"), stale_at)
    midnight = col("day").cast("timestamp_ntz")
    next_midnight = midnight + clock.interval(clock.DAY)

    def sum_level_seconds(level: str) -> Column:
        duration = when(col("level") == level, col("held")).otherwise(clock.interval(0))
        return clock.duration_seconds(F.sum(duration)).alias(f"{level.lower()}_seconds")

    return (
        _compute_level_runs(readings)
        .withColumn("end_ts", end_ts)
        .withColumn("day", explode(clock.date_range("start_ts", "end_ts")))
        .withColumn(
            "held", least("end_ts", next_midnight) - greatest("start_ts", midnight)
        )
        .filter(col("held") > clock.interval(0))
        .groupBy("location", "day")
        .agg(*map(sum_level_seconds, LEVELS))
    )


def compute_level_transitions(readings: DataFrame) -> DataFrame:
    """Compute Markov chain transition counts and probabilities between levels per location."""
    self_transitions = struct(
        col("level").alias("to_level"), (col("n_readings") - 1).alias("n")
    )
    exit_transition = struct(
        col("next_level").alias("to_level"),
        _has_next_before_stale().cast("bigint").alias("n"),
    )
    total_outgoing = F.sum("n_transitions").over(
        Window.partitionBy("location", "from_level")
    )
    return (
        _compute_level_runs(readings)
        .select(
            "location",
            col("level").alias("from_level"),
            inline(array(self_transitions, exit_transition)),
        )
        .filter(col("n") > 0)
        .groupBy("location", "from_level", "to_level")
        .agg(F.sum("n").alias("n_transitions"))
        .withColumn("probability", col("n_transitions") / total_outgoing)
    )


def compute_level_flapping(readings: DataFrame) -> DataFrame:
    """Count level changes reverted by the next reading, for each location that changes level.

    A high share means the speed hovers around a threshold, so change alerts are mostly noise.
    """
    is_level_change = clock.is_within_seconds(
        "previous.last_ts", "start_ts", STALE_SECONDS
    )
    is_reverted = (
        (col("n_readings") == 1)
        & _has_next_before_stale()
        & (col("next_level") == col("previous.level"))
    )
    return (
        steps(_compute_level_runs(readings), ["location"], "start_ts", is_level_change)
        .groupBy("location")
        .agg(count("*").alias("n_changes"), count_if(is_reverted).alias("n_taken_back"))
        .withColumn("flicker_share", col("n_taken_back") / col("n_changes"))
    )


def onsets(readings: DataFrame) -> DataFrame:
    """Return the location and event_ts of each HIGH reading that follows a MEDIUM or LOW one."""
    becomes_high = col("jammed") & ~col("previous.jammed")
    is_consecutive = clock.is_within_seconds(
        "previous.event_ts", "event_ts", STALE_SECONDS
    )
    timeline = build_timeline(filter_known_level(readings), jammed=is_high())
    transitions = steps(
        timeline, ["location"], "event_ts", becomes_high & is_consecutive
    )
    return transitions.select("location", "event_ts")


def find_jam_episodes(readings: DataFrame) -> DataFrame:
    """Find runs of HIGH readings. cleared_at is null if the jam is ongoing or ends in an outage."""
    timeline = build_timeline(
        filter_known_level(readings),
        jammed=is_high(),
        min_speed=finite_or_null("current_speed"),
        peak_vehicles=col("vehicles"),
    )
    aggregates = {"min_speed": F.min, "peak_vehicles": F.max}
    return runs(
        timeline, "jammed", STALE_SECONDS, aggregates, where=col("jammed")
    ).select(
        "location",
        "start_ts",
        "last_ts",
        when(_has_next_before_stale(), col("next_ts")).alias("cleared_at"),
        "n_readings",
        *aggregates,
    )
