"""Streaming alerts on individual readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from jamgauge.analytics.distributions import compute_typical_speeds
from jamgauge.functions import clock
from jamgauge.functions.numbers import is_finite
from jamgauge.operators import messages
from jamgauge.operators.readings import TIME_OF_WEEK, with_time_of_week
from jamgauge.operators.series import (
    RunningAggregate,
    with_running_aggregates,
    slice_hot_keys,
)
from jamgauge.operators.skew import salted_join
from jamgauge.rules import HIGH
from jamgauge.streaming.base import StreamJob, cached


class LevelAlerts(StreamJob):
    """Appends each location's level changes to `alerts`, ignoring duplicate and out-of-order data.

    Batches must be in arrival order. The `accepted` state table stores each location's latest
    reading. Out-of-order readings are detected with a running maximum, so even one location's
    readings can be split across tasks, whereas a stateful function would process them sequentially.
    """

    def start(self, raw_messages: DataFrame) -> list[StreamingQuery]:
        readings = messages.analyze(raw_messages, self.limits)
        readings = readings.filter(col("event_ts") <= col("arrived_at"))
        level = col("congestion_level").alias("level")
        arrival = struct("arrived_at", "message_id", level, "sent_level")
        arrivals = readings.select("location", "event_ts", arrival.alias("arrival"))
        return [self._each_batch(arrivals, self._apply)]

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        state_table = self.table("accepted")
        first_arrival = F.min("arrival").alias("first")
        deduplicated = (
            state_table.plus(batch_df)
            .groupBy("location", "event_ts")
            .agg(first_arrival)
        )
        with cached(deduplicated.select("location", "event_ts", "first.*")) as arrivals:
            readings = arrivals.withColumn("reading", struct("event_ts", "level"))
            # Rows from the state table have a null arrival time, so they sort first.
            position = coalesce(clock.to_fractional_days("arrived_at"), lit(-1.0))
            with_previous = with_running_aggregates(
                slice_hot_keys(readings, ["location"], position),
                ["location"],
                ["arrived_at", "message_id"],
                newest=RunningAggregate("max", "reading", "before"),
            )
            level = col("level")
            previous_level = col("newest.level")
            should_alert = when(previous_level.isNull(), level == HIGH).otherwise(
                (col("event_ts") > col("newest.event_ts")) & (level != previous_level)
            )
            alerts = with_previous.filter(should_alert & col("message_id").isNotNull())
            level_columns = (
                previous_level.alias("previous_level"),
                "level",
                "sent_level",
            )
            alerts = alerts.select("message_id", "location", "event_ts", *level_columns)
            self.table("alerts").append(alerts, batch_id)
            latest_state = struct(
                lit(None).cast("timestamp_ntz").alias("arrived_at"),
                lit(None).cast("bigint").alias("message_id"),
                max_by("level", "event_ts").alias("level"),
                lit(None).cast("string").alias("sent_level"),
            )
            state_table.replace(
                arrivals.groupBy("location").agg(
                    F.max("event_ts").alias("event_ts"), latest_state.alias("arrival")
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        """Return the alerts without the stored `sent_level`, the level the producer reported."""
        return self.table("alerts").read().drop("sent_level")


class BaselineAlerts(StreamJob):
    """Appends readings well below the typical speed for their location and hour to `alerts`.

    The `baselines` table is computed from historical readings on first start and never refreshed.
    """

    def start(
        self, raw_messages: DataFrame, readings: DataFrame, share: float = 0.75
    ) -> list[StreamingQuery]:
        baselines = self.table("baselines")
        if not baselines.exists():
            baselines.replace(compute_typical_speeds(readings))
        speed = col("current_speed")
        live = with_time_of_week(
            messages.analyze(raw_messages, self.limits).filter(is_finite(speed))
        )
        joined = salted_join(
            live, baselines.read(), TIME_OF_WEEK, spread_by="message_id"
        )
        alerts = joined.filter(speed < share * col("typical_speed")).select(
            "message_id",
            "location",
            "event_ts",
            "congestion_level",
            speed,
            "typical_speed",
        )
        return [self._append_files(alerts, "alerts")]

    def result(self) -> DataFrame:
        return self._read_files("alerts")
