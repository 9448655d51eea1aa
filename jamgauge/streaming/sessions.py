"""Activity sessions and inactivity gaps per location, published while still open.

Spark's session windows are emitted only after they close, so these jobs implement their own
sessionization and store open sessions in their tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lead, when
from pyspark.sql.streaming import StreamingQuery

from jamgauge.functions import clock
from jamgauge.functions.congestion import is_high
from jamgauge.functions.numbers import finite_or_null
from jamgauge.operators import messages
from jamgauge.sources.table import Table
from jamgauge.streaming.base import StreamJob, cached

GAP_SECONDS = 5 * clock.MINUTE


def _partial_sessions(
    df: DataFrame, time_col: str, gap_seconds: int, *aggs: Column
) -> DataFrame:
    """Pre-aggregate by location and gap-sized time bucket, which cannot span two sessions."""
    return (
        df.groupBy("location", clock.time_bucket(time_col, gap_seconds).alias("period"))
        .agg(F.min(time_col).alias("start_ts"), F.max(time_col).alias("last_ts"), *aggs)
        .drop("period")
    )


def _merged(
    df: DataFrame, gap_seconds: int, **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Merge each location's intervals that overlap or are at most `gap_seconds` apart."""
    window_spec = Window.partitionBy("location").orderBy("start_ts")
    prev_max_end = F.max("last_ts").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("start_ts") - prev_max_end > clock.interval(gap_seconds)
    agg_funcs = {"start_ts": F.min, "last_ts": F.max, **agg_funcs}
    return (
        df.withColumn("breaks", is_new_session)
        .withColumn("spell", count_if("breaks").over(window_spec))
        .groupBy("location", "spell")
        .agg(*[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()])
        .drop("spell")
    )


class JamSessions(StreamJob):
    """Sessionizes each location's HIGH readings, with a default session gap of five minutes.

    The `sessions` table is partitioned by the hour of each session's last reading. Batches may
    arrive in any order; each rewrites only the hours from one gap before its oldest reading onward.
    """

    @property
    def sessions(self) -> Table:
        return self.table("sessions", partition_by="hour")

    def start(
        self, raw_df: DataFrame, gap_seconds: int = GAP_SECONDS
    ) -> list[StreamingQuery]:
        jams = messages.on_time(messages.analyze(raw_df, self.limits)).filter(is_high())
        projected = jams.select("location", "event_ts", "current_speed", "vehicles")
        return [self._each_batch(projected, partial(self._apply, gap_seconds))]

    def _apply(self, gap_seconds: int, batch_df: DataFrame, batch_id: int) -> None:
        aggs = [
            count("*").alias("n_readings"),
            F.min(finite_or_null("current_speed")).alias("min_speed"),
            F.max("vehicles").alias("peak_vehicles"),
        ]
        hour = clock.time_bucket("last_ts", clock.HOUR)
        with cached(
            _partial_sessions(batch_df, "event_ts", gap_seconds, *aggs)
        ) as intervals:
            cutoff = clock.time_bucket(
                F.min("start_ts") - clock.interval(gap_seconds), clock.HOUR
            )
            first_hour = intervals.agg(cutoff).first()[0]
            partitions = [] if first_hour is None else self.sessions.partitions()
            hours = [
                partition for partition in partitions if int(partition) >= first_hour
            ]
            sessions = _merged(
                self.sessions.plus(intervals.withColumn("hour", hour), hours),
                gap_seconds,
                n_readings=F.sum,
                min_speed=F.min,
                peak_vehicles=F.max,
            )
            self.sessions.replace_partitions(
                sessions.withColumn("hour", hour), batch_id, hours
            )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("hour")


class SilenceAlerts(StreamJob):
    """Raises alerts for locations with no valid message for five minutes of broker time by default.

    Batches must be in arrival order. The 'open' partition of the `alerts` table holds the currently
    inactive locations; the commit that closes an alert permanently removes it from that partition.
    """

    @property
    def alerts(self) -> Table:
        return self.table("alerts", partition_by="status")

    def start(
        self, raw_df: DataFrame, gap_seconds: int = GAP_SECONDS
    ) -> list[StreamingQuery]:
        arrivals = messages.valid(messages.parse(raw_df)).select(
            "location", "arrived_at"
        )
        return [self._each_batch(arrivals, partial(self._apply, gap_seconds))]

    def _apply(self, gap_seconds: int, batch_df: DataFrame, batch_id: int) -> None:
        last_seen = self.table("last_heard")
        sessions = _merged(
            last_seen.plus(_partial_sessions(batch_df, "arrived_at", gap_seconds)),
            gap_seconds,
        )
        resumed_at = lead("start_ts").over(
            Window.partitionBy("location").orderBy("start_ts")
        )
        with cached(sessions.withColumn("resumed_at", resumed_at)) as sessions:
            now = sessions.agg(F.max("last_ts")).scalar()
            closed = col("resumed_at").isNotNull()
            alerts = sessions.filter(
                closed | (now - col("last_ts") > clock.interval(gap_seconds))
            )
            alerts = alerts.select(
                "location",
                col("last_ts").alias("silent_since"),
                "resumed_at",
                when(closed, "closed").otherwise("open").alias("status"),
            )
            self.alerts.append(alerts, batch_id, replacing=["open"])
            last_seen.replace(sessions.filter(~closed).drop("resumed_at"), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("status")
