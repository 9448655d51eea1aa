"""Topic monitoring metrics per minute of arrival time, including the current, incomplete minute.

Metrics are accumulated as sums in tables partitioned by hour, so batches may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from jamgauge.functions import clock
from jamgauge.operators import messages, quantiles
from jamgauge.operators.readings import with_event_time
from jamgauge.rules import ON_TIME_SECONDS
from jamgauge.sources.table import Table
from jamgauge.streaming.base import StreamJob
from jamgauge.streaming.merging import merge_partial_aggregates

_PERIOD_KEYS = ["minute_start", "hour"]


def _period_columns() -> list[Column]:
    minute = clock.time_bucket_start(
        clock.time_bucket("arrived_at", clock.MINUTE), clock.MINUTE
    )
    return [
        minute.alias("minute_start"),
        clock.time_bucket("arrived_at", clock.HOUR).alias("hour"),
    ]


class _MinuteMetricsJob(StreamJob):
    @property
    def minutes(self) -> Table:
        return self.table("minutes", partition_by="hour")

    def result(self) -> DataFrame:
        return self.minutes.read().drop("hour")


class DeliveryLag(_MinuteMetricsJob):
    """Measures the lag between each reading's event time and its arrival on the topic.

    The `lags` table stores reading counts per minute and lag value, which gives exact quantiles.
    """

    def start(self, raw_df: DataFrame) -> list[StreamingQuery]:
        readings = messages.analyze(raw_df).filter(col("event_ts").isNotNull())
        lag = clock.seconds_between("event_ts", "arrived_at").alias("lag")
        return [self._each_batch(readings.select(*_period_columns(), lag), self._apply)]

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_aggs = batch_df.groupBy(*_PERIOD_KEYS, "lag").count()
        lags = merge_partial_aggregates(
            self.table("lags", partition_by="hour"), partial_aggs, batch_id, count=F.sum
        )
        histogram = quantiles.histogram(
            lags, _PERIOD_KEYS, col("lag"), n=F.sum("count")
        )
        lag, n = col("value"), col("n")
        metrics = (
            quantiles.with_cumulative_counts(histogram, _PERIOD_KEYS)
            .groupBy(*_PERIOD_KEYS)
            .agg(
                F.sum(n).alias("n_readings"),
                F.sum(when(lag > ON_TIME_SECONDS, n).otherwise(0)).alias("n_late"),
                F.sum(when(lag < 0, n).otherwise(0)).alias("n_ahead"),
                F.max(lag).alias("max_lag"),
                quantiles.quantile(0.5).alias("p50_lag"),
                quantiles.quantile(0.95).alias("p95_lag"),
            )
        )
        self.minutes.replace_partitions(metrics, batch_id)


class TopicHealth(_MinuteMetricsJob):
    """Counts messages and bytes by `outcome`: a rejection reason, a timing fault or 'on_time'."""

    def start(self, raw_df: DataFrame) -> list[StreamingQuery]:
        outcomes = with_event_time(messages.parse(raw_df)).select(
            *_period_columns(),
            coalesce("reason", messages.timing_fault(), lit("on_time")).alias(
                "outcome"
            ),
            zeroifnull(octet_length("value")).alias("size"),
        )
        return [self._each_batch(outcomes, self._apply)]

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_aggs = batch_df.groupBy(*_PERIOD_KEYS, "outcome").agg(
            count("*").alias("n_messages"), F.sum("size").alias("n_bytes")
        )
        merge_partial_aggregates(
            self.minutes, partial_aggs, batch_id, n_messages=F.sum, n_bytes=F.sum
        )
