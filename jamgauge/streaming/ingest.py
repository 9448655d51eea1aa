"""Ingestion jobs that move readings from the traffic service to the topic, then to CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, when
from pyspark.sql.streaming import StreamingQuery

from jamgauge.functions import clock
from jamgauge.operators import messages, responses
from jamgauge.operators.readings import with_event_time
from jamgauge.rules import THRESHOLDS, Thresholds
from jamgauge.schemas import FIELDS, MESSAGE
from jamgauge.sources import csv_folder
from jamgauge.sources.topic import Topic
from jamgauge.streaming.base import StreamJob, cached


def with_fetch_order(raw_df: DataFrame) -> DataFrame:
    """Use each traced message's `response_id` and `fetched_at` as `message_id` and `arrived_at`."""
    trace = from_json(
        col("value").cast("string"), "response_id bigint, fetched_at string"
    )
    return raw_df.select("value", inline(array(trace))).select(
        col("response_id").alias("message_id"),
        col("fetched_at").try_cast("timestamp_ntz").alias("arrived_at"),
        "value",
    )


class Producer(StreamJob):
    """Publishes one JSON message per usable response. `folder` holds only the checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: Topic,
        every: str | None = None,
        limits: Thresholds = THRESHOLDS,
    ) -> None:
        super().__init__(spark, folder, every, limits)
        self.topic = topic

    def start(
        self, flow_responses: DataFrame, traced: bool = False
    ) -> list[StreamingQuery]:
        """Start publishing. If `traced`, include each response's `response_id` and `fetched_at`."""
        trace = (
            ["response_id", clock.format_iso("fetched_at").alias("fetched_at")]
            if traced
            else []
        )
        readings = responses.derive_metrics(
            responses.parse(flow_responses), self.limits
        )
        encoded = messages.encode(readings, *trace)
        return [self._start(self.topic.stream_writer(encoded), "producer")]

    def result(self) -> DataFrame:
        """Decode all messages on the topic, preserving the congestion level as sent."""
        decoded = from_json(col("value").cast("string"), MESSAGE)
        return self.topic.read(self.spark).select(inline(array(decoded)))


class Analyzer(StreamJob):
    """Appends valid, classified messages to a CSV directory. `folder` holds only the checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        csv_path: str,
        every: str | None = None,
        limits: Thresholds = THRESHOLDS,
    ) -> None:
        super().__init__(spark, folder, every, limits)
        self.csv_path = csv_path

    def start(self, raw_df: DataFrame) -> list[StreamingQuery]:
        appender = csv_folder.CsvAppender(self.spark, self.csv_path)

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            appender.append(batch_df, f"{batch_id:012d}-{self._query_id('analyzer')}")

        readings = messages.parse_and_classify(
            raw_df.select("value"), self.limits
        ).select(*FIELDS)
        return [self._each_batch(readings, append_batch, "analyzer")]

    def result(self) -> DataFrame:
        return csv_folder.read_written_csv(self.spark, self.csv_path)


class Quarantine(StreamJob):
    """Routes messages to the `valid` or `quarantine` table, parsing each message once."""

    def start(self, raw_df: DataFrame) -> list[StreamingQuery]:
        parsed = messages.parse(raw_df.select("message_id", "arrived_at", "value"))
        pruned = parsed.withColumn(
            "value", when(col("reason").isNotNull(), col("value"))
        )
        return [self._each_batch(pruned, self._apply)]

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            readings = with_event_time(
                messages.classify(messages.valid(batch_df), self.limits)
            )
            valid_df = readings.select("message_id", "arrived_at", *FIELDS, "event_ts")
            self.table("valid").append(valid_df, batch_id)
            self.table("quarantine").append(messages.rejected(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.table("quarantine").read()
