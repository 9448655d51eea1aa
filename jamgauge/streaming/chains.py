"""Pipelines that run several streaming jobs from one entry point with shared thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from jamgauge.functions import clock
from jamgauge.operators import dashboard
from jamgauge.operators.trend import Trend
from jamgauge.rules import THRESHOLDS, Thresholds
from jamgauge.sources import csv_folder
from jamgauge.sources.table import Table
from jamgauge.sources.topic import FolderTopic
from jamgauge.streaming.alerts import LevelAlerts
from jamgauge.streaming.base import await_all
from jamgauge.streaming.csv_intake import LiveDashboard
from jamgauge.streaming.ingest import Analyzer, Producer, with_fetch_order


def _publish_map(
    rows: DataFrame, locations_df: DataFrame, output_path: str
) -> DataFrame:
    """Write each location's latest reading to `map_layer`, breaking ties by highest congestion."""
    sort_key = struct(
        clock.parse_iso("timestamp"), -col("current_speed"), -col("ratio"), "vehicles"
    )
    latest_reading = max_by(
        struct("congestion_level", "vehicles", "current_speed"), "order"
    )
    latest_df = (
        rows.withColumn("order", sort_key)
        .groupBy("location")
        .agg(latest_reading.alias("shown"))
    )
    layer_df = dashboard.map_layer(
        latest_df.select("location", "shown.*"), locations_df
    )
    return Table(rows.sparkSession, f"{output_path}/map_layer").replace(layer_df).read()


def responses_to_map(
    responses_df: DataFrame,
    locations_df: DataFrame,
    output_path: str,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Run the producer, analyzer and map in sequence, writing `messages`, `csv` and `map_layer`."""
    spark = responses_df.sparkSession
    topic = FolderTopic(f"{output_path}/messages")
    await_all(
        Producer(spark, output_path, topic, limits=thresholds).start(responses_df)
    )
    readings_df = Analyzer(
        spark, output_path, f"{output_path}/csv", limits=thresholds
    ).run(topic.stream(spark))
    return _publish_map(readings_df, locations_df, output_path)


def responses_to_alerts(
    responses_df: DataFrame,
    locations_df: DataFrame,
    output_path: str,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Run the `responses_to_map` pipeline and return level `alerts` raised from the same messages.

    Alerts are generated in fetch order, so responses must arrive in that order.
    Each alert includes its message's congestion level and its location's level on the final map.
    """
    spark = responses_df.sparkSession
    topic = FolderTopic(f"{output_path}/messages")
    await_all(
        Producer(spark, output_path, topic, limits=thresholds).start(
            responses_df, traced=True
        )
    )
    analyzer = Analyzer(spark, output_path, f"{output_path}/csv", limits=thresholds)
    alerts_job = LevelAlerts(spark, output_path, limits=thresholds)
    raw_df = topic.stream(spark)
    await_all([*analyzer.start(raw_df), *alerts_job.start(with_fetch_order(raw_df))])
    layer_df = _publish_map(analyzer.result(), locations_df, output_path)
    alerts_df = (
        alerts_job.table("alerts")
        .read()
        .withColumnRenamed("sent_level", "sender_level")
    )
    map_levels_df = layer_df.select("location", col("level").alias("map_level"))
    return alerts_df.drop("message_id").join(map_levels_df, "location", "left")


def messages_to_dashboard(
    raw_df: DataFrame,
    locations_df: DataFrame,
    csv_path: str,
    output_path: str,
    trigger_interval: str | None = None,
    thresholds: Thresholds = THRESHOLDS,
    trend: Trend = Trend(),
) -> LiveDashboard:
    """Write analyzer output to a shared CSV directory and run the dashboard on all files in it.

    File names do not indicate write order across writers, so timestamp ties are resolved by
    taking the maximum value. Returns the dashboard after both jobs terminate.
    """
    spark = raw_df.sparkSession
    analyzer_queries = Analyzer(
        spark, output_path, csv_path, trigger_interval, thresholds
    ).start(raw_df)
    if not trigger_interval:
        await_all(analyzer_queries)
    dashboard_job = LiveDashboard(spark, output_path, trigger_interval)
    files_df = csv_folder.stream_files(spark, csv_path)
    await_all(
        [
            *analyzer_queries,
            *dashboard_job.start(files_df, locations_df, trend, greatest_wins=True),
        ]
    )
    return dashboard_job
