"""Tables and messages derived from the stored history."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from jamgauge.analytics import distributions, reports, speeds
from jamgauge.functions import clock
from jamgauge.operators import messages
from jamgauge.sources.table import Table
from jamgauge.sources.topic import Topic


def filter_by_days(readings: DataFrame, days: Collection[date]) -> DataFrame:
    """Filter readings to the given days.

    The timestamp range allows predicate pushdown to the Parquet scan; the date list does not.
    """
    start, end = (
        lit(day).cast("timestamp_ntz")
        for day in (min(days), max(days) + timedelta(days=1))
    )
    event_ts = col("event_ts")
    in_range = (event_ts >= start) & (event_ts < end)
    return readings.filter(in_range & clock.to_date(event_ts).isin(*days))


def write_hourly_rollup(
    readings: DataFrame, output_path: str, days: Collection[date] = ()
) -> DataFrame:
    """Write hourly statistics partitioned by day and return the full table.

    Overwrites the partitions for `days`, defaulting to the days present in the readings. Other
    partitions are unchanged.
    """
    stats = reports.compute_hourly_stats(
        filter_by_days(readings, days) if days else readings
    )
    table = Table(readings.sparkSession, output_path, partition_by="day")
    table.replace_partitions(
        stats.withColumn("day", clock.to_date("hour_start")), also=days
    )
    return table.read().drop("day")


def count_distinct_locations(readings: DataFrame, output_path: str) -> DataFrame:
    """Write hourly sketches and return hourly and daily estimates from all stored sketches.

    Overwrites only the partitions present in the readings, so a daily run needs only that day's
    readings.
    """
    table = Table(readings.sparkSession, output_path, partition_by="day")
    new_sketches = distributions.build_hourly_location_sketches(readings)
    sketches = table.replace_partitions(
        new_sketches.withColumn("day", clock.to_date("hour_start"))
    ).read()
    hourly_estimates = distributions.estimate_distinct_locations(
        sketches, "hour", clock.HOUR
    )
    return hourly_estimates.unionByName(
        distributions.estimate_distinct_locations(sketches, "day", clock.DAY)
    )


def write_freeflow_versions(readings: DataFrame, output_path: str) -> DataFrame:
    """Write and return each location's free-flow speeds with their validity intervals."""
    return (
        Table(readings.sparkSession, output_path)
        .replace(speeds.build_freeflow_versions(readings))
        .read()
    )


def replay(readings: DataFrame, topic: Topic, compress: bool = True) -> DataFrame:
    """Publish stored readings as messages and return reading_id, timestamp and value.

    Compression is enabled by default because the JSON is many times larger than the stored data.
    """
    encoded = messages.encode(
        readings.withColumn("timestamp", clock.format_iso("event_ts"))
    )
    topic.publish(encoded, compress)
    return encoded.select("reading_id", "timestamp", "value")
