"""Scalability tests for physical plans and data skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from jamgauge import session
from jamgauge.analytics import reports, speeds
from jamgauge.jobs import derived
from jamgauge.operators import quantiles, skew
from jamgauge.operators.readings import build_timeline
from jamgauge.operators.series import is_sliced
from jamgauge.operators.skew import salted_join
from jamgauge.plans import catalog
from jamgauge.sources.inputs import load
from tests.comparing import (
    assert_matches_statement,
    assert_rows,
    get_physical_plan,
    collect_rows,
)

ROWS, TASKS = 60_000, 12


def get_query_plan(spark, data_dir, name):
    return get_physical_plan(catalog.all_queries()[name](spark, data_dir))


def count_operators(plan_text, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "name", ["parse_messages", "classified_readings", "level_disagreement"]
)
def test_documents_are_parsed_once(spark, small_data, name):
    """Only invalid documents are parsed a second time, to check their JSON syntax."""
    first_fields = re.findall(
        r"from_json\(StructField\(([a-z]+)", get_query_plan(spark, small_data, name)
    )
    assert first_fields == ["objects", "intact"]


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("classified_readings", 0),
        ("derived_field_audit", 0),
        ("history_column_health", 1),
        ("congestion_episodes", 1),
        ("time_in_level", 1),
        ("level_transitions", 1),
        ("level_flicker", 1),
        ("sudden_slowdowns", 1),
        ("frozen_feeds", 1),
        ("rolling_speed", 1),
        ("peak_hours", 1),
    ],
)
def test_plan_has_one_scan_and_no_extra_shuffles(spark, small_data, name, shuffles):
    plan = get_query_plan(spark, small_data, name)
    assert (
        count_operators(plan, "Scan parquet"),
        count_operators(plan, "Exchange"),
    ) == (1, shuffles)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_data):
    plan = get_query_plan(spark, small_data, "reporting_gaps")
    assert "ReadSchema: struct<location:string,event_ts:timestamp_ntz>" in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(event_ts\)", plan)
    day_df = derived.filter_by_days(
        load(spark, small_data, "readings"), [date(2025, 3, 6)]
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_ts", get_physical_plan(day_df)
    )


def test_snapshot_applies_window_group_limit_before_shuffle(spark, small_data):
    assert "row_number(), 1, Partial" in get_query_plan(
        spark, small_data, "latest_per_location"
    )


@pytest.fixture
def lopsided(spark, configure):
    """Skewed readings, one per second, with a third at one location. Disables auto-broadcast."""
    configure(
        {
            session.ROWS_PER_SLICE: 200,
            "spark.sql.shuffle.partitions": TASKS,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    return spark.range(ROWS).selectExpr(
        "id AS reading_id",
        "if(id % 3 = 0, 'Hub', concat('Place ', id % 1000)) AS location",
        "10 + id / 1e3 AS current_speed",
        "TIMESTAMP_NTZ '2025-03-03 00:00:00' + INTERVAL 1 SECOND * id AS event_ts",
    )


def assert_balanced_partitions(df):
    """Assert that the row count is preserved and every partition is under twice the average size.

    Without skew handling, the hot key alone would fill a partition to four times the average.
    """
    sizes = [0] * 2 * TASKS
    for *_, partition_id in collect_rows(df.withColumn("task", spark_partition_id())):
        sizes[partition_id] += 1
    assert sum(sizes) == ROWS and max(sizes) < 2 * ROWS / TASKS


def test_timeline_splits_hot_key_across_partitions(lopsided):
    assert_balanced_partitions(build_timeline(lopsided, speed=col("current_speed")))
    assert not is_sliced(
        build_timeline(lopsided.filter("location <> 'Hub'"), speed=lit(1))
    )


def test_duplicates_are_partially_aggregated_before_shuffle(lopsided):
    duplicate_ts = expr("if(location = 'Hub', TIMESTAMP_NTZ '2025-03-03', event_ts)")
    timeline_df = build_timeline(
        lopsided.withColumn("event_ts", duplicate_ts), id=col("reading_id")
    )
    assert "partial_max_by" in get_physical_plan(timeline_df)
    assert_rows(timeline_df.filter("location = 'Hub'").select("id"), [(ROWS - 3,)])


def test_cumulative_counts_split_hot_key_across_partitions(lopsided):
    histogram_df = quantiles.histogram(lopsided, ["location"], col("current_speed"))
    assert_balanced_partitions(
        quantiles.with_cumulative_counts(histogram_df, ["location"])
    )


@pytest.mark.parametrize("listed_keys", [10_000, 0])
def test_salted_join_splits_hot_key_across_partitions(
    lopsided, monkeypatch, listed_keys
):
    monkeypatch.setattr(skew, "MOST_BROADCAST_KEYS", listed_keys)
    counts_df = lopsided.groupBy("location").agg(count("*").alias("n_readings"))
    assert_balanced_partitions(
        salted_join(lopsided, counts_df, ["location"], spread_by="reading_id")
    )


def test_finds_all_oversized_keys(spark, configure):
    configure({session.ROWS_PER_BUCKET: 1})
    df = spark.range(50_000).select((col("id") % 30_000).alias("key"))
    sized_df = skew.with_key_sizes(df, ["key"], skew.find_oversized_keys(df, ["key"]))
    assert_rows(sized_df.groupBy("key_size").count(), [(2, 40_000), (None, 10_000)])


def test_rolling_mean_splits_hot_key_across_partitions(lopsided):
    assert_balanced_partitions(speeds.compute_rolling_mean(lopsided))


def test_rolling_mean_buckets_dense_locations_by_time(spark, configure, awkward_data):
    configure({session.ROWS_PER_BUCKET: 5})
    smoothed_df = speeds.compute_rolling_mean(load(spark, awkward_data, "readings"))
    assert count_operators(get_physical_plan(smoothed_df), "Union") == 1
    assert_matches_statement(smoothed_df, awkward_data, "rolling_speed")


def test_peak_hours_partition_count_scales_with_input_size(lopsided, configure):
    readings = lopsided.withColumn("vehicles", col("reading_id") % 7)
    expected = collect_rows(reports.peak_hours(readings))
    configure({session.ROWS_PER_TASK: ROWS // 100, session.ROWS_PER_SLICE: ROWS})
    peaks_df = reports.peak_hours(readings)
    assert peaks_df.rdd.getNumPartitions() >= 100
    assert_rows(peaks_df, expected)
