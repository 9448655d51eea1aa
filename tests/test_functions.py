import math
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, struct

from jamgauge.functions import clock, congestion, numbers
from jamgauge.rules import Thresholds
from tests.sample_data import INF, NAN


def evaluate(spark, schema, rows, expression):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def generate_rounding_edge_cases():
    rng = random.Random(1)
    ties = [step / 2000 for step in range(-2000, 4001)]
    near_ties = [
        math.nextafter(tie, direction) for tie in ties for direction in (-INF, INF)
    ]
    ratios = [
        speed / freeflow for freeflow in range(1, 121) for speed in range(freeflow)
    ]
    return ties + near_ties + ratios + [rng.uniform(-1e6, 1e6) for _ in range(2000)]


@pytest.mark.parametrize("decimals", [1, 2, 3])
def test_round_exact_matches_python_round(spark, decimals):
    values = generate_rounding_edge_cases() + [1e300, -1.7e308, 5e-324, INF]
    rounded = evaluate(
        spark, "x double", values, numbers.round_exact(col("x"), decimals)
    )
    assert rounded == [round(value, decimals) for value in values]


def test_format_fixed_matches_python_and_is_empty_for_null_or_nan(spark):
    values = generate_rounding_edge_cases() + [INF, -INF]
    formatted = evaluate(
        spark, "x double", values + [None, NAN], numbers.format_fixed(col("x"), 2)
    )
    assert formatted == [f"{value:.2f}" for value in values] + ["", ""]


def test_congestion_level_at_threshold_boundaries(spark):
    cases = {
        (11.9, 1.0): "HIGH",
        (12.0, 0.9): "MEDIUM",
        (19.9, 1.0): "MEDIUM",
        (20.0, 0.8): "LOW",
        (40.0, 0.599): "HIGH",
        (40.0, 0.6): "MEDIUM",
        (40.0, 0.799): "MEDIUM",
        (None, 0.5): "HIGH",
        (None, 0.7): "MEDIUM",
        (None, 0.95): "LOW",
        (NAN, 0.95): "LOW",
        (5.0, NAN): "HIGH",
        (NAN, NAN): "LOW",
    }
    level = congestion.congestion_level(col("speed"), col("ratio"))
    assert evaluate(spark, "speed double, ratio double", cases, level) == list(
        cases.values()
    )


def test_out_of_order_thresholds_are_rejected():
    with pytest.raises(ValueError):
        Thresholds(high_speed=30)


def test_ratio_and_vehicles_stay_in_range(spark):
    cases = {
        (25.0, 50.0): (0.5, 275),
        (90.0, 50.0): (1.0, 50),
        (-4.0, 50.0): (0.0, 500),
        (30.0, 0.0): (1.0, 50),
        (30.0, -1.0): (1.0, 50),
        (5.0, 80.0): (0.0625, 471),
    }
    ratio = congestion.speed_ratio(col("current"), col("freeflow"))
    result_struct = struct(ratio, congestion.estimated_vehicles(ratio))
    assert evaluate(
        spark, "current double, freeflow double", cases, result_struct
    ) == list(cases.values())


def test_parse_iso_accepts_only_valid_timestamps(spark):
    valid = [
        "2025-03-09T02:30:00",
        "2024-02-29T23:59:59.5",
        "0001-01-01T00:00:00.000001",
    ]
    invalid = [
        None,
        "",
        "2025-03-09",
        "2025-03-09 02:30:00",
        " 2025-03-09T02:30:00",
        "2025-03-09T02:30:00\n",
        "2025-03-09T02:30:00Z",
        "2025-03-09T02:30:00.",
        "2025-03-09T02:30:00.1234567",
        "2025-02-29T00:00:00",
        "2025-03-09T24:00:00",
        "2025-03-09T23:59:60",
        "0000-01-01T00:00:00",
    ]
    parsed = evaluate(spark, "text string", valid + invalid, clock.parse_iso("text"))
    assert parsed == [datetime.fromisoformat(text) for text in valid] + [None] * len(
        invalid
    )


def test_clock_functions_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 30, 0, 120_000),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    result_struct = struct(
        clock.format_iso("t"),
        clock.time_bucket_start(clock.time_bucket("t", clock.HOUR), clock.HOUR),
    )
    assert evaluate(spark, "t timestamp_ntz", timestamps, result_struct) == [
        (ts.isoformat(), ts.replace(minute=0, second=0, microsecond=0))
        for ts in timestamps
    ]


def test_ceil_time_bucket_rounds_up_only_past_boundary(spark):
    timestamps = [datetime(2025, 3, 9, 2, 0, 10), datetime(2025, 3, 9, 2, 0, 10, 1)]
    bucket_start = clock.time_bucket_start(clock.ceil_time_bucket("t", 10), 10)
    rounded = evaluate(spark, "t timestamp_ntz", timestamps, bucket_start)
    assert [ts.second for ts in rounded] == [10, 20]
