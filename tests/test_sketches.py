"""Test that approximate queries stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from jamgauge.plans import catalog
from jamgauge.plans.live.queries import approx_delivery_lag
from jamgauge.plans.reports.queries import (
    approx_congested_locations,
    approx_speed_percentiles,
)
from tests.comparing import collect_rows, sql_rows


@pytest.fixture(scope="module")
def wide_data(spark, tmp_path_factory):
    """High-cardinality data with more locations and speeds than a sketch can represent exactly."""
    data_dir = tmp_path_factory.mktemp("wide")
    spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 'Hub', concat('Place ', id % 40000)) AS location",
        "if(id % 7 = 0 AND id % 2 = 0, 'HIGH', 'LOW') AS congestion_level",
        "exp(sin(id) * 4) AS current_speed",
        "TIMESTAMP_NTZ '2025-03-03 08:00:00' + INTERVAL 1 HOUR * (id % 2) AS event_ts",
    ).write.parquet(str(data_dir / "readings.parquet"))
    return str(data_dir)


def assert_quantiles(estimates, quantiles, values):
    values, n = sorted(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, q in zip(estimates, quantiles, strict=True):
        assert values[0] <= estimate <= values[-1]
        assert bisect_left(values, estimate) <= (q + 0.01) * n + 1
        assert bisect_right(values, estimate) >= (q - 0.01) * n - 1


@pytest.mark.parametrize("source", ["awkward_data", "wide_data"])
def test_approx_speed_percentiles(spark, request, source):
    data_dir = request.getfixturevalue(source)
    speeds_by_location = dict(
        sql_rows(
            data_dir,
            """SELECT location, list(current_speed) FROM readings
            WHERE location <> '' AND isfinite(current_speed) GROUP BY ROLLUP (location)""",
        )
    )
    for scope, location, n, *estimates in collect_rows(
        approx_speed_percentiles(spark, data_dir)
    ):
        values = speeds_by_location.pop(location)
        assert (scope, n) == ("all" if location is None else "location", len(values))
        assert_quantiles(estimates, (0.15, 0.5, 0.85), values)
    assert not speeds_by_location


@pytest.mark.parametrize("source", ["awkward_data", "wide_data"])
def test_approx_distinct_location_counts(spark, request, source):
    data_dir = request.getfixturevalue(source)
    exact = sql_rows(
        data_dir,
        """SELECT period, date_trunc(period, event_ts), count(*), count(DISTINCT location),
            count(DISTINCT location) FILTER (congestion_level = 'HIGH')
        FROM (SELECT *, unnest(['hour', 'day']) AS period FROM readings)
        WHERE location <> '' AND event_ts IS NOT NULL GROUP BY 1, 2""",
    )
    estimated = collect_rows(approx_congested_locations(spark, data_dir))
    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)
        assert (actual[4] == 0) == (expected[4] == 0)


@pytest.mark.parametrize("source", ["awkward_data", "medium_data"])
def test_approx_delivery_lag(spark, request, source):
    data_dir = request.getfixturevalue(source)
    lags_by_minute = dict(
        sql_rows(
            data_dir,
            f"""SELECT date_trunc('minute', arrived_at),
                list((epoch_us(arrived_at) - epoch_us(event_ts)) / 1e6)
            FROM ({catalog.load_statement("arrived_readings")}) WHERE event_ts IS NOT NULL GROUP BY 1""",
        )
    )
    for minute, *counts, p50, p95 in collect_rows(approx_delivery_lag(spark, data_dir)):
        lags = lags_by_minute.pop(minute)
        n_late = sum(lag > 600 for lag in lags)
        n_future = sum(lag < 0 for lag in lags)
        assert counts == [len(lags), n_late, n_future, max(lags)]
        assert_quantiles((p50, p95), (0.5, 0.95), lags)
    assert not lags_by_minute
