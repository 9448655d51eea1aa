"""Tests for model accuracy on held-out data and for data leakage."""

import itertools
import math
import random
import re
import threading
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnan, when

from jamgauge import schemas
from jamgauge.models import calibration, day_types, imputation, incidents, jam_duration
from jamgauge.models.next_hour import OnsetRisk, SpeedForecast
from jamgauge.plans import catalog
from jamgauge.sources.inputs import load
from jamgauge.sources.table import Table
from tests.comparing import assert_rows, get_physical_plan, collect_rows, sql_rows
from tests.pooling import prefetch_test_results
from tests.sample_data import INF, MONDAY, NAN, awkward, reading, write_tables

HOURLY_SPEEDS_SQL = f"""
    SELECT location, date_trunc('hour', event_ts) AS hour, avg(current_speed) AS outcome
    FROM ({catalog.load_statement("measured_readings")}) GROUP BY ALL"""
HOURLY_JAMS_SQL = f"""
    SELECT location, date_trunc('hour', event_ts) AS hour,
        bool_or(congestion_level = 'HIGH') AS outcome
    FROM ({catalog.load_statement("graded_readings")}) GROUP BY ALL"""
# Rows that every model must ignore.
INVALID_READINGS = [
    reading(-1, None, MONDAY, speed=1.0, ratio=0.0),
    reading(-2, "", MONDAY, speed=1.0, ratio=0.0),
    reading(-3, "Road 1", None, speed=1.0, ratio=0.0),
    reading(-4, "Road 1", MONDAY, speed=NAN, ratio=NAN),
    reading(-5, "Road 1", MONDAY, speed=INF, ratio=None),
]
TEST_DAY_HOUR_PAIRS_SQL = """
    FROM hours AS now JOIN hours AS before
        ON before.location = now.location AND before.hour = now.hour - INTERVAL 1 HOUR
    WHERE now.hour >= (SELECT max(hour)::DATE FROM hours)"""
# Reference SQL for the rows each query must predict, with their ground-truth labels.
CASES = {
    "forecast_speed": f"""
        WITH hours AS ({HOURLY_SPEEDS_SQL})
        SELECT now.location, now.hour, before.outcome, now.outcome {TEST_DAY_HOUR_PAIRS_SQL}""",
    "predict_congestion_onset": f"""
        WITH hours AS ({HOURLY_JAMS_SQL})
        SELECT now.location, now.hour, now.outcome {TEST_DAY_HOUR_PAIRS_SQL} AND NOT before.outcome""",
    "predict_jam_duration": f"""
        SELECT location, start_ts, (epoch_us(cleared_at) - epoch_us(start_ts)) / 6e7
        FROM ({catalog.load_statement("congestion_episodes")})
        WHERE cleared_at IS NOT NULL AND start_ts >= (SELECT max(event_ts)::DATE FROM readings)""",
    "impute_hourly_speeds": f"""
        WITH hours AS ({HOURLY_SPEEDS_SQL})
        SELECT location, hour, outcome,
            outcome IS NOT NULL AND (length(location) + day(hour) + hour(hour)) % 10 = 0
        FROM (SELECT DISTINCT location FROM hours) JOIN (SELECT DISTINCT hour FROM hours) ON true
        LEFT JOIN hours USING (location, hour)""",
}


@pytest.fixture
def readings(spark, medium_data):
    return load(spark, medium_data, "readings")


@pytest.fixture
def noon(readings):
    """Noon of the test day."""
    latest_ts = readings.agg(F.max("event_ts")).first()[0]
    return latest_ts.replace(hour=12, minute=0, second=0, microsecond=0)


def report(spark, output_dir):
    return Table(spark, f"{output_dir}/report").read().first()


def perturb_readings(readings, condition):
    """Overwrite the speed, ratio and level of readings that match the SQL condition."""
    overrides = {"current_speed": 3.0, "ratio": 0.9, "congestion_level": "MEDIUM"}
    matches = (
        expr(condition) & ~isnan("current_speed") & col("current_speed").isNotNull()
    )
    return readings.withColumns(
        {
            name: when(matches, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


@pytest.fixture(scope="module")
def folders(tmp_path_factory, medium_data, awkward_data):
    """Data directories by name. The dull_* sets have one location whose level alternates hourly."""
    data_dirs = {"medium": medium_data, "awkward": awkward_data}
    for name, days in (("dull_day", 1), ("dull_days", 2)):
        times = [MONDAY + timedelta(hours=hour) for hour in range(24 * days)]
        rows = [
            reading(n, "A", time, level=("HIGH", "LOW")[n % 2])
            for n, time in enumerate(times)
        ]
        data_dir = tmp_path_factory.mktemp(name)
        data_dirs[name] = write_tables(
            data_dir, readings=rows, locations=[], incidents=[]
        )
    return data_dirs


@pytest.fixture(scope="module")
def learnt(request, spark, folders):
    yield from prefetch_test_results(
        request,
        lambda name, source: catalog.all_queries()[name](
            spark, folders[source]
        ).toArrow(),
    )


@pytest.mark.parametrize("source", ["medium", "awkward"])
@pytest.mark.parametrize("name", CASES)
def test_every_case_gets_a_finite_prediction(learnt, folders, name, source):
    result = learnt(name, source)
    assert_rows(
        result.select(result.column_names[:-1]), sql_rows(folders[source], CASES[name])
    )
    assert np.isfinite([row[-1] for row in collect_rows(result)]).all()


@pytest.mark.parametrize("name", catalog.get_area_queries("learning"))
@pytest.mark.parametrize("source", ["dull_day", "dull_days"])
def test_models_handle_degenerate_training_data(learnt, name, source):
    result = collect_rows(learnt(name, source))
    if name == "detect_incidents":
        # The speed never changes, so there is no blockage, but the feed is frozen throughout.
        last_ts = MONDAY + timedelta(hours={"dull_day": 23, "dull_days": 47}[source])
        assert [row[:4] for row in result] == [("A", MONDAY, last_ts, "feed_fault")]
    else:
        assert result and np.isfinite([row[-1] for row in result]).all()


def test_forecast_beats_previous_hour_baseline(spark, readings, tmp_path):
    test_pdf = SpeedForecast(spark, str(tmp_path)).fit_and_test(readings).toPandas()
    forecasts = (test_pdf.predicted_speed, test_pdf.previous_speed)
    errors = [(forecast - test_pdf.actual_speed).abs().mean() for forecast in forecasts]
    assert errors[0] < 0.85 * errors[1]
    assert report(spark, tmp_path) == pytest.approx((len(test_pdf), *errors))


def test_onset_risk_meets_min_auc_and_reports_metrics(spark, readings, tmp_path):
    test_pdf = OnsetRisk(spark, str(tmp_path)).fit_and_test(readings).toPandas()
    probs = test_pdf.probability.to_numpy()
    jammed = test_pdf.jammed.to_numpy()
    roc_auc = (np.sign(probs[jammed, None] - probs[~jammed]).mean() + 1) / 2
    assert roc_auc >= 0.75
    assert report(spark, tmp_path).roc_area == pytest.approx(roc_auc)
    assert report(spark, tmp_path).brier_score == pytest.approx(
        ((probs - jammed) ** 2).mean()
    )


@pytest.mark.parametrize("model", [SpeedForecast, OnsetRisk])
def test_saved_model_does_not_leak_future_data(spark, readings, noon, tmp_path, model):
    def select_noon(predictions_df):
        prediction_col = predictions_df.columns[-1]
        return predictions_df.where(f"hour_start = '{noon}'").select(
            "location", prediction_col
        )

    expected = dict(
        collect_rows(
            select_noon(model(spark, str(tmp_path / "a")).fit_and_test(readings))
        )
    )
    perturbed_df = perturb_readings(readings, f"event_ts >= '{noon.date()}'")
    model(spark, str(tmp_path / "b")).fit_and_test(perturbed_df)
    last_hour_df = readings.where(
        f"event_ts >= '{noon - timedelta(hours=1)}' AND event_ts < '{noon}'"
    )
    actual = dict(
        collect_rows(
            select_noon(model(spark, str(tmp_path / "b")).predict(last_hour_df))
        )
    )
    assert expected and {name: actual[name] for name in expected} == pytest.approx(
        expected
    )


def test_jam_duration_beats_median_baseline_without_leakage(
    spark, readings, noon, tmp_path
):
    def collect_morning_predictions(predictions_df):
        rows = collect_rows(predictions_df.where(f"start_ts < '{noon}'"))
        return {(location, start): minutes for location, start, _, minutes in rows}

    expected = collect_morning_predictions(
        jam_duration.fit_and_test(readings, str(tmp_path))
    )
    metrics = report(spark, tmp_path)
    assert metrics.model_error < 0.85 * metrics.baseline_error
    perturbed_df = perturb_readings(readings, f"event_ts >= '{noon}'")
    actual = collect_morning_predictions(
        jam_duration.fit_and_test(perturbed_df, str(tmp_path))
    )
    common = expected.keys() & actual.keys()
    assert len(common) > 50 and all(
        actual[jam] == pytest.approx(expected[jam]) for jam in common
    )


def test_imputation_beats_location_mean_baseline_without_leakage(
    spark, readings, tmp_path
):
    estimates = collect_rows(
        imputation.impute(readings, str(tmp_path)).drop("observed_speed")
    )
    metrics = report(spark, tmp_path)
    assert metrics.n_rows >= 1000 and metrics.model_error < 0.6 * metrics.baseline_error
    perturbed_df = perturb_readings(
        readings, "(length(location) + day(event_ts) + hour(event_ts)) % 10 = 0"
    )
    assert_rows(
        imputation.impute(perturbed_df, str(tmp_path)).drop("observed_speed"), estimates
    )


def test_day_type_clusters_are_compact_and_centroids_saved(
    spark, readings, medium_data, tmp_path
):
    profiles = dict(
        sql_rows(
            medium_data,
            """SELECT location, list(ratio ORDER BY hour) FROM (
                SELECT location, hour(event_ts) AS hour, avg(ratio) AS ratio FROM readings
                WHERE location <> '' AND readings.ratio BETWEEN 0 AND 1 AND isodow(event_ts) <= 5
                GROUP BY ALL
            ) GROUP BY location HAVING count(*) = 24""",
        )
    )
    result = day_types.cluster_places(readings, str(tmp_path)).toPandas()
    assert sorted(result.location) == sorted(profiles)
    points = np.array([profiles[name] for name in result.location])
    labels = result.cluster.to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert np.allclose(result.distance, distances.min(axis=1))
    assert np.allclose(result.mean_ratio, points.mean(axis=1))
    assert (result.distance**2).sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    saved_rows = (
        Table(spark, str(tmp_path / "centres")).read().orderBy("cluster").collect()
    )
    assert np.allclose([row.centre for row in saved_rows], centroids)


def test_clustering_recovers_synthetic_day_types(spark, tmp_path):
    rng = random.Random(11)
    peak_hours = (None, 3, 8, 13, 17)
    rows = [
        reading(0, "Seen once", MONDAY),
        reading(0, "Road 1", MONDAY - timedelta(1), ratio=0.0),
    ]
    for road_id, hour in itertools.product(range(30), range(24)):
        ratio = (0.2 if hour == peak_hours[road_id % 5] else 0.95) + rng.uniform(
            0, 0.02
        )
        rows.append(
            reading(0, f"Road {road_id}", MONDAY + timedelta(hours=hour), ratio=ratio)
        )
    df = spark.createDataFrame(rows + INVALID_READINGS, schemas.READINGS)
    members = defaultdict(set)
    for location, _, cluster, distance in collect_rows(
        day_types.cluster_places(df, str(tmp_path))
    ):
        assert distance < 0.1
        members[cluster].add(int(location.removeprefix("Road ")))
    assert sorted(members.values(), key=min) == [
        set(range(first, 30, 5)) for first in range(5)
    ]


def test_distinguishes_injected_incidents_from_rush_hours_and_feed_faults(
    spark, tmp_path
):
    rng = random.Random(9)
    road_ids = range(30)
    days = range(5)
    steps_per_day = 96
    speed_factors = defaultdict(lambda: 1.0)
    expected = {}
    incident_log = []
    for road_id in road_ids[1::3]:
        kinds = ["accident", "closure", "feed_fault", "feed_fault"]
        for day, hour, kind in zip(rng.sample(days, 4), (11, 14, 17, 20), kinds):
            first_step = day * steps_per_day + 4 * hour
            start = MONDAY + timedelta(minutes=15 * first_step)
            expected[f"Road {road_id}", start] = kind
            incident_log.append(
                (
                    len(incident_log),
                    f"Road {road_id}",
                    start,
                    start + timedelta(minutes=10),
                    kind,
                )
            )
            if kind == "feed_fault":
                speed_factors[road_id, first_step] = rng.choice([0.0, 0.3, 5.0])
                continue
            for step in range(first_step, first_step + 4):
                speed_factors[road_id, step] = 0.35 if kind == "accident" else 0.03
                speed_factors[road_id - 1, step] = speed_factors[road_id + 1, step] = (
                    0.7
                )
    rows = []
    for road_id in road_ids:
        for step in range(len(days) * steps_per_day):
            time = MONDAY + timedelta(minutes=15 * step)
            speed = (
                speed_factors[road_id, step]
                * (20 if time.hour == 8 else 50)
                * rng.uniform(0.95, 1.05)
            )
            if road_id == 0 and time.hour in range(1, 6):
                expected["Road 0", time.replace(hour=1, minute=0)], speed = (
                    "feed_fault",
                    49.0,
                )
            rows.append(
                reading(
                    len(rows), f"Road {road_id}", time, speed=speed, ratio=speed / 50
                )
            )
    locations = [(f"Road {road_id}", road_id * 0.007, 0.0) for road_id in road_ids]
    detected = incidents.detect(
        spark.createDataFrame(rows + rows[::7] + INVALID_READINGS, schemas.READINGS),
        spark.createDataFrame(locations, schemas.LOCATIONS),
        spark.createDataFrame(incident_log, schemas.INCIDENTS),
        str(tmp_path),
    ).collect()
    assert {
        (r.location, r.start_ts): r.kind for r in detected if r.kind != "rush_hour"
    } == expected
    rush_hours = [row.start_ts.hour for row in detected if row.kind == "rush_hour"]
    assert rush_hours == [8] * len(road_ids) * len(days)
    metrics = {
        row.topic: row
        for row in Table(spark, str(tmp_path / "report")).read().collect()
    }
    assert metrics["blockage"].n_logged > 0
    assert metrics["blockage"].precision == metrics["blockage"].recall == 1
    assert metrics["feed_fault"].recall == 1


def test_time_buckets_are_shuffled_and_materialized_once(
    spark, configure, monkeypatch, tmp_path
):
    """The feed freezes partway through a 15-minute bucket; its log entry starts in an empty one."""
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 20}
    )
    plans = []
    original_materialize = incidents.materialize

    def materialize_spy(df, purpose):
        if purpose == "steps" and threading.current_thread() is threading.main_thread():
            plans.append(get_physical_plan(df))
        return original_materialize(df, purpose)

    def to_ts(minutes):
        return MONDAY + timedelta(minutes=minutes)

    monkeypatch.setattr(incidents, "materialize", materialize_spy)
    speeds = {
        0: 51.0,
        60: 52.0,
        **dict.fromkeys(range(65, 300, 30), 50.0),
        280: 53.0,
        290: 54.0,
    }
    day_offsets = range(0, 3 * 1440, 1440)
    rows = [
        reading(d + m, "A", to_ts(d + m), speed=v)
        for d in day_offsets
        for m, v in speeds.items()
    ]
    incident_log = [
        (d, "A", to_ts(d + 20), to_ts(d + 61), "feed_fault") for d in day_offsets
    ]
    detected_df = incidents.detect(
        spark.createDataFrame(rows, schemas.READINGS),
        spark.createDataFrame([("A", 0.0, 0.0)], schemas.LOCATIONS),
        spark.createDataFrame(incident_log, schemas.INCIDENTS),
        str(tmp_path),
    )
    episodes_df = detected_df.select("start_ts", "last_ts", "kind", "n_readings")
    assert_rows(
        episodes_df,
        [(to_ts(d + 60), to_ts(d + 280), "feed_fault", 10) for d in day_offsets],
    )
    assert_rows(
        Table(spark, str(tmp_path / "report")).read(), [("feed_fault", 1, 1.0, 1, 1.0)]
    )
    assert [
        len(re.findall(r"\) Exchange\nInput .*\bstep#", plan)) for plan in plans
    ] == [1]


def test_calibration_adapts_thresholds_to_slow_and_fast_roads(spark):
    rng = random.Random(10)
    roads = {"Lane": (11, 4, 1000), "Motorway": (110, 75, 1000), "New": (50, 20, 5)}
    rows = []
    for name, (free_flow_speed, jam_speed, count) in roads.items():
        for n in range(count):
            speed = (jam_speed if n % 5 == 0 else free_flow_speed) * rng.uniform(
                0.95, 1
            )
            rows.append(
                reading(
                    len(rows), name, MONDAY, speed=speed, ratio=speed / free_flow_speed
                )
            )
    thresholds_df = calibration.calibrate(spark.createDataFrame(rows, schemas.READINGS))
    assert_rows(
        thresholds_df.select(
            "location", "calibrated", "high_share_before", "high_share_after"
        ),
        [
            ("Lane", True, 1.0, 0.2),
            ("Motorway", True, 0.0, 0.2),
            ("New", False, 0.2, 0.2),
        ],
    )
    assert thresholds_df.where(
        "high_speed >= medium_speed OR high_ratio >= medium_ratio"
    ).isEmpty()


def test_calibration_counts_zero_speed_as_high_but_excludes_it_from_fitting(spark):
    rows = [reading(n, "Road", MONDAY) for n in range(30)]
    rows += [
        reading(30, name, MONDAY, speed=0.0, ratio=0.0)
        for name in ["Road"] * 10 + ["Shut"]
    ]
    thresholds_df = calibration.calibrate(spark.createDataFrame(rows, schemas.READINGS))
    assert_rows(
        thresholds_df.select(
            "location",
            "n_readings",
            "high_speed",
            thresholds_df.colRegex("`high_share.*`"),
        ),
        [("Road", 30, 30.0, 0.25, 0.25), ("Shut", 0, 12.0, 1.0, 1.0)],
    )


def brute_force_thresholds(speeds, ratios):
    n = len(speeds)
    free_flow = [sorted(values)[math.ceil(0.85 * n) - 1] for values in (speeds, ratios)]
    scaled = np.minimum(np.array(speeds) / free_flow[0], 1)
    splits = [(scaled[scaled <= x], scaled[scaled > x]) for x in np.unique(scaled)[:-1]]
    cutoff = 0.6
    if splits:
        slow, fast = max(
            splits, key=lambda split: -sum(part.var() * len(part) for part in split)
        )
        if fast.mean() - slow.mean() >= 0.2:
            cutoff = float(np.clip((slow.mean() + fast.mean()) / 2, 0.45, 0.8))
    high_cutoff = (cutoff * n + 0.6 * 100) / (n + 100)
    fitted = [
        factor * value
        for factor in (high_cutoff, (1 + high_cutoff) / 2)
        for value in free_flow
    ]
    return (n, *free_flow, n >= 30, *(fitted if n >= 30 else [12.0, 0.6, 20.0, 0.8]))


def test_calibration_matches_brute_force(spark, awkward_data):
    valid_readings = defaultdict(list)
    for _, location, _, _, speed, _, ratio, _, _ in awkward()["readings"]:
        if (
            location
            and None not in (speed, ratio)
            and 0 < speed <= 200
            and 0 <= ratio <= 1
        ):
            valid_readings[location].append((speed, ratio))
    thresholds_df = calibration.calibrate(load(spark, awkward_data, "readings"))
    assert_rows(
        thresholds_df.drop("high_share_before", "high_share_after"),
        [
            (name, *brute_force_thresholds(*zip(*pairs)))
            for name, pairs in valid_readings.items()
        ],
    )
