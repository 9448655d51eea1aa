"""Tests for batch job outputs and rerun behaviour."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from jamgauge.analytics import cleaning
from jamgauge.jobs import derived, history
from jamgauge.operators import snapshot
from jamgauge.rules import Thresholds
from jamgauge.sources.inputs import load
from jamgauge.sources.table import Table
from tests.comparing import assert_matches_statement, assert_rows, collect_rows
from tests.sample_data import awkward


@pytest.fixture
def readings(spark, awkward_data):
    return load(spark, awkward_data, "readings")


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: Table(spark, str(tmp_path / name)).read()


def fail_next_call(monkeypatch, method_name):
    """Make the next call to a `Table` method raise, simulating an interrupted job."""
    original = getattr(Table, method_name)

    def fail_once(*args):
        monkeypatch.setattr(Table, method_name, original)
        raise InterruptedError

    monkeypatch.setattr(Table, method_name, fail_once)
    return pytest.raises(InterruptedError)


def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, readings, awkward_data, tmp_path, monkeypatch
):
    table = history.KeyedHistory(spark, str(tmp_path))
    files_df = load(spark, awkward_data, "csv_files")
    table.load(readings)
    initial_rows = collect_rows(table.history.read())
    unaffected_files = table.history.read(["2025-03-04"]).inputFiles()
    with fail_next_call(monkeypatch, "replace_partitions"):
        table.merge(files_df)
    assert_rows(table.history.read(), initial_rows)

    table.merge(files_df)
    assert_matches_statement(
        table.with_actions(), awkward_data, "merge_csv_into_history"
    )
    assert (
        unaffected_files
        and table.history.read(["2025-03-04"]).inputFiles() == unaffected_files
    )
    quarantined_rows = table.set_aside.read().collect()
    assert quarantined_rows and all(
        None in (row.location, row.event_ts) for row in quarantined_rows
    )

    merged_rows = collect_rows(table.history.read())
    table.load(readings)
    table.merge(files_df)
    assert_rows(table.history.read(), merged_rows)


def test_reclassify_changes_only_levels_and_is_idempotent(readings, written, tmp_path):
    thresholds = Thresholds(high_speed=35, medium_speed=45)
    assert history.reclassify(readings, str(tmp_path), thresholds).count() > 0
    reclassified_df = written("history")
    assert_rows(
        reclassified_df.drop("congestion_level"),
        collect_rows(readings.drop("congestion_level")),
    )
    slow_levels_df = (
        reclassified_df.filter("current_speed = 30 AND ratio = 1")
        .select("congestion_level")
        .distinct()
    )
    assert_rows(slow_levels_df, [("HIGH",)])
    assert history.reclassify(reclassified_df, str(tmp_path), thresholds).count() == 0


def test_expire_does_not_lose_or_duplicate_rows(
    readings, written, awkward_data, tmp_path, monkeypatch
):
    with fail_next_call(monkeypatch, "replace"):
        history.expire(readings, str(tmp_path))
    default_retention_count = history.expire(readings, str(tmp_path)).count()
    assert (
        history.expire(written("kept"), str(tmp_path), keep_seconds=60).count()
        < default_retention_count
    )
    combined_df = written("kept").unionByName(written("archive").drop("day"))
    assert_rows(combined_df, awkward()["readings"])
    assert_matches_statement(
        snapshot.of_history(written("kept")), awkward_data, "latest_per_location"
    )


def test_rollup_overwrites_only_requested_day_partitions(readings, tmp_path):
    initial_rows = collect_rows(derived.write_hourly_rollup(readings, str(tmp_path)))
    revised_day = date(2025, 3, 5)
    emptied_day = date(2025, 3, 7)
    hub_df = readings.filter(
        (col("location") == "Hub") & (col("event_ts").cast("date") != emptied_day)
    )
    assert_rows(
        derived.write_hourly_rollup(hub_df, str(tmp_path), [revised_day, emptied_day]),
        [
            row
            for row in initial_rows
            if row[1].date() != emptied_day
            and (row[1].date() != revised_day or row[0] == "Hub")
        ],
    )


def test_deduplicate_is_idempotent(readings):
    deduped_df = cleaning.deduplicate(readings)
    assert deduped_df.agg(F.sum("n_copies")).first()[0] == readings.count()
    assert cleaning.deduplicate(deduped_df).count() == deduped_df.count()


def test_repair_is_idempotent(spark, readings, awkward_data, tmp_path):
    locations_df = load(spark, awkward_data, "locations")
    repaired_df = history.repair(readings, locations_df, str(tmp_path))
    assert not repaired_df.filter(col("repairs").contains("location")).isEmpty()
    rerun_df = history.repair(repaired_df, locations_df, str(tmp_path))
    assert_rows(rerun_df, collect_rows(repaired_df.withColumn("repairs", lit(""))))


def test_incremental_sketches_match_single_run(readings, tmp_path):
    single_run_rows = collect_rows(
        derived.count_distinct_locations(readings, str(tmp_path / "at once"))
    )
    before_cutoff = col("event_ts") < "2025-03-06"
    derived.count_distinct_locations(
        readings.filter(before_cutoff), str(tmp_path / "in turn")
    )
    incremental_df = derived.count_distinct_locations(
        readings.filter(~before_cutoff), str(tmp_path / "in turn")
    )
    assert_rows(incremental_df, single_run_rows)
