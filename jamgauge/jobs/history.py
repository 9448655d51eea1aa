"""History table maintenance: upserts, cleaning, reclassification and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when, xxhash64

from jamgauge.analytics import cleaning
from jamgauge.functions import clock
from jamgauge.functions.congestion import congestion_level
from jamgauge.functions.numbers import nan_to_null
from jamgauge.operators import snapshot
from jamgauge.operators.csv_records import split_files
from jamgauge.operators.readings import filter_dated, with_event_time
from jamgauge.rules import THRESHOLDS, Thresholds
from jamgauge.schemas import DOUBLE_FIELDS, MEASURES
from jamgauge.sources.scratch import materialize
from jamgauge.sources.table import Table

_KEY_COLUMNS = ["location", "event_ts"]


def _with_day(readings: DataFrame) -> DataFrame:
    return readings.withColumn("day", clock.day_partition_value("event_ts"))


def _get_latest_per_key(readings: DataFrame, *order_cols: str) -> DataFrame:
    latest = max_by(struct(*MEASURES), struct(*order_cols)).alias("last")
    return _with_day(
        readings.groupBy(*_KEY_COLUMNS).agg(latest).select(*_KEY_COLUMNS, "last.*")
    )


def _exclude_readings(readings: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Remove readings found in `excluded_df` using a null-safe anti join on the ID and key."""
    join_conditions = [
        col(f"a.{name}").eqNullSafe(col(f"b.{name}"))
        for name in ("reading_id", *_KEY_COLUMNS)
    ]
    return readings.alias("a").join(excluded_df.alias("b"), join_conditions, "anti")


def history_to_readings(history: DataFrame) -> DataFrame:
    """Convert a stored history table to the readings schema used for analytics.

    A keyed history has no reading IDs. They only break ties between readings with the same
    location and event time, so a row hash is sufficient.
    """
    if "reading_id" not in history.columns:
        history = history.withColumn("reading_id", xxhash64(*history.columns))
    typed_df = history.withColumn("vehicles", col("vehicles").try_cast("int"))
    return typed_df.select("reading_id", "location", *MEASURES, "event_ts")


class KeyedHistory:
    """A history table for CSV upserts, keyed by location and event time and partitioned by day.

    The folder contains `history`, plus the latest merge's `changes` and rejected rows
    (`set_aside`).
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.history = Table(spark, f"{folder}/history", partition_by="day")
        self.changes = Table(spark, f"{folder}/changes", partition_by="day")
        self.set_aside = Table(spark, f"{folder}/set_aside")

    def load(self, readings: DataFrame) -> None:
        """Initialize the table from stored readings if it does not already exist."""
        if self.history.exists():
            return
        typed_df = filter_dated(readings).withColumns(
            {"vehicles": col("vehicles").cast("double")}
            | {name: nan_to_null(name) for name in DOUBLE_FIELDS}
        )
        self.history.replace(_get_latest_per_key(typed_df, "reading_id"))

    def merge(self, csv_files: DataFrame) -> None:
        """Upsert the CSV readings in a single commit, rewriting only the affected partitions."""
        readings = materialize(
            with_event_time(split_files(csv_files).readings()), "csv-readings"
        )
        has_key = col("location").isNotNull() & col("event_ts").isNotNull()
        self.set_aside.replace(readings.filter(~has_key))

        affected_days = self.history.partitions_of(_with_day(readings.filter(has_key)))
        target_df = self.history.read(affected_days)
        source_df = _get_latest_per_key(
            readings.filter(has_key), "modified_at", "file_name", "record_no"
        )
        existing_keys = target_df.select(*_KEY_COLUMNS, lit("updated").alias("action"))
        changes = source_df.join(existing_keys, _KEY_COLUMNS, "left").fillna(
            "inserted", ["action"]
        )
        changes = self.changes.replace(changes).read().drop("action")
        self.history.replace_partitions(
            target_df.join(changes, _KEY_COLUMNS, "anti").unionByName(changes)
        )

    def with_actions(self) -> DataFrame:
        """Return the table with each row's action in the latest merge: inserted, updated or kept."""
        actions = self.changes.read().select(*_KEY_COLUMNS, "action")
        affected_days = self.changes.partitions()
        unchanged_df = self.history.read(
            set(self.history.partitions()) - set(affected_days)
        )
        merged_df = self.history.read(affected_days).join(actions, _KEY_COLUMNS, "left")
        combined_df = merged_df.unionByName(unchanged_df, allowMissingColumns=True)
        return combined_df.drop("day").fillna("kept", ["action"])


def deduplicate(readings: DataFrame, output_path: str) -> DataFrame:
    """Write and return the history deduplicated by location and event time."""
    return (
        Table(readings.sparkSession, output_path)
        .replace(cleaning.deduplicate(readings))
        .read()
    )


def repair(readings: DataFrame, locations: DataFrame, output_path: str) -> DataFrame:
    """Write and return the history with corrected names, speeds and derived metrics."""
    repaired_df = cleaning.repaired(readings, locations)
    return Table(readings.sparkSession, output_path).replace(repaired_df).read()


def reclassify(
    readings: DataFrame, output_path: str, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Write `history` with levels recomputed from `thresholds` and return the saved `change_log`.

    Readings with a null ratio cannot be classified and keep their existing level.
    """
    spark = readings.sparkSession
    old_level = col("congestion_level")
    ratio = col("ratio")
    new_level = when(ratio.isNull(), old_level).otherwise(
        congestion_level(col("current_speed"), ratio, thresholds)
    )
    changes = readings.filter(~new_level.eqNullSafe(old_level)).select(
        "reading_id",
        *_KEY_COLUMNS,
        old_level.alias("old_level"),
        new_level.alias("new_level"),
    )
    # Write the log first so an interruption cannot lose changes when the job reads its own output.
    change_log = Table(spark, f"{output_path}/change_log").replace(changes)
    Table(spark, f"{output_path}/history").replace(
        readings.withColumn("congestion_level", new_level)
    )
    return change_log.read()


def expire(
    readings: DataFrame, output_path: str, keep_seconds: int = 48 * clock.HOUR
) -> DataFrame:
    """Move expired readings to `archive` and return the `kept` table with a reason for each row.

    Old readings that contribute to the snapshot are retained so the dashboard does not change.
    The archive is append-only, and readings that are already archived are skipped.
    """
    spark = readings.sparkSession
    retained_table = Table(spark, f"{output_path}/kept")
    archive_table = Table(spark, f"{output_path}/archive", partition_by="day")

    max_event_ts = readings.agg(F.max("event_ts").cast("string")).first()[0]
    cutoff = lit(max_event_ts).cast("timestamp_ntz") - clock.interval(keep_seconds)
    is_recent = col("event_ts") >= cutoff
    is_expired = ~is_recent | col("event_ts").isNull()
    snapshot_readings = materialize(
        snapshot.suppliers(readings).filter(is_expired), "suppliers"
    )

    # Write the archive first to avoid data loss. An interruption between the two writes leaves
    # rows in both tables, which the next run reconciles.
    expired_df = _with_day(
        _exclude_readings(readings.filter(is_expired), snapshot_readings)
    )
    if archive_table.exists():
        archived_df = archive_table.read(
            archive_table.partitions_of(_with_day(readings.filter(is_expired)))
        )
        expired_df = _exclude_readings(expired_df, archived_df)
    archive_table.append(expired_df)
    retained_table.replace(readings.filter(is_recent).unionByName(snapshot_readings))
    return retained_table.read().withColumn(
        "reason", when(is_recent, "recent").otherwise("snapshot")
    )
