"""Streaming jobs that watch a CSV directory and process each file once.

The input can be a stream in any format that `split_files` accepts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from jamgauge.functions import clock
from jamgauge.operators import dashboard, snapshot
from jamgauge.operators.csv_records import CsvFiles, split_files
from jamgauge.operators.readings import with_event_time
from jamgauge.operators.trend import Trend
from jamgauge.schemas import FIELDS
from jamgauge.session import run_concurrently
from jamgauge.sources.table import Table
from jamgauge.streaming.base import StreamJob, cached


class LiveDashboard(StreamJob):
    """Publishes `snapshot`, `display`, `key_figures`, `trend` and `skipped_files` after each batch,
    plus `map_layer` if locations are provided.

    Metrics are computed from the `state` table, which has at most one row per location and trend
    point, so refresh cost does not grow with history.
    """

    def start(
        self,
        csv_files: DataFrame,
        locations: DataFrame | None = None,
        trend: Trend = Trend(),
        greatest_wins: bool = False,
    ) -> list[StreamingQuery]:
        """Start the query. Timestamp ties go to the last file and line, or to the greatest value
        if `greatest_wins` is set.
        """
        return [
            self._each_batch(
                csv_files, partial(self._apply, locations, trend, greatest_wins)
            )
        ]

    def _advance_state(
        self, readings: DataFrame, trend: Trend, greatest_wins: bool, batch_id: int
    ) -> tuple[DataFrame, int | None]:
        state = self.table("state")
        with cached(
            readings.withColumn("tick", trend.tick_of("event_ts"))
        ) as with_ticks:
            ticks = with_ticks.select("tick")
            if state.exists():
                ticks = ticks.union(state.read().select("tick"))
            last_tick = ticks.agg(F.max("tick")).first()[0]
            if greatest_wins:
                versioned = snapshot.stamp(
                    with_ticks, ["event_ts"], FIELDS[1:], keep=["tick"]
                )
            else:
                versioned = trend.stamp(
                    with_ticks, snapshot.CSV_ORDER, FIELDS[1:], last_tick
                )
            new_state = trend.fold(state.plus(versioned), last_tick)
            return state.replace(new_state, batch_id).read(), last_tick

    def _fields_so_far(self, csv: CsvFiles, batch_id: int) -> set[str]:
        table = self.table("fields")
        table.replace(table.plus(csv.fields()).distinct(), batch_id)
        return {row.field for row in table.read().collect()}

    def _apply(
        self,
        locations: DataFrame | None,
        trend: Trend,
        greatest_wins: bool,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        csv = split_files(batch_df).stored()
        readings = snapshot.prepare_csv_readings(csv.readings())
        (state, last_tick), seen_fields, _ = run_concurrently(
            self.spark,
            partial(self._advance_state, readings, trend, greatest_wins, batch_id),
            partial(self._fields_so_far, csv, batch_id),
            partial(self.table("skipped_files").append, csv.unreadable(), batch_id),
        )
        snapshot_df = snapshot.values(snapshot.newest(state))
        snapshot_df = self.table("snapshot").replace(snapshot_df, batch_id).read()
        views = {
            "display": dashboard.as_shown(
                dashboard.display_table(snapshot_df), seen_fields
            ),
            "key_figures": dashboard.key_figures(snapshot_df),
            "trend": trend.chart(state, last_tick),
        }
        if locations is not None:
            views["map_layer"] = dashboard.map_layer(snapshot_df, locations)
        writes = [
            partial(self.table(name).replace, view, batch_id)
            for name, view in views.items()
        ]
        run_concurrently(self.spark, *writes)

    def result(self) -> DataFrame:
        return self.table("trend").read()


class CsvArchive(StreamJob):
    """Compacts CSV files into the typed `readings` table, partitioned by day.

    The `files` table records every file seen and its ingestion status.
    """

    @property
    def readings(self) -> Table:
        return self.table("readings", partition_by="day")

    def start(self, csv_files: DataFrame) -> list[StreamingQuery]:
        return [self._each_batch(csv_files, self._apply)]

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        csv = split_files(batch_df).stored()
        df = with_event_time(csv.readings())
        self.readings.append(
            df.withColumn("day", clock.day_partition_value("event_ts")), batch_id
        )
        self.table("files").append(
            csv.files.select("file_name", "modified_at", "status"), batch_id
        )

    def result(self) -> DataFrame:
        """Return a daily summary of the archive."""
        return (
            self.readings.read()
            .groupBy("day")
            .agg(
                count("*").alias("n_rows"),
                count_distinct("file_name").alias("n_source_files"),
                count_distinct("location").alias("n_locations"),
                F.sum("vehicles").alias("sum_vehicles"),
                F.min("event_ts").alias("first_ts"),
                F.max("event_ts").alias("last_ts"),
            )
        )
