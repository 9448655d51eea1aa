"""Time-windowed aggregations. Open windows are also published, and updated as readings arrive.

Output tables are partitioned by window, so a batch rewrites only the few affected partitions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    sequence,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from jamgauge.functions import clock, geo
from jamgauge.functions.congestion import is_high, level_counts
from jamgauge.functions.numbers import finite_or_null, is_finite
from jamgauge.operators import messages
from jamgauge.operators.proximity import pairs_within
from jamgauge.operators.ranking import top_per_group
from jamgauge.rules import NEIGHBOUR_METRES, Thresholds
from jamgauge.sources.table import Table
from jamgauge.streaming.base import StreamJob, cached
from jamgauge.streaming.merging import merge_partial_aggregates

WINDOW_SECONDS = 5 * clock.MINUTE


def _window_index() -> Column:
    return clock.time_bucket("event_ts", WINDOW_SECONDS).alias("window")


def _windowed_readings(raw_df: DataFrame, limits: Thresholds) -> DataFrame:
    """Return on-time readings with their event-time `window` index."""
    return messages.on_time(messages.analyze(raw_df, limits)).select(
        "*", _window_index()
    )


def _window_start() -> Column:
    return clock.time_bucket_start("window", WINDOW_SECONDS).alias("window_start")


class WindowLevels(StreamJob):
    """Computes level counts and means per location and five-minute window from sums in `windows`.

    Readings with a late, future or missing event time go to the `set_aside` table. Every valid
    reading is accounted for in one of the two tables, regardless of batch order.
    """

    @property
    def windows(self) -> Table:
        return self.table("windows", partition_by="window")

    def start(self, raw_df: DataFrame) -> list[StreamingQuery]:
        readings = messages.analyze(raw_df, self.limits).withColumn(
            "reason", messages.timing_fault()
        )
        return [self._each_batch(readings, self._apply)]

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        has_timing_fault = col("reason").isNotNull()
        partial_aggs = (
            batch_df.filter(~has_timing_fault)
            .groupBy("location", _window_index())
            .agg(
                count("*").alias("n_readings"),
                *level_counts(),
                F.sum("vehicles").alias("vehicles"),
                F.sum(finite_or_null("current_speed")).alias("speeds"),
                count(finite_or_null("current_speed")).alias("n_speeds"),
            )
        )
        agg_funcs = dict.fromkeys(
            partial_aggs.drop("location", "window").columns, F.sum
        )
        with cached(batch_df):
            merge_partial_aggregates(self.windows, partial_aggs, batch_id, **agg_funcs)
            self.table("set_aside").append(batch_df.filter(has_timing_fault), batch_id)

    def result(self) -> DataFrame:
        return self.windows.read().select(
            "location",
            _window_start(),
            "n_readings",
            "n_high",
            "n_medium",
            "n_low",
            (col("vehicles") / col("n_readings")).alias("avg_vehicles"),
            try_divide("speeds", "n_speeds").alias("avg_speed"),
        )

    def set_aside(self) -> DataFrame:
        return self.table("set_aside").read()


class AreaSpeeds(StreamJob):
    """Aggregates speeds per grid cell into `areas`, over 15-minute windows sliding by 5 minutes.

    Readings are pre-aggregated by location before being joined with `locations` and exploded into
    their three windows, which a streaming aggregation can't do. The table itself holds the state.
    """

    _STEPS_PER_WINDOW = 3

    @property
    def areas(self) -> Table:
        return self.table("areas", partition_by="window")

    def start(self, raw_df: DataFrame, locations: DataFrame) -> list[StreamingQuery]:
        readings = _windowed_readings(raw_df, self.limits).filter(
            is_finite("current_speed")
        )
        projected = readings.select(
            "location", "window", "congestion_level", "current_speed"
        )
        return [self._each_batch(projected, partial(self._apply, locations))]

    def _apply(self, locations: DataFrame, batch_df: DataFrame, batch_id: int) -> None:
        agg_funcs = {
            "n_readings": F.sum,
            "n_high": F.sum,
            "speeds": F.sum,
            "min_speed": F.min,
        }
        window_indices = sequence(col("window") - self._STEPS_PER_WINDOW + 1, "window")
        partial_aggs = (
            batch_df.groupBy("location", "window")
            .agg(
                count("*").alias("n_readings"),
                count_if(is_high()).alias("n_high"),
                F.sum("current_speed").alias("speeds"),
                F.min("current_speed").alias("min_speed"),
            )
            .join(locations, "location")
            .select(
                *geo.area_cell(), explode(window_indices).alias("window"), *agg_funcs
            )
        )
        merge_partial_aggregates(self.areas, partial_aggs, batch_id, **agg_funcs)

    def result(self) -> DataFrame:
        return self.areas.read().select(
            "cell_y",
            "cell_x",
            _window_start(),
            "n_readings",
            "n_high",
            (col("speeds") / col("n_readings")).alias("avg_speed"),
            "min_speed",
        )


class WorstLocations(StreamJob):
    """Writes the top N locations by mean vehicle count per five-minute window to `lists`.

    A location's mean can drop and let another into the top N, so `loads` keeps sums for them all.
    """

    @property
    def lists(self) -> Table:
        return self.table("lists", partition_by="window")

    def start(self, raw_df: DataFrame, top_n: int = 10) -> list[StreamingQuery]:
        readings = _windowed_readings(raw_df, self.limits).select(
            "window", "location", "vehicles"
        )
        return [self._each_batch(readings, partial(self._apply, top_n))]

    def _apply(self, top_n: int, batch_df: DataFrame, batch_id: int) -> None:
        partial_aggs = batch_df.groupBy("window", "location").agg(
            count("*").alias("n_readings"), F.sum("vehicles").alias("vehicles")
        )
        table = self.table("loads", partition_by="window")
        loads = merge_partial_aggregates(
            table, partial_aggs, batch_id, n_readings=F.sum, vehicles=F.sum
        )
        loads = loads.withColumn("avg_vehicles", col("vehicles") / col("n_readings"))
        order_by = [desc("avg_vehicles"), desc("n_readings"), "location"]
        self.lists.replace_partitions(
            top_per_group(loads, ["window"], order_by, top_n), batch_id
        )

    def result(self) -> DataFrame:
        rankings = self.lists.read()
        return rankings.select(
            _window_start(), "rank", "location", "n_readings", "avg_vehicles"
        )


class NeighbourJams(StreamJob):
    """Writes distinct neighbour pairs that are both HIGH in the same five-minute window to `pairs`.

    Only the first HIGH reading per location and window is stored in `jammed` and self-joined, so
    cost scales with the number of jams rather than with repeated readings or map size.
    """

    @property
    def pairs(self) -> Table:
        return self.table("pairs", partition_by="window")

    def start(self, raw_df: DataFrame, locations: DataFrame) -> list[StreamingQuery]:
        jams = _windowed_readings(raw_df, self.limits).filter(is_high())
        readings = jams.select("window", "location", "event_ts")
        return [self._each_batch(readings, partial(self._apply, locations))]

    def _apply(self, locations: DataFrame, batch_df: DataFrame, batch_id: int) -> None:
        partial_aggs = batch_df.groupBy("window", "location").agg(
            F.min("event_ts").alias("first")
        )
        table = self.table("jammed", partition_by="window")
        jammed = merge_partial_aggregates(table, partial_aggs, batch_id, first=F.min)
        with cached(jammed.join(locations, "location")) as jam_locations:
            pairs = (
                pairs_within(
                    jam_locations, jam_locations, NEIGHBOUR_METRES, on=["window"]
                )
                .filter(col("a.location") < col("b.location"))
                .select("a.window", "a.location", "b.location", "a.first", "b.first")
                .toDF("window", "location_a", "location_b", "first_a", "first_b")
            )
            self.pairs.replace_partitions(pairs, batch_id)

    def result(self) -> DataFrame:
        pairs = self.pairs.read()
        return pairs.select(
            _window_start(), "location_a", "location_b", "first_a", "first_b"
        )
