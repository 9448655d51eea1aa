"""Snapshot of the latest known state of each location.

Each column independently takes its latest non-null, non-NaN value, so a location keeps its last
speed when its latest reading has none. Values are stamped (wrapped in a struct with their sort key),
so the latest one is a plain `max`. That supports partial aggregation before the shuffle, works on
streams, and makes merges with stored state order-independent and idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    greatest,
    inline,
    isnan,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from jamgauge.functions import clock
from jamgauge.operators.ranking import top_per_group
from jamgauge.operators.readings import filter_displayable, with_event_time
from jamgauge.schemas import FIELDS, MEASURES

STORED_ORDER = ("event_ts", "reading_id")
CSV_ORDER = ("event_ts", "file_name", "record_no")
STATE_COLUMNS = (*MEASURES, "event_ts")


def _presence_flags(readings: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return a predicate per column that is true when the value is neither null nor NaN."""
    double_columns = {name for name, dtype in readings.dtypes if dtype == "double"}
    not_null = {name: col(name).isNotNull() for name in columns}
    return not_null | {
        name: not_null[name] & ~isnan(name) for name in double_columns & set(columns)
    }


def select_candidates(
    readings: DataFrame,
    order_by: Sequence[str],
    columns: Sequence[str],
    keys: Sequence[str] = ("location",),
) -> DataFrame:
    """Prefilter readings to those that could contribute a value to the snapshot. Batch only.

    Among rows with the same pattern of missing values, only the latest can contribute. Selecting
    it costs one comparison per row, whereas stamping costs one per value.
    """
    presence_flags = _presence_flags(readings, columns).values()
    bitmask = sum(
        has_value.cast("int") * 2**bit for bit, has_value in enumerate(presence_flags)
    )
    bitmask_df = readings.withColumn("pattern", bitmask)
    latest_df = top_per_group(bitmask_df, [*keys, "pattern"], [*map(desc, order_by)], 1)
    return latest_df.drop("pattern", "rank")


def stamp(
    readings: DataFrame,
    order_by: Sequence[str],
    columns: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Wrap each column in a struct of the `order_by` fields and `value`, or null if missing.

    `location` and the `keep` columns are passed through unchanged.
    """
    struct_columns = [
        when(has_value, struct(*order_by, col(name).alias("value"))).alias(name)
        for name, has_value in _presence_flags(readings, columns).items()
    ]
    return readings.select("location", *keep, *struct_columns)


def _stamped_columns(stamped_df: DataFrame) -> list[str]:
    return [
        field.name
        for field in stamped_df.schema
        if isinstance(field.dataType, StructType)
    ]


def newest(stamped_df: DataFrame, keys: Sequence[str] = ("location",)) -> DataFrame:
    """Return the latest stamped value of each column per key."""
    columns = _stamped_columns(stamped_df)
    return stamped_df.groupBy(*keys).agg(*[F.max(name).alias(name) for name in columns])


def values(stamped_df: DataFrame) -> DataFrame:
    """Replace each stamped column with its `value` field."""
    return stamped_df.withColumns(
        {name: col(name)["value"] for name in _stamped_columns(stamped_df)}
    )


def _batch_snapshot(
    readings: DataFrame, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return values(
        newest(stamp(select_candidates(readings, order_by, columns), order_by, columns))
    )


def of_history(
    readings: DataFrame, columns: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Build the snapshot from stored readings, ordered by event time (nulls first), then ID."""
    return _batch_snapshot(filter_displayable(readings), STORED_ORDER, columns)


def provenance(readings: DataFrame) -> DataFrame:
    """Return the source reading for each location and non-null measure in the snapshot.

    `behind_seconds` is how far the source lags the location's latest reading, so a positive value
    marks a dashboard row that mixes readings. It is null if the source has no event time.
    """
    candidates = select_candidates(filter_displayable(readings), STORED_ORDER, MEASURES)
    source_structs = [
        struct(lit(name).alias("measure"), f"{name}.reading_id", f"{name}.event_ts")
        for name in MEASURES
    ]
    return (
        newest(stamp(candidates, STORED_ORDER, MEASURES))
        .withColumn("newest_ts", col("vehicles.event_ts"))
        .select("location", "newest_ts", inline(array(*source_structs)))
        .filter(col("reading_id").isNotNull())
        .withColumn("behind_seconds", clock.seconds_between("event_ts", "newest_ts"))
        .drop("newest_ts")
    )


def suppliers(readings: DataFrame) -> DataFrame:
    """Return the full stored readings that contribute at least one measure to the snapshot."""
    latest_first = Window.partitionBy("location").orderBy(*map(desc, STORED_ORDER))
    source_flags = [
        has_value & (count_if(has_value).over(latest_first) == 1)
        for has_value in _presence_flags(readings, MEASURES).values()
    ]
    candidates = select_candidates(filter_displayable(readings), STORED_ORDER, MEASURES)
    return (
        candidates.withColumn("supplies", greatest(*source_flags))
        .filter("supplies")
        .drop("supplies")
    )


def prepare_csv_readings(csv_readings: DataFrame) -> DataFrame:
    """Drop CSV readings with a null location and add the event time."""
    return with_event_time(csv_readings.filter(col("location").isNotNull()))


def from_csv_readings(csv_readings: DataFrame) -> DataFrame:
    """Build the snapshot from CSV readings, ordered by event time, file name and record number."""
    return _batch_snapshot(prepare_csv_readings(csv_readings), CSV_ORDER, FIELDS[1:])
