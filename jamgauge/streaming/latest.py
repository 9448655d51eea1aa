"""Jobs that maintain current state from the message stream, regardless of arrival order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from jamgauge.operators import messages, snapshot
from jamgauge.operators.ranking import top_per_group
from jamgauge.operators.readings import filter_displayable
from jamgauge.schemas import DOUBLE_FIELDS, FIELDS
from jamgauge.streaming.base import StreamJob


def _latest_changes(changes: DataFrame) -> DataFrame:
    return top_per_group(changes, ["location"], [desc("batch_id")], 1).drop("rank")


class LatestState(StreamJob):
    """Appends the updated state of each location in a batch to the `changes` table.

    State is one row per location and must never expire, so there is no watermark. Every
    `compact_every` batches, the table is compacted to the latest change per location. This bounds
    its size while ensuring that a lagging reader still sees every location.
    """

    def start(
        self, raw_df: DataFrame, compact_every: int = 100
    ) -> list[StreamingQuery]:
        order_by = ("event_ts", "message_id")
        readings = messages.analyze(raw_df, self.limits)
        versioned = snapshot.stamp(readings, order_by, snapshot.STATE_COLUMNS)
        state = snapshot.values(snapshot.newest(versioned))
        return [self._each_batch(state, partial(self._apply, compact_every))]

    def _apply(self, compact_every: int, updates: DataFrame, batch_id: int) -> None:
        changes = self.table("changes")
        new_changes = updates.withColumn("batch_id", lit(batch_id).cast("bigint"))
        if changes.has_batch(batch_id):
            # Spark commits the state of a replayed batch only if all of its rows are computed.
            updates.write.format("noop").mode("append").save()
        elif (batch_id + 1) % compact_every:
            changes.append(new_changes, batch_id)
        else:
            changes.replace(_latest_changes(changes.plus(new_changes)), batch_id)

    def result(self) -> DataFrame:
        return _latest_changes(self.table("changes").read()).drop("batch_id")


def _with_version_stamps(readings: DataFrame, id_column: str, live: bool) -> DataFrame:
    """Version readings by event time. Ties prefer live over stored readings, then the higher ID."""
    with_tiebreakers = readings.withColumns({"live": lit(live), "id": col(id_column)})
    return snapshot.stamp(
        with_tiebreakers, ("event_ts", "live", "id"), snapshot.STATE_COLUMNS
    )


class StoredSnapshot(StreamJob):
    """Bootstraps the `snapshot` table from stored history, then upserts incoming messages.

    Each value is stored with its event time, so a late message can't overwrite a newer one.
    """

    def start(self, raw_df: DataFrame, readings: DataFrame) -> list[StreamingQuery]:
        if not self.table("snapshot").exists():
            stored = filter_displayable(readings)
            stored = snapshot.select_candidates(
                stored, snapshot.STORED_ORDER, snapshot.STATE_COLUMNS
            )
            history = _with_version_stamps(stored, "reading_id", live=False)
            self.table("snapshot").replace(snapshot.newest(history))
        updates = _with_version_stamps(
            messages.analyze(raw_df, self.limits), "message_id", live=True
        )
        return [self._each_batch(updates, self._apply)]

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        table = self.table("snapshot")
        table.replace(snapshot.newest(table.plus(updates)), batch_id)

    def result(self) -> DataFrame:
        return snapshot.values(self.table("snapshot").read())


def _deduplicate_within_partitions(stream: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch of a partition, without a shuffle.

    Streaming `dropDuplicates` shuffles every row first, so a producer stuck in a retry loop would
    otherwise cause skew by sending all of its duplicates to one task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema.toNullable())


class Deduplicator(StreamJob):
    """Appends each distinct reading once to the `readings` Parquet directory.

    Duplicates can arrive arbitrarily late, so there is no watermark to evict state. State therefore
    grows with the output; it is partitioned by all reading fields and stored on disk.
    """

    def start(self, raw_df: DataFrame) -> list[StreamingQuery]:
        # The state store compares keys bytewise, so add zero to normalize -0.0 to 0.0.
        normalized = {name: col(name) + 0.0 for name in DOUBLE_FIELDS}
        readings = (
            messages.parse_and_classify(raw_df, self.limits)
            .select(*FIELDS)
            .withColumns(normalized)
        )
        return [
            self._append_files(
                _deduplicate_within_partitions(readings).dropDuplicates(), "readings"
            )
        ]

    def result(self) -> DataFrame:
        return self._read_files("readings")
