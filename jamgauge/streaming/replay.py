"""Repair quarantined messages and replay them through the analyzer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit
from pyspark.sql.streaming import StreamingQuery

from jamgauge.operators import messages
from jamgauge.operators.mending import repair_messages
from jamgauge.operators.readings import filter_classifiable
from jamgauge.rules import THRESHOLDS, Thresholds
from jamgauge.schemas import FIELD_TYPES, FIELDS
from jamgauge.sources.filesystem import Folder, literal_path
from jamgauge.sources.inputs import ANY_FILE_AGE
from jamgauge.sources.topic import Topic
from jamgauge.streaming.base import StreamJob, await_all

_OUTBOX_SCHEMA = "message_id bigint, value string"
# JSON fields that link a replayed message to its original. The analyzer ignores them.
_ORIGIN_SCHEMA = "replay_of bigint, rejected_for string"


class QuarantineReplay(StreamJob):
    """Republishes the quarantined messages that `repair_messages` can recover, once each.

    Repaired messages are appended to the `outbox` Parquet directory unless already present, and a
    checkpointed stream publishes them to the topic. A second stream classifies the topic's replayed
    messages into the `readings` table. Unrecoverable messages remain unchanged in `quarantine`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: Topic,
        limits: Thresholds = THRESHOLDS,
    ) -> None:
        super().__init__(spark, folder, limits=limits)
        self.topic = topic
        self._outbox = Folder(spark, f"{self.folder}/outbox")

    def _not_in_outbox(self, quarantined: DataFrame) -> DataFrame:
        outbox = self.spark.read.schema(_OUTBOX_SCHEMA).parquet(
            literal_path(self._outbox.path)
        )
        return quarantined.join(outbox.select("message_id"), "message_id", "anti")

    def _publish(self, quarantined: DataFrame) -> None:
        self._outbox.create()
        origin = col("message_id").alias("replay_of"), col("reason").alias(
            "rejected_for"
        )
        recovered = filter_classifiable(
            repair_messages(self._not_in_outbox(quarantined))
        )
        encoded = messages.encode_lossless(recovered, *origin).select(
            "message_id", "value"
        )
        encoded.write.mode("append").parquet(self._outbox.path)
        self.table("quarantine").replace(self._not_in_outbox(quarantined))

        reader = self.spark.readStream.schema(_OUTBOX_SCHEMA).options(**ANY_FILE_AGE)
        outbox_stream = reader.parquet(literal_path(self._outbox.path))
        await_all([self._start(self.topic.stream_writer(outbox_stream), "publisher")])

    def start(self, quarantined: DataFrame) -> list[StreamingQuery]:
        """Publish the recoverable messages in `quarantined`, then start classifying them."""
        self._publish(quarantined)
        raw_df = self.topic.stream(self.spark, startingOffsets="earliest")
        origin = from_json(col("value").cast("string"), _ORIGIN_SCHEMA)
        replayed = raw_df.select("value", inline(array(origin))).dropna(
            subset="replay_of"
        )
        readings = messages.parse_and_classify(replayed, self.limits)
        projected = readings.select("replay_of", "rejected_for", *FIELDS)
        return [
            self._each_batch(
                projected.toDF("message_id", "reason", *FIELDS), self._append
            )
        ]

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table("readings").append(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return each quarantined message's rejection reason and, if `recovered`, its reading."""
        null_fields = {
            name: lit(None).cast(dtype) for name, dtype in FIELD_TYPES.items()
        }
        unrecovered = (
            self.table("quarantine")
            .read()
            .select("message_id", "reason")
            .withColumns(null_fields)
        )
        recovered = col("location").isNotNull().alias("recovered")
        return (
            self.table("readings")
            .plus(unrecovered)
            .select("message_id", "reason", recovered, *FIELDS)
        )
