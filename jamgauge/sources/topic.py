"""Message topics backed by Kafka or by a folder of JSON Lines files.

Both are read as a stream of message_id, arrived_at and the binary value, and are written from a
DataFrame with a string column `value`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from jamgauge.sources.filesystem import Folder, literal_path
from jamgauge.sources.inputs import ANY_FILE_AGE

_KAFKA_SCHEME = "kafka://"
_PARTITION_BITS = 16
# Gzip files aren't splittable across tasks, so cap their size.
_GZIP_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 500_000}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. `message_id` is unique and increases within a partition.

    The broker timestamp is converted to the session time zone, which must match the time zone
    that producers use for their reading timestamps.
    """
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        col("partition").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").cast("timestamp_ntz").alias("arrived_at"),
        "value",
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires the spark-sql-kafka package."""

    servers: str
    name: str

    def _connect(self, reader_or_writer):
        return reader_or_writer.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            self._connect(spark.read).option("subscribe", self.name).load()
        )

    def stream(self, spark: SparkSession, **options: object) -> DataFrame:
        reader = self._connect(spark.readStream).options(subscribe=self.name, **options)
        return from_kafka_records(reader.load())

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return self._connect(messages.select("value").writeStream).option(
            "topic", self.name
        )

    def publish(self, messages: DataFrame, compress: bool = False) -> None:
        options = {"kafka.compression.type": "gzip"} if compress else {}
        self._connect(messages.select("value").write).options(
            topic=self.name, **options
        ).save()


@dataclass(frozen=True)
class FolderTopic:
    """A folder with one message per line, written exactly once by one stream, or by batch jobs.

    A message's arrival time is its file's modification time. Lines have no offsets, so
    `message_id` is a hash: stable across restarts, but shared by duplicate lines within a file.
    """

    path: str

    @staticmethod
    def _messages(lines: DataFrame) -> DataFrame:
        return lines.select(
            xxhash64("_metadata.file_name", "value").alias("message_id"),
            col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("arrived_at"),
            col("value").cast("binary"),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._messages(spark.read.text(literal_path(self.path)))

    def stream(self, spark: SparkSession, **options: object) -> DataFrame:
        Folder(spark, self.path).create()
        reader = spark.readStream.options(**ANY_FILE_AGE | options)
        return self._messages(reader.text(literal_path(self.path)))

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            messages.select("value")
            .writeStream.format("text")
            .option("path", self.path)
        )

    def publish(self, messages: DataFrame, compress: bool = False) -> None:
        """Append messages. `compress` writes gzip files, which `read` and `stream` decompress."""
        if Folder(messages.sparkSession, f"{self.path}/_spark_metadata").exists():
            raise ValueError(
                f"{self.path} belongs to a stream, whose readers ignore other files"
            )
        options = _GZIP_WRITE_OPTIONS if compress else {}
        messages.select("value").write.mode("append").options(**options).text(self.path)


Topic = KafkaTopic | FolderTopic


def open_topic(address: str) -> Topic:
    """Return the topic for a `kafka://HOST:PORT[,HOST:PORT]/NAME` address or a folder path."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}HOST:PORT/NAME, got {address}")
    return KafkaTopic(servers, name)
