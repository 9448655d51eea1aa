"""Shared trigger, checkpoint and output directory handling for streaming jobs."""

from __future__ import annotations

import json
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from jamgauge.rules import THRESHOLDS, Thresholds
from jamgauge.sources.filesystem import Folder, literal_path
from jamgauge.sources.scratch import short_lived_scratch
from jamgauge.sources.table import Table

_start_lock = threading.Lock()

# RocksDB keeps state on disk instead of the heap, and only its changelog is checkpointed. No-data
# micro-batches are disabled because no job uses a watermark.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies on startup."""
    unset_keys = [key for key in _STREAM_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STREAM_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across multiple outputs and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    pending = list(queries)
    try:
        while pending:
            pending = [query for query in pending if not query.awaitTermination(1)]
    finally:
        for query in pending:
            query.stop()


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoints in one directory.

    If `every` is a trigger interval such as "10 seconds", the job runs until stopped. Otherwise it
    processes the available input and terminates, and the next run resumes from the checkpoint.
    `limits` holds the thresholds used to classify readings.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        every: str | None = None,
        limits: Thresholds = THRESHOLDS,
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.every = every
        self.limits = limits
        self._tables: dict[str, Table] = {}

    @abstractmethod
    def start(self, *inputs: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries. Pass the streaming input first, then any static inputs."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the main output committed so far."""

    def run(self, *inputs: DataFrame, **options: object) -> DataFrame:
        """Start the job, wait for it to terminate and return its result."""
        await_all(self.start(*inputs, **options))
        return self.result()

    def table(self, name: str, partition_by: str | None = None) -> Table:
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark, f"{self.folder}/{name}", partition_by
            )
        return self._tables[name]

    def _start(self, writer: DataStreamWriter, name: str = "main") -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )
        with _start_lock, _stream_defaults(self.spark):
            return writer.trigger(**trigger).start()

    def _each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], object],
        name: str = "main",
    ) -> StreamingQuery:
        """Pass each micro-batch's new or updated rows to `handler`, which must be idempotent."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch():
                handler(batch_df, batch_id)

        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        return self._start(writer, name)

    def _query_id(self, name: str) -> str:
        """Return a started query's ID, which is stable for the lifetime of its checkpoint."""
        checkpoint = Folder(self.spark, f"{self.folder}/checkpoints/{name}")
        return json.loads(checkpoint.read_text("metadata"))["id"]

    def _append_files(self, stream: DataFrame, name: str) -> StreamingQuery:
        """Append to a Parquet directory using Spark's exactly-once file sink."""
        writer = stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/{name}"
        )
        return self._start(writer, name)

    def _read_files(self, name: str) -> DataFrame:
        return self.spark.read.parquet(literal_path(f"{self.folder}/{name}"))
