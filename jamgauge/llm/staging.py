"""Intermediate tables for operators: storage location, lifetime and broadcast decisions."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, lit, octet_length, zeroifnull
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from jamgauge.sources.filesystem import literal_path
from jamgauge.sources.scratch import scratch_folder, short_lived_scratch

# Maximum in-memory size, in bytes, of a broadcast lookup table. Affects only the query plan.
BROADCAST_THRESHOLD_KEY = "spark.jamgauge.llm.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20

_LOW_RESOURCE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_HASH_ENTRY_BYTES = 32

T = TypeVar("T")


class PortableBroadcast(Generic[T]):
    """A broadcast of a bounded-size object that uses cloudpickle to ship its class definition."""

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value: T | None = None

    @property
    def value(self) -> T:
        if self._value is None:
            self._value = pickle.loads(self._pickled.value)
        return self._value

    def unpersist(self) -> None:
        self._pickled.unpersist()


def _get_fixed_size_bytes(data_type: DataType) -> int:
    if isinstance(data_type, StructType):
        return 16 + sum(_get_fixed_size_bytes(field.dataType) for field in data_type)
    return 8


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in a join's hash table. Array elements must have a fixed size."""
    row_bytes = lit(_HASH_ENTRY_BYTES + _get_fixed_size_bytes(schema)).cast("long")
    for field in schema:
        if isinstance(field.dataType, ArrayType):
            n_elements = zeroifnull(array_size(field.name)).cast("long")
            row_bytes += n_elements * _get_fixed_size_bytes(field.dataType.elementType)
        elif isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += zeroifnull(octet_length(field.name))
    return row_bytes


def _write_and_maybe_broadcast(df: DataFrame, path: str) -> DataFrame:
    spark, metrics = df.sparkSession, Observation()
    df.observe(
        metrics, F.sum(_estimate_row_bytes(df.schema)).alias("bytes")
    ).write.parquet(path)
    table = spark.read.schema(df.schema).parquet(literal_path(path))
    threshold = int(
        spark.conf.get(BROADCAST_THRESHOLD_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    return broadcast(table) if (metrics.get["bytes"] or 0) <= threshold else table


def stage_lookup_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared storage for use as the right side of a join.

    Its size is estimated during the write. Small tables are broadcast to avoid shuffling document
    text. Otherwise both sides are shuffled only for the join, so Spark can split skewed partitions.
    """
    return _write_and_maybe_broadcast(df, scratch_folder(df.sparkSession, purpose))


@contextmanager
def frugal_steps(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup and reduce the Arrow batch size."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_RESOURCE_CONF}
    for key, value in _LOW_RESOURCE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def workspace(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Run a block under `frugal_steps` and delete its intermediate tables on exit.

    Yields a function that stages a single result, as `stage_lookup_table` does, in a location
    that outlives the block.
    """
    save_result = partial(
        _write_and_maybe_broadcast, path=scratch_folder(spark, purpose)
    )
    with frugal_steps(spark), short_lived_scratch():
        yield save_result
