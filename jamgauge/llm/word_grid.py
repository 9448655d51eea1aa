"""A two-dimensional partitioning of word pairs, as used for matrix factorisation.

The vocabulary is hash-partitioned into `side` slices. A pair with a context from slice i and a word
from slice j belongs to cell (i, j), which depends only on those two slices. Nothing is broadcast,
and the pairs of a very frequent word are spread over a whole row or column of cells.

The data for a slice or cell is a set of named integer arrays, each one row of `ARRAYS_SCHEMA`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode, lit, sequence

from jamgauge.llm.arrays import from_binary, runs

ARRAYS_SCHEMA = "bucket long, name string, records binary"

Arrays = dict[str, np.ndarray]

_RECORDS_PER_MERGE = 400_000
_MAX_WAVES = 3


def _pack_array(values: np.ndarray) -> bytes:
    """Compress an array, first downcasting and byte-shuffling so small values compress well."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(byte_planes.tobytes(), 1)


def _unpack_array(data: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    return (
        np.stack(byte_planes, axis=1)
        .reshape(-1)
        .view("i8" if data[0] == 8 else f"u{data[0]}")
    )


def to_rows(bucket: int, arrays: Arrays) -> pa.Table:
    """Serialize non-negative integer arrays as rows of `ARRAYS_SCHEMA`."""
    return pa.table(
        {
            "bucket": pa.array([bucket] * len(arrays), pa.int64()),
            "name": pa.array(arrays, pa.string()),
            "records": pa.array(map(_pack_array, arrays.values()), pa.binary()),
        }
    )


def from_rows(rows: pa.Table | pa.RecordBatch, widen: bool = True) -> Arrays:
    """Deserialize `ARRAYS_SCHEMA` rows, summing same-named arrays. `widen` casts to int64."""
    arrays: Arrays = {}
    for name, data in zip(rows["name"].to_pylist(), rows["records"]):
        values = _unpack_array(data.as_py())
        if widen or name in arrays:
            values = values.astype(np.int64) + arrays.get(name, 0)
        arrays[name] = values
    return arrays


def filter_by_name(arrays: DataFrame, *names: str) -> DataFrame:
    return arrays.filter(col("name").isin(*names))


def apply_per_bucket(
    tables: Iterable[DataFrame],
    bucket_fn: Callable[[int, Arrays], pa.Table],
    schema: str = ARRAYS_SCHEMA,
) -> DataFrame:
    """Union the tables and apply `bucket_fn` to each bucket's arrays."""

    def process_bucket(key: tuple, rows: pa.Table) -> pa.Table:
        return bucket_fn(key[0].as_py(), from_rows(rows))

    return (
        reduce(DataFrame.unionByName, tables)
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )


def sum_counts_by_key(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype, key_fn: Callable
) -> np.ndarray:
    """Sum `count` into one record per key. Memory use scales with the number of distinct keys."""

    def merge_chunks(chunks: list[np.ndarray]) -> np.ndarray:
        records = np.concatenate(chunks)
        chunks.clear()
        order = np.argsort(keys := key_fn(records))
        starts, _ = runs(keys[order])
        totals = records.take(order[starts])
        totals["count"] = np.add.reduceat(records["count"][order], starts)
        return totals

    chunks, n_pending = [np.zeros(0, dtype)], 0
    for batch in batches:
        chunks.append(from_binary(batch["records"], dtype)[0])
        n_pending += len(chunks[-1])
        if n_pending > max(_RECORDS_PER_MERGE, len(chunks[0]) // 2):
            chunks, n_pending = [merge_chunks(chunks)], 0
    return merge_chunks(chunks) if n_pending else chunks[0]


@dataclass(frozen=True)
class Grid:
    side: int

    def slice_of(self, words: np.ndarray) -> np.ndarray:
        """Map 63-bit hashes to slices by their low bits, so each slice spans the full range."""
        return (words & 0xFFFFFFFF) * self.side >> 32

    def cell_of(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        return self.slice_of(contexts) * self.side + self.slice_of(words)

    @property
    def waves(self) -> int:
        """Number of passes used to distribute the pairs.

        Hashed pairs are larger than the text, so cell c receives its pairs only in pass c % waves.
        """
        return min(_MAX_WAVES, (self.side + 1) // 2)

    def slices_of(self, cell: int) -> tuple[int, int]:
        return divmod(cell, self.side)

    def to_cells(self, slices: DataFrame, role: str) -> DataFrame:
        """Replicate each slice's arrays to the cells using it as `role` ("context" or "word")."""
        other_id = col("other")
        slice_id = col("bucket")
        cell = (
            slice_id * self.side + other_id
            if role == "context"
            else other_id * self.side + slice_id
        )
        all_slice_ids = explode(sequence(lit(0), lit(self.side - 1)))
        return slices.withColumn("other", all_slice_ids).select(
            cell.alias("bucket"),
            concat(lit(f"{role} "), "name").alias("name"),
            "records",
        )
