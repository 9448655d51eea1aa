"""Packed shuffle for large numbers of small numeric records.

A Spark row costs several times as much as a hash and an id. To reduce that overhead, tasks pack
the records for each bucket into a single binary value before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from jamgauge.llm.arrays import from_binary, mix64, ranges, runs, to_binary
from jamgauge.llm.texts import TextBlock, map_blocks

PACKED_BUCKETS_SCHEMA = "bucket long, records binary"

# Extracts a block's 64-bit keys, along with doc_id and any additional fields for each key.
EntryExtractor = Callable[[TextBlock], tuple[np.ndarray, dict[str, np.ndarray]]]

_SQL_TYPES = {"i1": "tinyint", "i4": "int", "i8": "bigint"}
_BUCKET_BYTES = 12 * 2**20
_SAMPLE_ONE_IN = 64
_CROWDED_FROM = 4096
_MAX_HOT_KEYS = 200_000
_HALF_WORD_BITS = np.uint64(32)


def pack_buckets(
    buckets: np.ndarray, record_dtype: np.dtype, **fields: np.ndarray
) -> dict:
    """Build `PACKED_BUCKETS_SCHEMA` columns with one row per bucket, preserving record order."""
    records = np.empty(len(buckets), record_dtype)
    for name, values in fields.items():
        records[name] = values
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts, _ = runs(buckets := buckets[order])
    packed = to_binary(records.take(order), np.append(starts, len(order)))
    return {"bucket": buckets[starts].astype(np.int64), "records": packed}


def _estimate_hot_keys(docs: DataFrame, extract_entries: EntryExtractor) -> pd.Series:
    """Estimate counts for up to `_MAX_HOT_KEYS` of the most frequent keys from a sample."""

    def count_keys(block: TextBlock) -> dict:
        keys, counts = np.unique(extract_entries(block)[0], return_counts=True)
        return {
            "key": keys[counts > 1].view(np.int64),
            "n": counts[counts > 1] * _SAMPLE_ONE_IN,
        }

    sample = docs.where(pmod(xxhash64("doc_id"), lit(_SAMPLE_ONE_IN)) == 0)
    counts = map_blocks(sample, count_keys, "key long, n long")
    counts = counts.groupBy("key").agg(F.sum("n").alias("n"))
    hot_keys = (
        counts.where(col("n") >= _CROWDED_FROM).orderBy(desc("n")).limit(_MAX_HOT_KEYS)
    )
    keys, counts = (column.to_numpy() for column in hot_keys.toArrow().columns)
    return pd.Series(counts, keys.view(np.uint64))


def find_repeated_entries(
    docs: DataFrame,
    extract_entries: EntryExtractor,
    fields: dict[str, str],
    expected_entries: float,
    transform_bucket: Callable[[pa.Table], pa.Table] = lambda entries: entries,
    schema: str | None = None,
) -> DataFrame:
    """Return entries whose key occurs more than once in the corpus, plus a few false positives.

    Each entry has doc_id, its `fields` (names mapped to NumPy types), a truncated `key`, the count
    `n` of entries with that key, and `holders`, a fingerprint shared by keys that occur in the same
    documents. Equal keys remain equal after truncation; about one in 10,000 collides with another.

    Hot keys are already known to repeat, so their entries are salted by document to avoid skewing
    a single task. They are detected by sampling; their `key` is negative and their `n` is the
    sample estimate. The sample only affects how entries are partitioned.

    `transform_bucket` can convert each bucket's entries into rows with a different `schema`.
    """
    fields = {"doc_id": "i8", **fields}
    record_dtype = np.dtype([("key", "u4"), *fields.items()])
    n_buckets = max(
        1, math.ceil(expected_entries * record_dtype.itemsize / _BUCKET_BYTES)
    )
    hot_key_counts = _estimate_hot_keys(docs, extract_entries)

    def partition_entries(block: TextBlock) -> dict:
        keys, columns = extract_entries(block)
        bucket = (keys >> _HALF_WORD_BITS) * np.uint64(n_buckets) >> _HALF_WORD_BITS
        short_keys = keys.astype(np.uint32)
        if len(hot_key_counts):
            hot_key_ids = hot_key_counts.index.get_indexer(keys)
            hot_rows = np.flatnonzero(hot_key_ids >= 0)
            bucket[hot_rows] = n_buckets + mix64(
                columns["doc_id"][hot_rows]
            ) % np.uint64(n_buckets)
            short_keys[hot_rows] = hot_key_ids[hot_rows]
        return pack_buckets(bucket, record_dtype, key=short_keys, **columns)

    def reduce_bucket(group_key: tuple, rows: pa.Table) -> pa.Table:
        bucket, (records, _) = group_key[0].as_py(), from_binary(
            rows["records"], record_dtype
        )
        indexed_keys = records["key"].astype(np.uint64) << _HALF_WORD_BITS
        indexed_keys |= np.arange(len(records), dtype=np.uint64)
        indexed_keys.sort()
        starts, counts = runs(indexed_keys >> _HALF_WORD_BITS)
        if bucket < n_buckets:
            starts, counts = starts[counts > 1], counts[counts > 1]
        repeated = records.take(indexed_keys[ranges(starts, counts)].astype(np.uint32))
        short_keys = (indexed_keys[starts] >> _HALF_WORD_BITS).astype(np.int64)
        if bucket < n_buckets:
            doc_set_hashes = np.add.reduceat(
                mix64(repeated["doc_id"]), np.cumsum(counts) - counts
            )
            per_key = {
                "key": bucket << 32 | short_keys,
                "n": counts,
                "holders": doc_set_hashes.view(np.int64),
            }
        else:
            per_key = {
                "key": ~short_keys,
                "n": hot_key_counts.to_numpy()[short_keys],
                "holders": ~short_keys,
            }
        columns = {name: np.repeat(values, counts) for name, values in per_key.items()}
        columns |= {name: np.ascontiguousarray(repeated[name]) for name in fields}
        return transform_bucket(pa.table(columns))

    schema = schema or "key long, n long, holders long, " + ", ".join(
        f"{name} {_SQL_TYPES[dtype]}" for name, dtype in fields.items()
    )
    return (
        map_blocks(docs, partition_entries, PACKED_BUCKETS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, schema)
    )
