"""Data skew handling: hot key detection and salted joins.

Skewed keys are tracked by hash, so each entry has a fixed size regardless of the key columns. Keys
with colliding hashes are treated alike, which affects partitioning but never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from jamgauge.session import (
    PARALLEL_TASKS,
    ROWS_PER_BUCKET,
    ROWS_PER_SLICE,
    ROWS_PER_TASK,
    get_tuning,
)
from jamgauge.sources.scratch import materialize

# Broadcast up to this many keys (160 kB). Larger key sets are materialized and joined.
MOST_BROADCAST_KEYS = 10_000


class KeySizes(NamedTuple):
    """A lookup DataFrame of (key_hash, key_size) and the maximum key size."""

    rows: DataFrame
    largest: int


def _key_hash(keys: Sequence[str]) -> Column:
    return (xxhash64(*keys) if keys else lit(0)).alias("key_hash")


def _broadcast_key_sizes(spark: SparkSession, sizes: dict[int, int]) -> KeySizes | None:
    if not sizes:
        return None
    sizes_table = pa.table({"key_hash": list(sizes), "key_size": list(sizes.values())})
    return KeySizes(broadcast(spark.createDataFrame(sizes_table)), max(sizes.values()))


def _find_keys_above(sizes: DataFrame, threshold: int) -> KeySizes | None:
    """Return all keys whose size exceeds `threshold`, with no limit on the number of keys."""
    large_keys = sizes.toDF("key_hash", "key_size").filter(col("key_size") > threshold)
    top_keys = (
        large_keys.orderBy(desc("key_size")).limit(MOST_BROADCAST_KEYS + 1).collect()
    )
    if len(top_keys) <= MOST_BROADCAST_KEYS:
        return _broadcast_key_sizes(sizes.sparkSession, dict(top_keys))
    return KeySizes(materialize(large_keys, "key-sizes"), top_keys[0].key_size)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], period: Column, size: Column
) -> KeySizes | None:
    """Return keys that exceed the average load per task, each with its peak size per period.

    `size` is an aggregate expression, such as a row count. There are fewer hot keys than tasks.
    """
    spark = df.sparkSession
    totals = (
        df.groupBy(_key_hash(keys), period)
        .agg(size.alias("in_period"))
        .rollup("key_hash")
        .agg(F.sum("in_period").alias("size"), F.max("in_period").alias("peak"))
    )
    num_tasks = get_tuning(spark, PARALLEL_TASKS)
    is_large = col("size") > get_tuning(spark, ROWS_PER_SLICE)
    # The rollup's grand total has a null key and is the largest row, so it sorts first.
    top_rows = (
        totals.filter(is_large).orderBy(desc("size")).limit(num_tasks + 1).collect()
    )
    avg_task_size = top_rows[0].size / num_tasks if top_rows else 0
    hot_keys = {
        key: peak
        for key, total, peak in top_rows
        if key is not None and total > avg_task_size
    }
    return _broadcast_key_sizes(spark, hot_keys)


def find_oversized_keys(
    df: DataFrame, keys: Sequence[str], *period: Column
) -> KeySizes | None:
    """Return keys whose row count in any period is too large for a quadratic-time operation."""
    peak_counts = (
        df.groupBy(_key_hash(keys), *period).count().groupBy("key_hash").max("count")
    )
    return _find_keys_above(peak_counts, get_tuning(df.sparkSession, ROWS_PER_BUCKET))


def with_key_sizes(df: DataFrame, keys: Sequence[str], sizes: KeySizes) -> DataFrame:
    """Add a `key_size` column, which is null for keys not in `sizes`."""
    return (
        df.select("*", _key_hash(keys))
        .join(sizes.rows, "key_hash", "left")
        .drop("key_hash")
    )


def num_slices_for(rows: Column, rows_per_slice: int) -> Column:
    """Return the number of slices for a row count.

    Capped at the square root of the count, so a step that processes one row per slice is no larger
    than a single slice.
    """
    return ceil(least(rows / rows_per_slice, sqrt(rows)))


def num_tasks_for(df: DataFrame) -> int:
    """Return a task count that keeps per-task memory bounded as the table grows.

    Spark sizes tasks by compressed bytes, which underestimates millions of narrow rows.
    """
    spark = df.sparkSession
    required_tasks = math.ceil(df.count() / get_tuning(spark, ROWS_PER_TASK))
    return max(required_tasks, spark.sparkContext.defaultParallelism)


def with_salt(df: DataFrame, num_salts: Column, spread_by: str) -> DataFrame:
    """Replace `key_size` with a `salt` hashed from the high-cardinality column `spread_by`."""
    salt = pmod(xxhash64(spread_by), coalesce(num_salts, lit(1)))
    return df.withColumn("salt", salt).drop("key_size")


def explode_salts(df: DataFrame, num_salts: Column) -> DataFrame:
    """Replace `key_size` with `salt`, replicating each row once per salt value."""
    salt = explode(sequence(lit(0), coalesce(num_salts, lit(1)) - 1))
    return df.withColumn("salt", salt).drop("key_size")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join batch or streaming rows to a materialized lookup table with one row per key.

    The table's `n_readings` column gives the expected row count per key and is dropped from the
    result. Spark broadcasts a small table. Otherwise, salting spreads skewed keys across tasks.
    """
    rows_per_slice = get_tuning(rows.sparkSession, ROWS_PER_SLICE)
    sizes = _find_keys_above(
        lookup_df.select(_key_hash(keys), "n_readings"), rows_per_slice
    )
    lookup_df = lookup_df.drop("n_readings")
    if not sizes:
        return rows.join(lookup_df, list(keys), how)
    num_salts = num_slices_for(col("key_size"), rows_per_slice)
    replicated_df = materialize(
        explode_salts(with_key_sizes(lookup_df, keys, sizes), num_salts), "salted"
    )
    salted_df = with_salt(with_key_sizes(rows, keys, sizes), num_salts, spread_by)
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")
