"""Spark session defaults and the library's tuning settings."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only control how work is partitioned across tasks. They never affect results.
PARALLEL_TASKS = "spark.jamgauge.parallelTasks"
ROWS_PER_TASK = "spark.jamgauge.rowsPerTask"
ROWS_PER_SLICE = "spark.jamgauge.rowsPerSlice"
ROWS_PER_BUCKET = "spark.jamgauge.rowsPerBucket"
EDGES_PER_BLOCK = "spark.jamgauge.edgesPerBlock"
WHOLE_FILE_BYTES = "spark.jamgauge.wholeFileBytes"

_TUNING_DEFAULTS = {
    ROWS_PER_TASK: 500_000,
    ROWS_PER_SLICE: 10_000,
    ROWS_PER_BUCKET: 200,
    EDGES_PER_BLOCK: 500_000,
    WHOLE_FILE_BYTES: 8 * 2**20,
}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("jamgauge")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def _shuffle_partitions(spark: SparkSession) -> str:
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return initial or spark.conf.get("spark.sql.shuffle.partitions")


def get_tuning(spark: SparkSession, key: str) -> int:
    """Return a tuning setting's value. PARALLEL_TASKS defaults to the shuffle partition count."""
    configured = spark.conf.get(key, None)
    return int(configured or _TUNING_DEFAULTS.get(key) or _shuffle_partitions(spark))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small jobs don't queue up.

    Waits for all actions to finish, then returns their results or raises the first error.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
