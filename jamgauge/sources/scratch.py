"""Scratch storage for intermediate results in the cluster's shared checkpoint folder.

Each application creates its own folder under `spark.checkpoint.dir`. Only that folder is deleted
when the application exits.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from jamgauge.sources.filesystem import Folder, literal_path

# Application folders created by this process, keyed by checkpoint root.
_application_folders: dict[str, str] = {}
_early_cleanup: ContextVar[ExitStack | None] = ContextVar("early_cleanup", default=None)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="jamgauge-"))
    return sc.getCheckpointDir()


def _application_folder(spark: SparkSession) -> str:
    root = _checkpoint_root(spark)
    if root not in _application_folders:
        _application_folders[root] = Folder(spark, root).temporary_subfolder(
            "jamgauge-"
        )
    return _application_folders[root]


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage that is deleted no later than application exit."""
    parent = Folder(spark, _application_folder(spark))
    name = parent.new_name(f"{purpose}-")
    if cleanup := _early_cleanup.get():
        cleanup.callback(parent.remove_if_own, name)
    return f"{parent.path}/{name}"


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread allocated inside the block."""
    with ExitStack() as cleanup:
        token = _early_cleanup.set(cleanup)
        cleanup.callback(_early_cleanup.reset, token)
        yield


def _write_and_reload(df: DataFrame, path: str, **options: object) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def materialize(df: DataFrame, purpose: str, **options: object) -> DataFrame:
    """Write `df` to shared storage once and read it back. Options are passed to the writer.

    The result survives executor loss and gives the planner accurate size statistics, so it is
    broadcast only when small and is eligible for skew join splitting otherwise.
    """
    return _write_and_reload(df, scratch_folder(df.sparkSession, purpose), **options)


class IterationCheckpointer:
    """Materializes the state of each iteration and retains only the latest checkpoint."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._folder = Folder(spark, scratch_folder(spark, purpose))
        self._newest: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        previous, self._newest = self._newest, self._folder.new_name("pass-")
        checkpointed_df = _write_and_reload(df, f"{self._folder.path}/{self._newest}")
        if previous:
            self._folder.remove_if_own(previous)
        return checkpointed_df
