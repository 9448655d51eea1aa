"""Versioned Parquet output tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist, so it can be empty
during a read or after a crash. Instead, each write goes to a new subfolder, and a small version
manifest then lists the subfolders that make up the table. These are hidden from plain Parquet
readers, which would mix versions. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict, deque
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jamgauge.sources.filesystem import Folder, literal_path

_log = logging.getLogger(__name__)

# Number of its own versions that a long-running writer retains for in-flight readers.
VERSIONS_KEPT = 60

# An append triggers compaction once a partition has this many folders below this size.
MAX_SMALL_FOLDERS = 4
_SMALL_FOLDER_BYTES = 32 * 2**20

_DATA_FOLDER = "_data"
_WRITE_PREFIX = "write=w"


def _partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


class Table:
    """A table stored in a folder, optionally partitioned by a date, number or simple string column.

    Writes with a streaming `batch_id` are idempotent: a replayed batch is applied only once.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._data = Folder(spark, f"{self._folder.path}/{_DATA_FOLDER}")
        self._partition_by = partition_by
        self._own_versions: deque[dict] = deque()

    def _current(self) -> dict:
        name = self._folder.last_match("_versions/[0-9]*.json")
        if name is None:
            return {
                "number": 0,
                "batch_id": None,
                "schema": None,
                "folders": [],
                "small": [],
            }
        return json.loads(self._folder.read_text(f"_versions/{name}"))

    def exists(self) -> bool:
        return self._current()["number"] > 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this is the last committed batch, so that writing it would be a no-op."""
        return self._current()["batch_id"] == batch_id

    def partitions(self) -> list[str]:
        """Return the table's partition values as strings."""
        return sorted(
            {_partition_value(folder) for folder in self._current()["folders"]}
        )

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values in `df`, bounded by the table's partition count."""
        return [row[0] for row in df.select(self._partition_by).distinct().collect()]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to the given partitions."""
        version = self._current()
        if not version["number"]:
            raise FileNotFoundError(f"nothing has been written to {self._folder.path}")
        folders = version["folders"]
        if partitions is not None:
            requested = set(map(str, partitions))
            folders = [
                folder for folder in folders if _partition_value(folder) in requested
            ]
        return self._rows(folders, StructType.fromJson(version["schema"]))

    def _rows(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], schema).limit(0)
        paths = [literal_path(f"{self._data.path}/{folder}") for folder in folders]
        reader = self._spark.read.schema(schema).option("basePath", self._data.path)
        return reader.parquet(*paths).select(*schema.names)

    def unused_paths(self) -> list[str]:
        """List data folders from earlier or failed runs that the current version doesn't reference.

        They are safe to delete while nothing is writing the table or reading an older version.
        """
        used = set(self._current()["folders"])
        used_write_dirs = {folder.partition("/")[0] for folder in used}
        unused = [
            name
            for name in self._data.names()
            if name.startswith(_WRITE_PREFIX) and name not in used_write_dirs
        ]
        for write_dir in sorted(used_write_dirs - used):
            folders = {
                f"{write_dir}/{partition}" for partition in self._data.names(write_dir)
            }
            unused += sorted(folders - used)
        return [f"{self._data.path}/{name}" for name in unused]

    def plus(
        self, df: DataFrame, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Union `df` with the stored rows, if the table exists."""
        return df.unionByName(self.read(partitions)) if self.exists() else df

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        replacing: Iterable[object] = (),
    ) -> Table:
        """Append rows and, in the same commit, drop existing rows in the `replacing` partitions.

        Small appends are compacted as they accumulate, so the file count scales with table size
        rather than with the number of batches.
        """
        replaced = set(map(str, replacing))

        def select_retained(existing: list[str], _: list[str]) -> list[str]:
            return [
                folder
                for folder in existing
                if _partition_value(folder) not in replaced
            ]

        self._commit(df, batch_id, select_retained)
        return self._merge_small_folders()

    def _merge_small_folders(self) -> Table:
        version = self._current()
        groups = defaultdict(list)
        for folder in version["small"]:
            groups[_partition_value(folder) if self._partition_by else None].append(
                folder
            )
        to_compact = {
            f for g in groups.values() if len(g) >= MAX_SMALL_FOLDERS for f in g
        }
        if not to_compact:
            return self
        df = self._rows(
            sorted(to_compact), StructType.fromJson(version["schema"])
        ).hint("rebalance")
        return self._commit(
            df, None, lambda old, _: [f for f in old if f not in to_compact]
        )

    def replace(self, df: DataFrame, batch_id: int | None = None) -> Table:
        return self._commit(df, batch_id, lambda old, new: [])

    def replace_partitions(
        self, df: DataFrame, batch_id: int | None = None, also: Iterable[object] = ()
    ) -> Table:
        """Overwrite the partitions present in `df`, plus those in `also`, which may end up empty."""

        def select_retained(existing: list[str], written: list[str]) -> list[str]:
            replaced = {*map(_partition_value, written), *map(str, also)}
            return [
                folder
                for folder in existing
                if _partition_value(folder) not in replaced
            ]

        return self._commit(df, batch_id, select_retained)

    def _commit(
        self, df: DataFrame, batch_id: int | None, select_retained: Callable
    ) -> Table:
        current = self._current()
        if batch_id is not None and current["batch_id"] is not None:
            if batch_id == current["batch_id"]:
                return self
            if batch_id < current["batch_id"]:
                raise ValueError(
                    f"{self._folder.path} is ahead of this stream's checkpoint"
                )
        written = self._write(df)
        retained = select_retained(current["folders"], written)
        small_folders = [f for f in written if self._data.size(f) < _SMALL_FOLDER_BYTES]
        version = {
            "number": current["number"] + 1,
            "batch_id": current["batch_id"] if batch_id is None else batch_id,
            "schema": df.schema.jsonValue(),
            "folders": retained + written,
            "small": sorted(set(retained).intersection(current["small"]))
            + small_folders,
        }
        self._folder.create_text(self._file_of(version), json.dumps(version))
        _log.info("wrote version %d of %s", version["number"], self._folder.path)
        self._own_versions.append(version)
        if len(self._own_versions) > VERSIONS_KEPT:
            self._retire(self._own_versions.popleft())
        return self

    def _write(self, df: DataFrame) -> list[str]:
        write_dir = self._data.new_name(_WRITE_PREFIX)
        if not self._partition_by:
            df.write.parquet(f"{self._data.path}/{write_dir}")
            return [write_dir]
        # Rebalancing avoids small files while still splitting a large partition across tasks.
        writer = df.hint("rebalance", self._partition_by).write.partitionBy(
            self._partition_by
        )
        writer.parquet(f"{self._data.path}/{write_dir}")
        return [f"{write_dir}/{partition}" for partition in self._data.names(write_dir)]

    @staticmethod
    def _file_of(version: dict) -> str:
        return f"_versions/{version['number']:012d}.json"

    def _retire(self, version: dict) -> None:
        """Delete an expired version and the folders only it used, if this instance wrote them."""
        self._folder.remove_if_own(self._file_of(version))
        for folder in set(version["folders"]) - set(self._own_versions[0]["folders"]):
            self._data.remove_if_own(folder)
            write_dir = folder.partition("/")[0]
            if not self._data.names(write_dir):
                self._data.remove_if_own(write_dir)
