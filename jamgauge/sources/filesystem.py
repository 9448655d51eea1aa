"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def as_pattern(path: str) -> str:
    """Return a glob pattern that matches only this path."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    if name in ("", ".", ".."):
        return f"{literal_path(path)}/*"
    escaped = literal_path(name).replace(",", r"\,")
    return f"{literal_path(parent)}{slash}{{{escaped}}}"


def is_file(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(
        hadoop_path
    )


def _visible_names(statuses: Iterable) -> list[str]:
    names = (status.getPath().getName() for status in statuses)
    return sorted(name for name in names if not name.startswith(("_", ".")))


class Folder:
    """A handle to a folder that may not exist yet. Entry names are relative to the folder.

    Each instance tracks the entries it creates and can delete only those.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._at().getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the folder is on another file system."""
        uri = self._fs.makeQualified(self._at()).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._fs.isDirectory(self._at())

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def move(self, name: str, new_name: str) -> None:
        if self.has(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"can't move {name} to {new_name} in {self.path}")

    def create(self) -> None:
        self._fs.mkdirs(self._at())

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name, owned by this instance, for the caller to write to."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a subfolder that is deleted on application exit and return its path."""
        name = self.new_name(prefix)
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names visible to Spark, or [] if the folder is missing."""
        if not self._fs.exists(self._at(subfolder)):
            return []
        return _visible_names(self._fs.listStatus(self._at(subfolder)))

    def empty_files(self) -> list[str]:
        """Return the names of zero-byte files, excluding hidden ones."""
        statuses = (
            s for s in self._fs.listStatus(self._at()) if s.getLen() == 0 and s.isFile()
        )
        return _visible_names(statuses)

    def _matching(self, pattern: str):
        return (
            self._fs.globStatus(
                self._hadoop_path(f"{literal_path(self.path)}/{pattern}")
            )
            or []
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the file names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last name in `matches`, if any, without fetching the others from the JVM."""
        matches = self._matching(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a hidden temporary file and renaming it."""
        target_path = self._at(name)
        temp_path = self._at(f"_draft{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")
        self._own.add(name)

    def remove_if_own(self, name: str) -> None:
        """Delete an entry only if this instance named or created it or its parent folder."""
        if name in self._own or name.rpartition("/")[0] in self._own:
            self._fs.delete(self._at(name), True)
            self._own.discard(name)
