"""Folder listing and marker file utilities built on Spark's Hadoop FileSystem API."""

from __future__ import annotations

import itertools
import os
import re
import stat
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# File names that Spark's readers ignore.
_HIDDEN_FILE_PATTERN = re.compile(r"\A\.|\A_[^=]*\Z|\._COPYING_\Z")


def literal(location: str) -> str:
    """Escape glob characters in a location, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def mounted_path(location: str) -> str | None:
    """Return the OS path of an absolute location, or None if it is not on a mounted file system."""
    scheme, _, path = location.partition(":")
    return path if scheme == "file" and not path.startswith("//") else None


def _entry_sizes(path: str) -> Iterator[int]:
    """Yield the sizes of a mounted path and its descendants, with 0 for folders or broken links."""
    try:
        status = os.stat(path)
    except OSError:
        yield 0
        return
    if not stat.S_ISDIR(status.st_mode):
        yield status.st_size
        return
    yield 0
    with os.scandir(path) as children:
        for child in children:
            yield from _entry_sizes(child.path)


@dataclass
class Batch:
    """A group of files and folders with their recursive entry count and total size."""

    locations: list[str] = field(default_factory=list)
    entries: int = 0
    size_bytes: int = 0


class Folder:
    """A folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)

    @property
    def location(self) -> str:
        """The fully qualified location, including the scheme."""
        return self._path.toString()

    @property
    def depth(self) -> int:
        """The number of path components from the file system root to this folder."""
        return self._path.depth()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the names of the folder's direct children, or an empty list if it is missing."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def size_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def batches(self, max_entries: int) -> Iterator[Batch]:
        """Yield all paths visible to Spark in one or more batches of at most ``max_entries``."""
        batch = Batch()
        for location, entry_count, size_bytes in self._subtrees(
            self._path, max_entries
        ):
            if batch.entries + entry_count > max_entries:
                yield batch
                batch = Batch()
            batch.locations.append(location)
            batch.entries += entry_count
            batch.size_bytes += size_bytes
        yield batch

    def _subtrees(
        self, path: JavaObject, max_entries: int
    ) -> Iterator[tuple[str, int, int]]:
        """Yield the largest subtrees that fit in a batch, without materializing their listings."""
        location = path.toString()
        entry_count, size_bytes = self._count(path, mounted_path(location), max_entries)
        if entry_count <= max_entries:
            yield location, entry_count, size_bytes
            return
        children = self._files.listStatusIterator(path)
        while children.hasNext():
            child = children.next().getPath()
            if not _HIDDEN_FILE_PATTERN.search(child.getName()):
                yield from self._subtrees(child, max_entries)

    def _count(
        self, path: JavaObject, local_path: str | None, max_entries: int
    ) -> tuple[int, int]:
        """Return a subtree's entry count and size in bytes. May stop once past ``max_entries``.

        HDFS and S3 summarize a subtree in bulk. On a mounted file system, Hadoop would do a slow
        walk over every file and repeat it for each level that exceeds the limit.
        """
        if local_path:
            sizes = list(itertools.islice(_entry_sizes(local_path), max_entries + 1))
            return len(sizes), sum(sizes)
        summary = self._files.getContentSummary(path)
        return summary.getFileCount() + summary.getDirectoryCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target_path = self._new_path(self._path, name)
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by another run"
            )
