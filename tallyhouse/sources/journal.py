"""A commit log of small, sequentially numbered JSON entries on a Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed since this writer last read the log."""


class CommitLog:
    """A single-writer log with atomic appends. The latest entry is the current state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
        self.length = self._find_length()
        self.latest = self.entry(self.length) if self.length else None

    def entry(self, version: int) -> dict[str, Any]:
        """Read the entry for a version. Versions start at 1."""
        stream = self._files.open(self._entry_path(version))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add(self, entry: dict[str, Any]) -> None:
        temp_path = self._path(f"{self.folder}/draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        commit_path = self._entry_path(self.length + 1)
        if self._files.exists(commit_path) or not self._files.rename(
            temp_path, commit_path
        ):
            raise ConcurrentWriteError(f"another job is writing {self.folder}")
        self.length += 1
        self.latest = entry

    def _entry_path(self, version: int) -> Any:
        return self._path(f"{self.folder}/{version:012d}.json")

    def _find_length(self) -> int:
        """Find the latest version by exponential search, avoiding a large directory listing.

        Relies on version numbers having no gaps.
        """
        length, stride = 0, 1
        while stride:
            if self._files.exists(self._entry_path(length + stride)):
                length, stride = length + stride, stride * 2
            else:
                stride //= 2
        return length
