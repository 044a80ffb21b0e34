"""File listing, moves and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

PARALLEL_MOVES = 32


def base_name(path: str) -> str:
    """Return the last segment of a path."""
    return path.rstrip("/").rpartition("/")[2]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers and ``Storage.glob`` match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Storage:
    """File system metadata operations using a session's Hadoop configuration. Never reads or writes table data."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system(path).exists(self._path(path))

    def glob(self, pattern: str, only_empty_files: bool = False) -> list[str]:
        """Return the sorted paths matching a glob pattern, excluding hidden paths as Spark does."""
        statuses = self._system(pattern).globStatus(self._path(pattern)) or []
        if only_empty_files:
            statuses = [
                status for status in statuses if status.isFile() and not status.getLen()
            ]
        paths = (status.getPath().toString() for status in statuses)
        return sorted(
            path for path in paths if not base_name(path).startswith(("_", "."))
        )

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._system(path).getContentSummary(self._path(path)).getLength()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory within one file system. An existing target is never overwritten."""
        fs = self._system(target)
        target_path = self._path(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def move_all(self, source_to_target: Mapping[str, str]) -> None:
        """Move files to their targets concurrently, since each move blocks on file system I/O."""
        with ThreadPoolExecutor(
            min(PARALLEL_MOVES, 1 + len(source_to_target) // 16)
        ) as pool:
            list(pool.map(self.move, source_to_target, source_to_target.values()))

    def touch(self, path: str) -> None:
        """Create a new, empty file."""
        self._system(path).create(self._path(path), False).close()

    def read_text(self, path: str) -> str:
        """Return the contents of a small UTF-8 text file."""
        stream = self._system(path).open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 text file."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system(temp_path).create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def _system(self, path: str):
        return self._path(path).getFileSystem(self._settings)
