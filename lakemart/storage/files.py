"""File operations that Spark's readers and writers don't provide, for any Hadoop file system."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file, but the local file system doesn't, so serialize renames across threads.
_RENAME_LOCK = threading.Lock()


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


class Folder:
    """A directory whose file system is resolved from its path and the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory doesn't exist."""
        if not self._fs.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def full_path(self) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._fs.makeQualified(self._root).toString()

    def depth(self) -> int:
        """Return the number of components in the fully qualified path, including this directory."""
        return self._fs.makeQualified(self._root).depth()

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def size_of(self, name: str) -> int:
        """Return the size of a file or subdirectory in bytes."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists."""
        temp_path = self._child(unique_name(".draft"))
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _RENAME_LOCK:
            created = not self.holds(name) and self._fs.rename(
                temp_path, self._child(name)
            )
        if not created:
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def new_subfolder(self, prefix: str, *, until_exit: bool = False) -> str:
        """Create a uniquely named subdirectory and return its full path. With ``until_exit``, it is deleted on exit."""
        path = self._fs.makeQualified(self._child(unique_name(prefix)))
        self._fs.mkdirs(path)
        if until_exit:
            self._fs.deleteOnExit(path)
        return path.toString()

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Yield a temporary subdirectory that is deleted recursively when the block exits."""
        path = self.new_subfolder(prefix)
        try:
            yield path
        finally:
            self._fs.delete(self._hadoop_path(path), True)

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)
