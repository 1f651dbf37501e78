"""Utilities for small files and directories on the cluster's shared file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopPath:
    """A path backed by the Hadoop FileSystem API, supporting ``hdfs:``, ``abfs:`` and local."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def file_size(self) -> int | None:
        """Return the file size in bytes, or ``None`` for a directory."""
        status = self._system.getFileStatus(self._path)
        return status.getLen() if status.isFile() else None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a new file. Raises if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write a new file atomically by renaming a temporary file. Raises if it already exists."""
        temp_file = HadoopPath(self._spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        temp_file.write_bytes(text.encode())
        if self.exists() or not self._system.rename(temp_file._path, self._path):
            raise FileExistsError(self._text)

    def make_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self._make_child(prefix)
        self._system.deleteOnExit(child._path)
        return child._text

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the ``with`` block exits."""
        child, cleanup = self.make_removable_child(prefix)
        try:
            yield child
        finally:
            cleanup()

    def make_removable_child(self, prefix: str) -> tuple[str, Callable[[], object]]:
        """Create a uniquely named subdirectory; return its path and a callback that deletes it."""
        child = self._make_child(prefix)
        return child._text, lambda: self._system.delete(child._path, True)

    def _make_child(self, prefix: str) -> HadoopPath:
        child = HadoopPath(
            self._spark, f"{self._text.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        )
        self._system.mkdirs(child._path)
        return child
