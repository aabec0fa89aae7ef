"""Small-file operations on any file system available through the cluster's Hadoop configuration."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory on HDFS, an object store or the local file system."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified URI, including the file system scheme Spark would use."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def matches(self) -> list[str]:
        """Expand this location as a glob pattern and return the matching paths, sorted by name."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or ()
        ]

    def last_match(self) -> str | None:
        """Return the last glob match, if any, without fetching the other paths from the JVM."""
        statuses = self._system.globStatus(self._path)
        return statuses[-1].getPath().toString() if statuses else None

    def modified(self) -> int:
        if not self.exists():
            raise FileNotFoundError(self.uri)
        return self._system.getFileStatus(self._path).getModificationTime()

    def signature(self) -> tuple[int, int, int]:
        """Return the file count, size in bytes and modification time, for change detection."""
        mtime = self.modified()
        summary = self._system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength(), mtime

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write a new file."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Create the file atomically. Return False if it already exists."""
        parent_dir = posixpath.dirname(self.uri)
        temp_file = Location(self._spark, f"{parent_dir}/_draft-{uuid.uuid4().hex}")
        temp_file.create(text.encode())
        created = not self.exists() and self._system.rename(temp_file._path, self._path)
        if not created and not self.exists():
            raise OSError(f"cannot create {self.uri}")
        return created

    def create_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = Location(self._spark, f"{self.uri}/{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(temp_dir._path)
        self._system.deleteOnExit(temp_dir._path)
        return temp_dir.uri

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = Location(self._spark, self.create_temporary_folder(prefix))
        try:
            yield temp_dir.uri
        finally:
            self._system.delete(temp_dir._path, True)
            self._system.cancelDeleteOnExit(temp_dir._path)
