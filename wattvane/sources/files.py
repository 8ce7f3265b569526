"""File metadata operations for any file system that Spark supports."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

from wattvane.errors import ConcurrentWriteError


class StoragePath:
    """A local, HDFS or object-store path. Intended for listings and small control files, not table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def holds(self, name: str) -> bool:
        """Return whether this path is a directory containing ``name``."""
        return self.is_folder() and self._files.exists(
            self._path_type(self._path, name)
        )

    def names(self) -> Iterator[str]:
        """Lazily yield the entry names in this directory. For a file, yield its own name."""
        entries = self._files.listStatusIterator(self._path)
        while entries.hasNext():
            yield entries.next().getPath().getName()

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._files.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        """Count files recursively, including marker files."""
        return self._files.getContentSummary(self._path).getFileCount()

    def move_to(self, path: str) -> None:
        """Move this file or directory to ``path``, which must not already exist."""
        target = self._path_type(path)
        self._files.mkdirs(self._files.makeQualified(target).getParent())
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise ConcurrentWriteError(f"Could not move {self._path} to {path}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Create this file atomically. Return False if it already exists."""
        temp_path = self._path_type(
            self._path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists() and self._files.rename(temp_path, self._path)
