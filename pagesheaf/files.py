"""Path utilities for any file system accessible to the Spark session: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    @property
    def uri(self) -> str:
        """The percent-encoded URI, for libraries that parse URIs strictly."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of this file, or of each file in this directory, keyed by file name."""
        file_statuses = (
            status for status in self._fs.listStatus(self._path) if status.isFile()
        )
        return {status.getPath().getName(): status.getLen() for status in file_statuses}

    def size(self) -> int:
        """Return the size in bytes of this file, or the recursive total for this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish_bytes(text.encode())

    def publish_bytes(self, content: bytes) -> None:
        """Create this file atomically, without overwriting an existing file."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"{self} was written by another job in the meantime")

    def new_child(self, prefix: str) -> SharedPath:
        """Return a unique path inside this directory."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[SharedPath]:
        """Create a temporary subdirectory and delete it on exit. The library deletes nothing else."""
        temp_dir = self.new_child(prefix)
        temp_dir.make_folder()
        try:
            yield temp_dir
        finally:
            self._fs.delete(temp_dir._path, True)
