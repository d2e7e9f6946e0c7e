"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves to the same location in any session."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def uri(self) -> str:
        """Return the absolute URI in the format PyArrow file systems expect."""
        qualified = (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )
        return re.sub("^s3a:", "s3:", qualified)

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names of this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_file)

    def remove(self) -> None:
        """Delete this path recursively. Use only on a uniquely named scratch directory created by this run."""
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Delete this path on exit. Use only on a uniquely named scratch directory just created by this run."""
        self._file_system.deleteOnExit(self._hadoop_path)

    def publish(self, source: Location) -> None:
        """Rename the fully written ``source`` to this path, which must not already exist."""
        self._file_system.mkdirs(self._hadoop_path.getParent())
        if self.exists() or not self._file_system.rename(
            source._hadoop_path, self._hadoop_path
        ):
            raise FileExistsError(self.path)
