"""File system operations using the session's Hadoop configuration, on any store Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy

from pyspark.sql import SparkSession


class Location:
    """A path resolved the same way as by Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child._text = f"{self._text.rstrip('/')}/{name}"
        child._path = self._to_path(child._text)
        return child

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every executor."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's children, or an empty list if it is missing."""
        if not self.exists():
            return []
        # Join the paths in the JVM: a table has thousands of directories and Py4J calls are slow.
        jvm = self._jvm
        statuses = self._fs.listStatus(self._path)
        child_paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(child_paths).mkString("\0")
        )
        return sorted(
            child.rpartition("/")[2] for child in joined_paths.split("\0") if child
        )

    def touch(self) -> None:
        """Create an empty file at this path if none exists."""
        self._fs.createNewFile(self._path)

    def stamp(self) -> None:
        """Create or overwrite an empty marker file, setting its modification time to now."""
        self._fs.create(self._path, True).close()

    @contextmanager
    def workspace(self) -> Iterator["Location"]:
        """Yield a temporary subdirectory that is deleted on exit."""
        temp_dir = self / f"work-{uuid.uuid4().hex}"
        self._fs.mkdirs(temp_dir._path)
        try:
            yield temp_dir
        finally:
            self._fs.delete(temp_dir._path, True)

    def rename(self, name: str) -> None:
        """Rename the file within its directory."""
        if not self._fs.rename(self._path, self._to_path(self._path.getParent(), name)):
            raise OSError(f"cannot rename {self} to {name}")

    def modified_ms(self) -> int:
        """Return the file's modification time in epoch milliseconds, by the store's clock."""
        return self._fs.getFileStatus(self._path).getModificationTime()
