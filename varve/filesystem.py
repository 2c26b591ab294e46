"""Directory operations on any Hadoop-compatible file system, such as HDFS or a local disk.

These operations never overwrite data and only delete temporary directories that they created.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Location:
    """A file or directory path, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._handle = self._java_class("org.apache.hadoop.fs.Path")(path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._handle)

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._handle)

    def matches(self) -> list[str]:
        """Expand this path as a glob and return the matching paths."""
        if not (statuses := self._system.globStatus(self._handle)):
            return []
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return [path.toString() for path in paths]

    def absolute_path(self) -> str:
        """Return the absolute path without the scheme or host."""
        return self._system.makeQualified(self._handle).toUri().getPath().rstrip("/")

    def move_to(self, target: "Location") -> None:
        """Rename within one file system. The target must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._handle.getParent())
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Yield a unique temporary subdirectory path and delete it on exit."""
        temp_dir = Location(self._spark, f"{self.path}/temporary-{uuid.uuid4().hex}")
        try:
            yield temp_dir.path
        finally:
            temp_dir._system.delete(temp_dir._handle, True)

    def _java_class(self, name: str) -> JavaClass:
        return getattr(self._spark._jvm, name)
