"""Hadoop FileSystem path wrapper for managing the small marker files stored alongside tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path bound to the Spark session used to access it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.hadoop_path)

    def find(self, pattern: str = "*") -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self.file_system.globStatus((self / pattern).hadoop_path) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def touch(self) -> None:
        """Create an empty marker file."""
        self.file_system.create(self.hadoop_path).close()

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, content: str) -> None:
        self.create(content.encode())

    def create(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        parent, _, name = self.path.rpartition("/")
        temp_file = Location(self.spark, f"{parent}/.{name}.{uuid4().hex}")
        stream = self.file_system.create(temp_file.hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self.file_system.rename(temp_file.hadoop_path, self.hadoop_path):
            raise OSError(f"could not create {self.path}")
