"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self.location = str(location).rstrip("/")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def create(self) -> None:
        self._files.mkdirs(self._at(""))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries matching a glob, sorted by path."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name matching a glob, if any, without fetching the other names."""
        statuses = self._matches(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def _matches(self, pattern: str):
        return self._files.globStatus(self._at(pattern)) or ()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raise if it already exists."""
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path(name)} was written by another job")


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/tillhouse-{uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._files.delete(self._at(""), True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._at(""))
