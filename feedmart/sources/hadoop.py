"""Lightweight metadata operations through Spark's Hadoop FileSystem API."""

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder at any path or URI that the session supports. `name` arguments are relative to this path."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def location(self) -> str:
        """The fully qualified path, including the scheme, for use with Spark readers."""
        return self._fs.makeQualified(self._path).toString()

    @cached_property
    def uri(self) -> str:
        """The percent-encoded URI, for use with libraries outside Spark."""
        return (
            self._fs.makeQualified(self._path)
            .toUri()
            .toASCIIString()
            .replace("s3a://", "s3://", 1)
        )

    @property
    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def create_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self, pattern: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._child(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in Hadoop's sorted glob results, without fetching every match from the JVM."""
        statuses = self._fs.globStatus(self._child(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.part")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.location}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a child path. The destination must not exist."""
        self._fs.mkdirs(self._child(new_name).getParent())
        if self.has(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"cannot rename {name} to {new_name} in {self.location}")

    def delete(self) -> None:
        """Delete the folder recursively. Use only on a uniquely named folder that the caller has just created."""
        self._fs.delete(self._path, True)

    def _child(self, name: str):
        return self._new_path(self._path, name)
