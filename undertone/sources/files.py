"""Basic file operations for any file system that Spark can access."""

import re
from urllib.parse import quote
from uuid import uuid4

from py4j.protocol import Py4JError
from pyarrow import fs
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def can_create(self, directory: str) -> bool:
        """Create a directory if it does not exist; return ``False`` if it cannot be created."""
        try:
            return self._system.mkdirs(self._path(directory))
        except Py4JError:
            return False

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def size(self, path: str) -> int | None:
        """Return the total size of a file or directory in bytes, or ``None`` if it does not exist."""
        return (
            self._system.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else None
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically, so readers never see a partial write."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_path, path)

    def publish(self, draft: str, path: str) -> None:
        """Rename a fully written file or directory to its final path, which must not already exist."""
        if self.exists(path) or not self._system.rename(
            self._path(draft), self._path(path)
        ):
            raise FileExistsError(f"another writer has already published {path}")

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path, for use in executor tasks."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))
