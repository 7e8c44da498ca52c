"""Basic file operations through the Hadoop FileSystem API, for any storage Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Names are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.path = path
        self._files = self._make_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, including the scheme that Spark would use."""
        return self._files.makeQualified(self._path("")).toString()

    def _path(self, name: str):
        return self._make_path(f"{self.path}/{name}")

    def names(self, name: str = "") -> list[str]:
        """Return the sorted non-hidden entries of a subdirectory, or an empty list if it does not exist."""
        path = self._path(name)
        if not self._files.exists(path):
            return []
        children = (
            status.getPath().getName() for status in self._files.listStatus(path)
        )
        return sorted(child for child in children if not child.startswith((".", "_")))

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or subdirectory, or 0 if it does not exist."""
        path = self._path(name)
        return (
            self._files.getContentSummary(path).getLength()
            if self._files.exists(path)
            else 0
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        """Create a UTF-8 file with the same guarantees as ``create``."""
        self.create(name, content.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        target_path = self._path(name)
        temp_path = self._path(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or subdirectory that the caller created."""
        self._files.delete(self._path(name), True)
