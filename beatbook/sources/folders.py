"""Directory listing and small text file I/O on any file system the Spark session can access."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using Spark's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI. A path without a scheme resolves to the default file system, not the local disk."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def matching(self, pattern: str, folders_only: bool = False) -> list[str]:
        """Return the sorted relative paths matching a glob pattern, or an empty list if the folder does not exist."""
        return self._find(
            pattern, lambda status: not folders_only or status.isDirectory()
        )

    def empty_files(self, pattern: str) -> list[str]:
        """Like `matching`, but return only zero-byte files, which Spark's readers skip."""
        return self._find(
            pattern, lambda status: status.getLen() == 0 and status.isFile()
        )

    def move_to(self, path: str) -> None:
        """Move this folder to another path on the same file system."""
        target = self._to_path(path)
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._path, target):
            raise OSError(f"{self.uri} could not be moved to {path}.")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target = self._child(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            raise FileExistsError(target.toString())

    def _find(self, pattern: str, predicate: Callable) -> list[str]:
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._child(pattern)) or []
        paths = [
            status.getPath().toString() for status in statuses if predicate(status)
        ]
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def _child(self, name: str):
        return self._to_path(self._path, name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on application exit, or earlier by calling `remove`."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
