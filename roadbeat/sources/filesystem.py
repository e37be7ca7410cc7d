"""File operations that Spark's writers lack, on any file system the cluster can access."""

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `FileSystem.uri` to a PyArrow file system and path, for Python workers (no JVM)."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class FileSystem:
    """Wrapper for the Hadoop file system (HDFS, object store or shared mount) at `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of `path`, which resolves identically on every node."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        self._fs.createNewFile(self._path(path))

    def list_names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists(directory):
            return []
        names = [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        ]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise `OSError` if `target` exists or the rename fails."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not move {source} to {target}")


class ManagedFolder(FileSystem):
    """A new, uniquely named directory in `parent`, deleted on application exit unless durable."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str, is_durable: bool = False
    ):
        super().__init__(spark, parent)
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(self.path)
        if not is_durable:
            self._fs.deleteOnExit(self._path(self.path))

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.delete(self._path(self.path), True)
        self._fs.cancelDeleteOnExit(self._path(self.path))
