"""File operations on any storage accessible to the session, using Hadoop's FileSystem API."""

import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop FileSystem wrapper for operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def names(self, path: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        entries = self._files.listStatus(self._path(path))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def parent(self, path: str) -> str:
        """Return the fully qualified parent directory of ``path``."""
        return self._files.makeQualified(self._path(path)).getParent().toString()

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        if not self._files.mkdirs(self._path(path)):
            raise OSError(f"cannot create {path}")

    def make_temporary_folder(self, parent: str) -> tuple[str, Callable[[], None]]:
        """Create a uniquely named directory that is deleted when the application exits.

        Returns its path and a cleanup callback to delete it earlier. No other path is ever deleted.
        """
        temp_dir = f"{parent}/pledgecast-{uuid.uuid4().hex}"
        hadoop_path = self._path(temp_dir)
        self.make_folder(temp_dir)
        self._files.deleteOnExit(hadoop_path)

        def cleanup() -> None:
            self._files.delete(hadoop_path, True)
            self._files.cancelDeleteOnExit(hadoop_path)

        return temp_dir, cleanup

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._files.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast, before any expensive work, if an output path already exists."""
    if FileSystem(spark, path).exists(path):
        raise FileExistsError(f"{path} already exists")


def write_atomically(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` on a staging location next to ``path``, then rename it into place."""
    fs = FileSystem(spark, path)
    staging_dir, cleanup = fs.make_temporary_folder(fs.parent(path))
    try:
        write_fn(f"{staging_dir}/draft")
        fs.move(f"{staging_dir}/draft", path)
    finally:
        cleanup()
