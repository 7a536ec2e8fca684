"""Atomic output commits using marker files.

Each attempt writes to its own directory and then creates an empty commit marker. Readers resolve
outputs only through markers, so an interrupted attempt is never read and never blocks a retry.
Nothing is renamed or deleted, which makes the protocol as safe on object stores as on HDFS. It
assumes a single writer at a time.
"""

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from pledgecast.functions.numbers import checksum
from pledgecast.sources.filesystem import FileSystem

Writer = Callable[[str], None]


def fingerprint(*settings: object) -> str:
    """Return a short hash of ``settings`` that identifies the output they produce."""
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:16]


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a short hash of the paths, sizes and modification times of files under ``path``."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return fingerprint(
        path, *files.agg(checksum(["path", "length", "modificationTime"])).first()
    )


class CommitFolder:
    """A directory of named, write-once outputs."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root.rstrip("/")
        self._markers = f"{self._root}/_commits"
        self._files = FileSystem(spark, root)

    def committed(self) -> dict[str, str]:
        """Return a mapping of committed output names to paths, sorted by name."""
        markers = self._files.names(self._markers)
        return {
            marker.rpartition(".")[0]: f"{self._root}/{marker}" for marker in markers
        }

    def commit(self, name: str, write: Writer) -> str:
        """Call ``write`` with a new path, commit the output as ``name`` and return the path."""
        path = f"{self._root}/{name}.{uuid.uuid4().hex[:12]}"
        write(path)
        self._files.write_text(f"{self._markers}/{path.rpartition('/')[2]}", "")
        return path

    def ensure(self, name: str, write: Writer) -> str:
        """Return the path of output ``name``, writing it first if it is not already committed."""
        return self.committed().get(name) or self.commit(name, write)


class VersionedFolder:
    """A versioned table or model whose latest committed version supersedes earlier ones."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._versions = CommitFolder(spark, root)

    def publish(self, write: Writer) -> str:
        """Write and commit the next version. Readers see the current one until that succeeds."""
        next_version = max(map(int, self._versions.committed()), default=0) + 1
        return self._versions.commit(f"{next_version:08d}", write)

    def history(self) -> list[str]:
        """Return the paths of all committed versions, oldest first."""
        return list(self._versions.committed().values())

    def current(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.history()
        if not versions:
            raise FileNotFoundError(f"nothing has been published under {self._root}")
        return versions[-1]
