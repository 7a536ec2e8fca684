"""Manifests that track the active parts of a streaming table after each batch."""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from pledgecast.sources.commits import Writer
from pledgecast.sources.filesystem import FileSystem

_MANIFESTS = "_manifests"


class Part(NamedTuple):
    """An immutable directory of Parquet files and its size in bytes."""

    name: str
    n_bytes: int


class ManifestLog:
    """Commit log with one small manifest per batch (0, 1, 2, ...) listing the active parts.

    A batch reads only the previous manifest, so metadata overhead does not grow with the table's
    history. A batch is committed once its manifest exists. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._root = root.rstrip("/")
        self._files = FileSystem(spark, root)

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return self._files.exists(self._manifest(batch_id))

    def next_batch(self) -> int:
        """Find the first uncommitted batch ID by exponential search, avoiding a file listing."""
        low, high = -1, 0
        while self.has(high):
            low, high = high, 2 * high + 1
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self.has(mid) else (low, mid)
        return high

    def parts_before(self, batch_id: int) -> list[Part]:
        """Return the parts that were active just before ``batch_id``, oldest first."""
        if batch_id <= 0:
            return []
        entries = json.loads(self._files.read_text(self._manifest(batch_id - 1)))
        return [Part(*entry) for entry in entries]

    def commit(self, batch_id: int, retained: Sequence[Part], write_fn: Writer) -> None:
        """Write a new part with ``write_fn`` and commit it along with the ``retained`` parts."""
        name = f"{batch_id:012d}.{uuid.uuid4().hex[:12]}"
        path = self.path_of(name)
        write_fn(path)
        staged = f"{path}/_manifest"
        self._files.write_text(
            staged, json.dumps([*retained, Part(name, self._files.size(path))])
        )
        self._files.make_folder(self.path_of(_MANIFESTS))
        self._files.move(staged, self._manifest(batch_id))

    def superseded(self) -> list[str]:
        """Return the paths of parts no longer needed by new readers or a last-batch retry."""
        next_id = self.next_batch()
        referenced = dict(self.parts_before(next_id) + self.parts_before(next_id - 1))
        candidates = [
            name for name in self._files.names(self._root) if name < f"{next_id:012d}"
        ]
        return [self.path_of(name) for name in candidates if name not in referenced]

    def path_of(self, name: str) -> str:
        """Return the full path of a part."""
        return f"{self._root}/{name}"

    def _manifest(self, batch_id: int) -> str:
        return self.path_of(f"{_MANIFESTS}/{batch_id:012d}.json")
