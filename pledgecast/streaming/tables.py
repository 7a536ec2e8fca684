"""Base classes for tables updated by a streaming query with exactly-once semantics.

The query's checkpoint is stored in the table directory so the two stay consistent. Restarting the
query resumes from the checkpoint after either a clean stop or a failure.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pledgecast.execution import broadcast_if_small
from pledgecast.operators.cleaning import DEFAULT_RULES, CleaningRules
from pledgecast.sources.filesystem import FileSystem
from pledgecast.sources.manifests import ManifestLog, Part
from pledgecast.sources.records import from_records
from pledgecast.sources.sorted_tables import filter_by_keys, write_sorted


class StreamedTable(ABC):
    """A table at ``path`` populated by a single stream, with ``rules`` for cleaning campaigns."""

    schema: str

    def __init__(
        self, spark: SparkSession, path: str, rules: CleaningRules = DEFAULT_RULES
    ):
        self.spark = spark
        self.rules = rules
        self.path = path.rstrip("/")

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as the trigger interval, or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(self.prepare(stream).writeStream).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.path}/checkpoint").start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input and block until it is committed."""
        self.start(stream).awaitTermination()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply transformations to the streaming DataFrame, such as cleaning and scoring."""
        return stream

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""

    @abstractmethod
    def _writer(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure ``writer`` to use this table as its sink."""


class AppendOnlyTable(StreamedTable):
    """An append-only table that relies on Spark's file sink for exactly-once writes."""

    def read(self) -> DataFrame:
        data_path = f"{self.path}/rows"
        if not FileSystem(self.spark, data_path).exists(data_path):
            return from_records(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(data_path)

    def _writer(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", f"{self.path}/rows")


class MergedTable(StreamedTable):
    """A merge-on-read table stored as parts that each summarise a range of batches.

    Each batch writes its summary as a new part. Beyond ``max_parts`` it also compacts the most
    recent parts, starting from the first that is no larger than all newer parts combined. Small
    updates therefore do not rewrite a large table, and write amplification is logarithmic.
    Reads merge only the ``keys`` changed since the oldest part and pass other rows through.
    Writes are idempotent: retrying an already committed batch after a failure is a no-op.
    """

    keys: tuple[str, ...]
    # Small tables set this to 1, so that every batch rewrites the whole table.
    max_parts = 16

    def __init__(
        self, spark: SparkSession, path: str, rules: CleaningRules = DEFAULT_RULES
    ):
        super().__init__(spark, path, rules)
        self._log = ManifestLog(spark, f"{self.path}/parts")

    def summarise(self, batch: DataFrame) -> DataFrame:
        """Compute the table's contents from a single batch of the prepared stream."""
        return self.merge(batch)

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Merge batch summaries by key. The result must not depend on their order."""

    def read(self) -> DataFrame:
        parts = self._live_parts()
        base = self._read_parts(parts[:1])
        deltas = self._read_parts(parts[1:])
        if len(parts) < 2:
            return base
        aliased_keys = [F.col(key).alias(f"changed_{key}") for key in self.keys]
        changed_keys = broadcast_if_small(deltas.select(*aliased_keys))
        join_cond = [F.equal_null(key, f"changed_{key}") for key in self.keys]
        merged = self.merge(
            base.join(changed_keys, join_cond, "left_semi").unionByName(deltas)
        )
        return base.join(changed_keys, join_cond, "left_anti").unionByName(merged)

    def superseded(self) -> list[str]:
        """Return paths no longer needed by new readers or restarts, for a retention job."""
        return self._log.superseded()

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Process one batch of the prepared stream, unless it is already committed."""
        if not self._log.has(batch_id):
            self._take_in(batch, batch_id)

    def store(self, summary: DataFrame, batch_id: int) -> None:
        """Commit a batch summary, compacting parts if needed. No-op if already committed."""
        if self._log.has(batch_id):
            return
        parts = self._log.parts_before(batch_id)
        n_retained = self._n_parts_to_keep(parts)
        if n_retained < len(parts):
            summary = self.merge(
                summary.unionByName(self._read_parts(parts[n_retained:]))
            )
        self._log.commit(batch_id, parts[:n_retained], partial(self._write, summary))

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        self.store(self.summarise(batch), batch_id)

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _writer(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self.absorb)

    def _n_parts_to_keep(self, parts: Sequence[Part]) -> int:
        if self.max_parts == 1:
            return 0
        sizes = [part.n_bytes for part in parts]
        compactable = [i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])]
        return (
            compactable[0]
            if compactable and len(parts) >= self.max_parts
            else len(parts)
        )

    def _live_parts(self) -> list[Part]:
        return self._log.parts_before(self._log.next_batch())

    def _read_parts(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return from_records(self.spark, [], self.schema)
        paths = [self._log.path_of(part.name) for part in parts]
        return self.spark.read.schema(self.schema).parquet(*paths)


class SortedTable(MergedTable):
    """A merged table whose parts are sorted by a single integer key for efficient lookups."""

    def earlier_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return unmerged rows from earlier batches that match the keys of a cached batch."""
        existing = self._read_parts(self._log.parts_before(batch_id))
        return filter_by_keys(existing, batch, *self.keys) if batch_id else existing

    def _write(self, df: DataFrame, path: str) -> None:
        write_sorted(df, *self.keys, path)


class CountTable(MergedTable):
    """A merged table that groups by ``keys`` and sums all other columns."""

    def merge(self, df: DataFrame) -> DataFrame:
        count_cols = [name for name in df.columns if name not in self.keys]
        return df.groupBy(*self.keys).sum(*count_cols).toDF(*self.keys, *count_cols)
