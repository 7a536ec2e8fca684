"""Deduplicate snapshots across micro-batches so that each is counted exactly once.

Lateness is unbounded, so every snapshot ID must be retained. The IDs are stored in sorted Parquet
files alongside the table rather than in the state store, so they use no executor memory regardless
of session configuration.
"""

from pyspark.sql import DataFrame, SparkSession

from pledgecast.execution import cached
from pledgecast.operators.cleaning import DEFAULT_RULES, CleaningRules
from pledgecast.streaming.tables import CountTable, SortedTable

SNAPSHOT_ID = "snapshot_id"


class DeduplicatedSnapshots(SortedTable):
    """One row per snapshot ID, taken from the first batch that contains it."""

    schema = f"{SNAPSHOT_ID} bigint"
    keys = (SNAPSHOT_ID,)

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate a cached batch and drop snapshots already seen in earlier batches."""
        seen_ids = self.earlier_rows(batch, batch_id).select(SNAPSHOT_ID)
        return batch.dropDuplicates([SNAPSHOT_ID]).join(
            seen_ids, SNAPSHOT_ID, "left_anti"
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df

    def read(self) -> DataFrame:
        return self._read_parts(self._live_parts())

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch), cached(self.unseen(batch, batch_id)) as new_snapshots:
            self.store(new_snapshots, batch_id)


class SnapshotCounts(CountTable):
    """Counts over the deduplicated snapshot feed. ``prepare`` must preserve ``snapshot_id``."""

    def __init__(
        self, spark: SparkSession, path: str, rules: CleaningRules = DEFAULT_RULES
    ):
        super().__init__(spark, path, rules)
        self._seen = DeduplicatedSnapshots(spark, f"{self.path}/seen")

    def superseded(self) -> list[str]:
        return super().superseded() + self._seen.superseded()

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch), cached(self._seen.unseen(batch, batch_id)) as new_snapshots:
            self._seen.store(new_snapshots.select(SNAPSHOT_ID), batch_id)
            self.store(self.summarise(new_snapshots.drop(SNAPSHOT_ID)), batch_id)
