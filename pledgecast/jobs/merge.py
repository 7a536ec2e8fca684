"""Upsert corrected and newly ended campaigns into the stored clean table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.execution import broadcast_if_small, staged
from pledgecast.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_campaigns
from pledgecast.operators.merging import get_latest_snapshots, upsert_campaigns
from pledgecast.schema import KEY
from pledgecast.sources.clean_tables import read_rules, write_rules
from pledgecast.sources.commits import VersionedFolder
from pledgecast.sources.files import read_parquet

_SNAPSHOT_COLUMNS = {"snapshot_id": "bigint", "observed_at": "timestamp_ltz"}


class CampaignTable:
    """Clean campaigns under ``path``, each with the ``snapshot_id`` that last updated it, if any.

    The table is merge-on-read, with a base table and a delta of later updates. A merge rewrites only
    the delta until it exceeds ``max_update_share`` of the base, then compacts both into a new base.
    Both are published atomically, so readers see a complete table while a merge runs or if it fails.
    """

    def __init__(self, spark: SparkSession, path: str, max_update_share: float = 0.25):
        self._spark = spark
        self._copies = VersionedFolder(spark, path)
        self._max_update_share = max_update_share

    def exists(self) -> bool:
        """Return whether any version has been stored."""
        return bool(self._copies.history())

    def version(self) -> str:
        """Return the current version identifier, which changes on every store and merge."""
        base_path = self._copies.current()
        return [base_path, *self._updates(base_path).history()][-1]

    def rules(self) -> CleaningRules:
        """Return the cleaning rules used for the stored rows and for incoming feeds."""
        return read_rules(self._spark, self._copies.current())

    def read(self) -> DataFrame:
        """Return the current rows, with the delta applied to the base table."""
        base_df, delta_df = self._open(self._copies.current())
        return (
            base_df if delta_df is None else upsert_campaigns(base_df, delta_df)
        ).drop("observed_at")

    def store(self, clean_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> None:
        """Overwrite the table with an export that was cleaned using ``rules``."""
        null_columns = {
            name: F.lit(None).cast(dtype) for name, dtype in _SNAPSHOT_COLUMNS.items()
        }
        self._publish_copy(clean_df.withColumns(null_columns), rules)

    def merge(self, feed_df: DataFrame) -> None:
        """Upsert each campaign's latest labelled snapshot, unless a newer one is already stored.

        Merging is therefore idempotent, and feeds may be merged in any order.
        """
        base_path = self._copies.current()
        rules = self.rules()
        base_df, delta_df = self._open(base_path)
        casts = [F.col(name).cast(dtype) for name, dtype in base_df.dtypes]
        with staged(
            get_latest_snapshots(clean_campaigns(feed_df, rules)).select(*casts)
        ) as incoming_df:
            keys_df = broadcast_if_small(incoming_df.select(KEY))
            existing_df = base_df.where(F.isnotnull("snapshot_id")).join(
                keys_df, KEY, "left_semi"
            )
            if delta_df is not None:
                existing_df = existing_df.unionByName(delta_df)
            latest_df = get_latest_snapshots(existing_df.unionByName(incoming_df))
            delta_path = self._updates(base_path).publish(latest_df.write.parquet)
        delta_df = read_parquet(self._spark, delta_path, base_df.schema)
        if delta_df.count() > self._max_update_share * base_df.count():
            self._publish_copy(upsert_campaigns(base_df, delta_df), rules)

    def _publish_copy(self, df: DataFrame, rules: CleaningRules) -> None:
        def write(base_path: str) -> None:
            df.write.parquet(f"{base_path}/rows")
            write_rules(self._spark, base_path, rules)

        self._copies.publish(write)

    def _updates(self, base_path: str) -> VersionedFolder:
        return VersionedFolder(self._spark, f"{base_path}/updates")

    def _open(self, path: str) -> tuple[DataFrame, DataFrame | None]:
        """Return the base table and its latest delta, which is ``None`` if there are no updates."""
        base_df = read_parquet(self._spark, f"{path}/rows")
        history = self._updates(path).history()
        return base_df, (
            read_parquet(self._spark, history[-1], base_df.schema) if history else None
        )
