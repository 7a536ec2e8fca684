"""Campaign tables maintained incrementally from CSV exports and the snapshot feed.

Snapshots can arrive duplicated, out of order and arbitrarily late. These tables therefore use no
watermark, and their results are unaffected by arrival order or duplicate snapshots.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.execution import cached
from pledgecast.functions.codes import is_shifted, repaired_currency
from pledgecast.functions.numbers import lenient_integer
from pledgecast.functions.times import utc_date
from pledgecast.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_campaigns,
    is_valid_label,
    prepare_campaigns,
)
from pledgecast.operators.merging import get_latest_snapshots
from pledgecast.schema import KEY, LABEL, TEXT_COLUMNS
from pledgecast.streaming.repeats import SnapshotCounts
from pledgecast.streaming.tables import (
    AppendOnlyTable,
    CountTable,
    MergedTable,
    SortedTable,
)

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"

_CLEAN_VALUES_SCHEMA = (
    "name string, description string, goal int, keywords string, final_status int, "
    "country2 string, currency2 string, days_campaign int, hours_prepa double, text string"
)


class CleanExports(AppendOnlyTable):
    """Cleaned rows from all ingested CSV exports."""

    schema = f"project_id string, creator_id string, {_CLEAN_VALUES_SCHEMA}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_campaigns(stream, self.rules)


class _LatestSnapshots(MergedTable):
    """One row per campaign, upserted so that an older snapshot never replaces a newer one."""

    keys = (KEY,)

    def merge(self, df: DataFrame) -> DataFrame:
        return get_latest_snapshots(df)


class LatestCampaigns(_LatestSnapshots):
    """The latest cleaned snapshot of each campaign. Invalid labels are set to null."""

    schema = (
        f"project_id bigint, snapshot_id bigint, creator_id bigint, {_CLEAN_VALUES_SCHEMA}, "
        "observed_at timestamp_ltz"
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        label = F.col(LABEL)
        prepared = prepare_campaigns(stream, self.rules).drop("received_at")
        return prepared.withColumn(LABEL, F.when(is_valid_label(label), label))


class _LatestOutcomes(_LatestSnapshots, SortedTable):
    schema = (
        "project_id bigint, snapshot_id bigint, observed_at timestamp_ltz, country2 string, "
        "final_status int"
    )


class OutcomesByCountry(CountTable):
    """Campaign counts by country and outcome, based on each campaign's latest labelled snapshot.

    A state table tracks each campaign's current group. Every campaign in a batch decrements its
    previous group and increments its new one, so the deltas cancel out if the group is unchanged.
    """

    schema = "country2 string, final_status int, n_campaigns bigint"
    keys = ("country2", LABEL)
    max_parts = 1

    def __init__(
        self, spark: SparkSession, path: str, rules: CleaningRules = DEFAULT_RULES
    ):
        super().__init__(spark, path, rules)
        self._counted = _LatestOutcomes(spark, f"{self.path}/counted")

    def prepare(self, stream: DataFrame) -> DataFrame:
        cleaned = clean_campaigns(stream, self.rules)
        return cleaned.select(KEY, "snapshot_id", "observed_at", *self.keys)

    def merge(self, df: DataFrame) -> DataFrame:
        return super().merge(df).where("n_campaigns != 0")

    def superseded(self) -> list[str]:
        return super().superseded() + self._counted.superseded()

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        with (
            cached(get_latest_snapshots(batch)) as updates,
            cached(self._counted.earlier_rows(updates, batch_id)) as existing,
        ):
            self._counted.store(updates, batch_id)
            retractions = get_latest_snapshots(existing).withColumn(
                "n_campaigns", F.lit(-1)
            )
            latest = get_latest_snapshots(existing.unionByName(updates))
            deltas = latest.withColumn("n_campaigns", F.lit(1)).unionByName(retractions)
            self.store(self.merge(deltas.select(*self.keys, "n_campaigns")), batch_id)


class DailyDefects(SnapshotCounts):
    """Deduplicated counts of late, column-shifted and malformed snapshots per UTC day observed."""

    schema = (
        "observed_day date, n_snapshots bigint, n_late bigint, n_shifted bigint, "
        "n_bad_currency bigint, n_bad_goal bigint, n_no_text bigint"
    )
    keys = ("observed_day",)
    max_parts = 1

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "snapshot_id",
            utc_date(F.col("observed_at")).alias("observed_day"),
            F.lit(True).alias("n_snapshots"),
            F.expr(f"received_at > observed_at + {LATENESS_THRESHOLD}").alias("n_late"),
            is_shifted(F.col("country")).alias("n_shifted"),
            F.isnull(repaired_currency(F.col("currency"))).alias("n_bad_currency"),
            F.isnull(lenient_integer(F.col("goal"))).alias("n_bad_goal"),
            F.greatest(*map(F.isnull, TEXT_COLUMNS)).alias("n_no_text"),
        )

    def summarise(self, batch: DataFrame) -> DataFrame:
        flag_cols = [name for name in batch.columns if name not in self.keys]
        return batch.groupBy(*self.keys).agg(
            *[F.count_if(name).alias(name) for name in flag_cols]
        )
