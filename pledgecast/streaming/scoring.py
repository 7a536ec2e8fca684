"""Score the snapshot feed with a fitted model and monitor its accuracy."""

from functools import cached_property, partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.functions.numbers import checksum
from pledgecast.functions.times import utc_date
from pledgecast.ml.models import get_cleaning_rules, score
from pledgecast.operators.cleaning import clean_campaigns, prepare_campaigns
from pledgecast.schema import KEY, LABEL
from pledgecast.sources.commits import CommitFolder, fingerprint
from pledgecast.sources.files import read_parquet
from pledgecast.sources.sorted_tables import filter_by_keys, write_sorted
from pledgecast.streaming.repeats import (
    SNAPSHOT_ID,
    DeduplicatedSnapshots,
    SnapshotCounts,
)


class SnapshotScores(DeduplicatedSnapshots):
    """One score per snapshot. Scoring runs before deduplication, so only scores are shuffled."""

    schema = "snapshot_id bigint, project_id bigint, probability double, prediction int"

    def __init__(self, spark: SparkSession, path: str, model: PipelineModel):
        super().__init__(spark, path, get_cleaning_rules(model))
        self._model = model

    def prepare(self, stream: DataFrame) -> DataFrame:
        scored = score(self._model, prepare_campaigns(stream, self.rules))
        return scored.select(SNAPSHOT_ID, KEY, "probability", "prediction")


class WeeklyAccuracy(SnapshotCounts):
    """Model accuracy on labelled snapshots by observation week, with weeks starting on Monday.

    Campaigns in ``history``, the training data, are excluded because they would inflate accuracy.
    Their IDs are written to a sorted table once, and again only if they differ in a later run.
    """

    schema = "week_start date, n_snapshots bigint, n_positive bigint, n_correct bigint"
    keys = ("week_start",)
    max_parts = 1

    def __init__(
        self, spark: SparkSession, path: str, model: PipelineModel, history: DataFrame
    ):
        super().__init__(spark, path, get_cleaning_rules(model))
        self._model = model
        self._history = history.select(F.col(KEY).try_cast("bigint"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        week_start = F.trunc(utc_date(F.col("observed_at")), "week").alias("week_start")
        scored = score(self._model, clean_campaigns(stream, self.rules))
        return scored.select(SNAPSHOT_ID, KEY, week_start, LABEL, "prediction")

    def summarise(self, batch: DataFrame) -> DataFrame:
        out_of_sample = batch.join(
            filter_by_keys(self._known, batch, KEY), KEY, "left_anti"
        )
        return out_of_sample.groupBy("week_start").agg(
            F.count("*").alias("n_snapshots"),
            F.sum(LABEL).alias("n_positive"),
            F.count_if(F.col("prediction") == F.col(LABEL)).alias("n_correct"),
        )

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .withColumn("accuracy", F.try_divide("n_correct", "n_snapshots"))
        )

    @cached_property
    def _known(self) -> DataFrame:
        commit_name = fingerprint(*self._history.agg(checksum([KEY])).first())
        write_fn = partial(write_sorted, self._history.distinct(), KEY)
        path = CommitFolder(self.spark, f"{self.path}/known").ensure(
            commit_name, write_fn
        )
        return read_parquet(self.spark, path, self._history.schema)
