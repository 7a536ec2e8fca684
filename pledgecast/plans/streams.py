"""Backfills of the streaming tables.

Each query replays a stored table through a stream in several batches, stopping and restarting the
stream between them, and returns the stream's output table.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from pledgecast.ml.models import fit_converged_logistic
from pledgecast.ml.store import load_model, save_model
from pledgecast.plans import inputs
from pledgecast.sources.scratch import create_scratch_folder
from pledgecast.streaming.arrivals import replay, replay_csv
from pledgecast.streaming.campaigns import (
    CleanExports,
    DailyDefects,
    LatestCampaigns,
    OutcomesByCountry,
)
from pledgecast.streaming.scoring import SnapshotScores, WeeklyAccuracy
from pledgecast.streaming.text import TermWeights, WordCounts


def stream_preprocess_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming CSV files and append their rows to the clean table."""
    lines = inputs.table(spark, data_dir, "campaign_csv_lines")
    return replay_csv(lines, CleanExports(spark, create_scratch_folder(spark)))


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update lowercase word counts as text arrives."""
    lines = inputs.table(spark, data_dir, "text_lines")
    return replay(lines, WordCounts(spark, create_scratch_folder(spark)))


def stream_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update term counts and weights as campaigns arrive."""
    campaigns = inputs.table(spark, data_dir, "campaigns")
    return replay(campaigns, TermWeights(spark, create_scratch_folder(spark)))


def stream_latest_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each campaign in the feed."""
    latest = replay(
        _load_feed(spark, data_dir),
        LatestCampaigns(spark, create_scratch_folder(spark)),
    )
    return latest.drop("observed_at")


def stream_outcomes_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update failure and success counts per country as outcomes and corrections arrive."""
    return replay(
        _load_feed(spark, data_dir),
        OutcomesByCountry(spark, create_scratch_folder(spark)),
    )


def stream_daily_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, column-shifted and unparseable feed snapshots per observation date."""
    return replay(
        _load_feed(spark, data_dir), DailyDefects(spark, create_scratch_folder(spark))
    )


def stream_score_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming feed snapshot with a saved model."""
    scores = SnapshotScores(
        spark, create_scratch_folder(spark), _load_saved_model(spark, data_dir)
    )
    return replay(_load_feed(spark, data_dir), scores)


def stream_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track a saved model's weekly accuracy on campaigns not seen during training."""
    model = _load_saved_model(spark, data_dir)
    history = inputs.table(spark, data_dir, "campaigns")
    weekly_accuracy = WeeklyAccuracy(
        spark, create_scratch_folder(spark), model, history
    )
    return replay(_load_feed(spark, data_dir), weekly_accuracy)


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "campaign_feed")


def _load_saved_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    path = create_scratch_folder(spark)
    save_model(spark, fit_converged_logistic(inputs.training(spark, data_dir)), path)
    return load_model(spark, path)
