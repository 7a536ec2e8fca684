"""Merge new outcomes, retrain, and promote the new model only if it is more accurate."""

import json
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.jobs.forecast import forecast
from pledgecast.jobs.merge import CampaignTable
from pledgecast.ml.models import compare_models, fit_converged_logistic, with_rules
from pledgecast.ml.store import read_model, save_model, write_model
from pledgecast.operators.splitting import TEST_SPLIT
from pledgecast.schema import KEY
from pledgecast.sources.commits import (
    CommitFolder,
    VersionedFolder,
    files_fingerprint,
    fingerprint,
)
from pledgecast.sources.files import read_parquet
from pledgecast.sources.filesystem import FileSystem

_ORIGIN_FILE = "promotion.json"
_COUNTS = ("n_train_old", "n_train_new", "n_test", "n_correct_old", "n_correct_new")


def retrain_and_promote(
    spark: SparkSession,
    table_path: str,
    feed_path: str,
    live_path: str,
    serving_path: str,
    work_path: str,
) -> DataFrame:
    """Update the model at ``serving_path`` from a feed and forecast live campaigns.

    Merges the feed into the ``CampaignTable`` and fits a challenger on the training split. It is
    promoted only if its test accuracy is higher, and the previous version remains loadable. If there
    is no serving model yet, a baseline trained on the pre-merge table is published first.

    Returns the stored forecasts: comparison metrics, both models' probabilities and the serving
    model's prediction. Each stage commits under ``work_path``, keyed by its inputs, so reruns are
    idempotent and recompute only stages that are incomplete or have new input.
    """
    table = CampaignTable(spark, table_path)
    stages = CommitFolder(spark, work_path)
    serving_versions = VersionedFolder(spark, serving_path)
    if not serving_versions.history():
        save_model(spark, _train_model(table), serving_path)
    _merge_once(spark, table, feed_path, stages)

    def train(path: str) -> None:
        write_model(spark, _train_model(table), path)

    new_path = stages.ensure(f"model-{fingerprint(table.version())}", train)
    old_path = _get_champion_version(spark, serving_versions.current(), new_path)
    models = {"old": read_model(spark, old_path), "new": read_model(spark, new_path)}
    fs = FileSystem(spark, work_path)
    decision_path = stages.ensure(
        f"decision-{fingerprint(old_path, new_path)}",
        lambda path: fs.write_text(path, json.dumps(_decide_promotion(models, table))),
    )
    decision = json.loads(fs.read_text(decision_path))

    if decision["promoted"]:
        if serving_versions.current() == old_path:
            serving_versions.publish(
                partial(_promote, spark, models["new"], new_path, old_path)
            )
        models["new"] = read_model(spark, serving_versions.current())

    def write_forecasts(path: str) -> None:
        _build_forecasts(
            models, decision, read_parquet(spark, live_path)
        ).write.parquet(path)

    stage_name = (
        f"forecasts-{fingerprint(decision_path, files_fingerprint(spark, live_path))}"
    )
    return read_parquet(spark, stages.ensure(stage_name, write_forecasts))


def _train_model(table: CampaignTable) -> PipelineModel:
    train_df, _ = TEST_SPLIT.split(table.read())
    return with_rules(fit_converged_logistic(train_df), table.rules())


def _merge_once(
    spark: SparkSession, table: CampaignTable, feed_path: str, stages: CommitFolder
):
    """Merge the feed, unless the current table version was produced by merging it."""
    feed_hash = files_fingerprint(spark, feed_path)

    def get_commit_name() -> str:
        return f"merge-{fingerprint(feed_hash, table.version())}"

    if get_commit_name() not in stages.committed():
        table.merge(read_parquet(spark, feed_path))
        stages.commit(
            get_commit_name(),
            lambda path: FileSystem(spark, path).write_text(path, feed_path),
        )


def _get_champion_version(
    spark: SparkSession, serving_version: str, challenger: str
) -> str:
    """Return the serving version, or its predecessor if the challenger is already serving."""
    fs = FileSystem(spark, serving_version)
    metadata_path = f"{serving_version}/{_ORIGIN_FILE}"
    metadata = (
        json.loads(fs.read_text(metadata_path)) if fs.exists(metadata_path) else {}
    )
    return (
        metadata["replaced"]
        if metadata.get("challenger") == challenger
        else serving_version
    )


def _decide_promotion(models: dict[str, PipelineModel], table: CampaignTable) -> dict:
    _, test_df = TEST_SPLIT.split(table.read())
    metrics = {row.model: row for row in compare_models(models, test_df).collect()}
    return {
        **{f"n_train_{name}": model.stages[0].n_rows for name, model in models.items()},
        **{f"n_correct_{name}": row.n_correct for name, row in metrics.items()},
        "n_test": metrics["new"].n_rows,
        "promoted": metrics["new"].n_correct > metrics["old"].n_correct,
    }


def _promote(
    spark: SparkSession,
    model: PipelineModel,
    challenger: str,
    replaced: str,
    folder: str,
) -> None:
    write_model(spark, model, folder)
    metadata = json.dumps({"challenger": challenger, "replaced": replaced})
    FileSystem(spark, folder).write_text(f"{folder}/{_ORIGIN_FILE}", metadata)


def _build_forecasts(
    models: dict[str, PipelineModel], decision: dict, live_df: DataFrame
) -> DataFrame:
    old_scores_df, new_scores_df = (
        forecast(models[name], live_df).toDF(
            KEY, f"probability_{name}", f"prediction_{name}"
        )
        for name in ("old", "new")
    )
    return old_scores_df.join(new_scores_df, KEY).select(
        KEY,
        *[F.lit(decision[name]).cast("bigint").alias(name) for name in _COUNTS],
        F.lit(decision["promoted"]).alias("promoted"),
        "probability_old",
        "probability_new",
        F.col("prediction_new" if decision["promoted"] else "prediction_old").alias(
            "prediction"
        ),
    )
