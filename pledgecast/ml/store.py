"""Save and load models, including their features and cleaning rules, for downstream jobs.

Saves are atomic: a new version replaces the previous one only once it is fully written. Scoring
jobs never read a partial model, and a failed save leaves the previous version intact.
"""

import json
from dataclasses import asdict
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pledgecast.execution import run_in_parallel
from pledgecast.ml.tuning import LogisticGrid, Search, TreeGrid, TunedModel
from pledgecast.operators.splitting import HashSplit
from pledgecast.sources.commits import VersionedFolder
from pledgecast.sources.filesystem import FileSystem

_GRIDS = {grid.__name__: grid for grid in (LogisticGrid, TreeGrid)}


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the feature model and classifier as a single model."""
    VersionedFolder(spark, path).publish(partial(write_model, spark, model))


def save_tuned_model(spark: SparkSession, tuned: TunedModel, path: str) -> None:
    """Save only the best model, along with the search results and the config to rerun the search."""
    search = tuned.search
    estimator = Pipeline(stages=[search.featurizer, search.classifier])
    results = tuned.results.withColumn("metric", F.lit(search.metric)).coalesce(1)
    plan = {
        "kind": type(search.grid).__name__,
        "grid": asdict(search.grid),
        "folds": asdict(search.folds),
    }

    def write(folder: str) -> None:
        FileSystem(spark, folder).write_text(f"{folder}/plan.json", json.dumps(plan))
        write_tasks = [
            partial(write_model, spark, tuned.model, folder),
            partial(estimator.write().session(spark).save, f"{folder}/estimator"),
            partial(search.evaluator.save, f"{folder}/evaluator"),
            partial(results.write.parquet, f"{folder}/search"),
        ]
        run_in_parallel(spark, write_tasks)

    VersionedFolder(spark, path).publish(write)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model saved at ``path``, whether or not it was tuned."""
    return read_model(spark, VersionedFolder(spark, path).current())


def has_saved_search(spark: SparkSession, path: str) -> bool:
    """Return whether the latest model at ``path`` was saved with its search config."""
    return FileSystem(spark, path).exists(
        f"{VersionedFolder(spark, path).current()}/plan.json"
    )


def load_tuned_model(spark: SparkSession, path: str) -> TunedModel:
    """Load the latest model at ``path`` with its search results and a rerunnable search config."""
    folder = VersionedFolder(spark, path).current()
    plan = json.loads(FileSystem(spark, folder).read_text(f"{folder}/plan.json"))
    grid = _GRIDS[plan["kind"]](
        **{name: tuple(values) for name, values in plan["grid"].items()}
    )
    featurizer, classifier = (
        Pipeline.read().session(spark).load(f"{folder}/estimator").getStages()
    )
    metric = MulticlassClassificationEvaluator.load(
        f"{folder}/evaluator"
    ).getMetricName()
    search = Search(grid, classifier, HashSplit(**plan["folds"]), featurizer, metric)
    return TunedModel(
        read_model(spark, folder), spark.read.parquet(f"{folder}/search"), search
    )


def write_model(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Write a model to a new folder. The caller is responsible for committing it."""
    model.write().session(spark).save(f"{folder}/model")


def read_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Read a model written by ``write_model``."""
    return PipelineModel.read().session(spark).load(f"{folder}/model")
