"""Train, tune, save and apply the campaign success models."""

from collections.abc import Callable
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.execution import run_in_parallel
from pledgecast.functions.vectors import dense_element
from pledgecast.jobs.forecast import csv_to_scores, forecast
from pledgecast.jobs.merge import CampaignTable
from pledgecast.jobs.retrain import retrain_and_promote
from pledgecast.jobs.train import train
from pledgecast.ml import inspection, store, tuning
from pledgecast.ml.export import save_exported_model, save_exported_search
from pledgecast.ml.logistic import STANDARD_MIN_DF, STANDARD_PENALTY
from pledgecast.ml.models import fit_converged_logistic, fit_logistic, fit_tree, score
from pledgecast.operators.cleaning import prepare_campaigns
from pledgecast.operators.realignment import realign
from pledgecast.operators.splitting import TEST_SPLIT, with_subset
from pledgecast.plans import cleaning, inputs
from pledgecast.schema import CSV_SCHEMA, KEY, LABEL, SUCCEEDED, VALID_LABELS
from pledgecast.sources.files import write_parquet
from pledgecast.sources.scratch import create_scratch_folder


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unregularised logistic model on the full vocabulary and return its coefficients."""
    return inspection.logistic_weights(
        spark, fit_logistic(inputs.training(spark, data_dir))
    )


def score_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training and test sets with the unregularised logistic model."""
    campaigns = with_subset(inputs.corpus(spark, data_dir))
    scored = score(fit_logistic(campaigns.where("subset = 'train'")), campaigns)
    return scored.select(KEY, "subset", LABEL, "margin", "probability", "prediction")


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score live campaigns with a logistic model that uses the standard hyperparameters."""
    model = fit_logistic(
        inputs.training(spark, data_dir), STANDARD_MIN_DF, STANDARD_PENALTY
    )
    return forecast(model, inputs.table(spark, data_dir, "live_campaigns"))


def logistic_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training objective per iteration, to check convergence within 20 iterations."""
    training = inputs.training(spark, data_dir)
    model = fit_logistic(training, STANDARD_MIN_DF, STANDARD_PENALTY)
    return inspection.loss_history(spark, model).select(
        "iteration",
        F.lit(training.count()).cast("bigint").alias("n_train"),
        F.lit(model.stages[0].n_features).alias("n_features"),
        "objective",
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live campaign scores with their text, numeric and categorical contributions."""
    model = fit_converged_logistic(inputs.training(spark, data_dir))
    return inspection.explain_scores(model, inputs.live(spark, data_dir), [KEY])


def train_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-5 decision tree and return its nodes as readable rules."""
    return inspection.tree_rules(spark, fit_tree(inputs.training(spark, data_dir)))


def score_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depth-5 tree's leaf ID and score for each training and test campaign."""
    campaigns = with_subset(inputs.corpus(spark, data_dir))
    scored = score(fit_tree(campaigns.where("subset = 'train'")), campaigns)
    return scored.select(KEY, "subset", LABEL, "leaf_id", "probability", "prediction")


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of each term, numeric and categorical feature in the depth-5 tree."""
    return inspection.feature_importance(
        spark, fit_tree(inputs.training(spark, data_dir))
    )


def tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search 12 (min_df, penalty) pairs, refit the best model and return all results."""
    return tuning.tune_logistic(inputs.training(spark, data_dir)).results.drop("run_no")


def tune_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search 77 (depth, bin count) pairs, refit the best model and return all results."""
    return tuning.tune_tree(inputs.training(spark, data_dir)).results


def resume_grid_search(
    spark: SparkSession, data_dir: str, first_budget: int = 6
) -> DataFrame:
    """Run part of the logistic grid search, then resume it to fit only the remaining points."""
    training = inputs.training(spark, data_dir)
    journal_path = create_scratch_folder(spark)
    tuning.search_logistic(training, journal_path=journal_path, budget=first_budget)
    return tuning.search_logistic(training, journal_path=journal_path).drop(
        "n_fit", "n_validation"
    )


def save_tuned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the tuned tree, and return the grid search results stored with it."""
    path = create_scratch_folder(spark)
    store.save_tuned_model(
        spark, tuning.tune_tree(inputs.training(spark, data_dir)), path
    )
    return store.load_tuned_model(spark, path).results


def score_with_saved_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score live campaigns with a saved and reloaded decision tree."""
    path = create_scratch_folder(spark)
    store.save_model(spark, fit_tree(inputs.training(spark, data_dir)), path)
    loaded = store.load_model(spark, path)
    n_features = F.lit(loaded.stages[0].n_features).alias("n_features")
    scored = score(loaded, inputs.live(spark, data_dir))
    return scored.select(KEY, n_features, "probability", "prediction")


def score_with_saved_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score live campaigns with a tuned logistic model reloaded from a saved grid search."""
    path = create_scratch_folder(spark)
    store.save_tuned_model(
        spark, tuning.tune_logistic(inputs.training(spark, data_dir)), path
    )
    loaded = store.load_tuned_model(spark, path)
    best = loaded.best
    return score(loaded.model, inputs.live(spark, data_dir)).select(
        KEY,
        F.lit(loaded.results.count()).alias("n_grid_points"),
        F.lit(best.min_df).alias("min_df"),
        F.lit(best.penalty).alias("penalty"),
        "probability",
        "prediction",
    )


def score_with_exported_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score live campaigns with a logistic model exported using only built-in Spark ML stages."""
    model = fit_converged_logistic(inputs.training(spark, data_dir))
    path = save_exported_model(spark, model, create_scratch_folder(spark))
    scored = PipelineModel.load(path).transform(inputs.live(spark, data_dir))
    probability = dense_element("probability", SUCCEEDED).alias("probability")
    return scored.select(KEY, probability, F.col("prediction").cast("int"))


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, tune and save the models from the clean Parquet table, and compare them."""
    output_dir = create_scratch_folder(spark)
    write_parquet(inputs.corpus(spark, data_dir), f"{output_dir}/clean")
    return train(spark, f"{output_dir}/clean", f"{output_dir}/models")


def csv_to_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the resumable end-to-end pipeline from raw CSV files to live campaign scores."""
    csv_path = inputs.csv_files(spark, data_dir)
    live_path = inputs.table_path(data_dir, "live_campaigns")
    return csv_to_scores(
        spark, csv_path, live_path, create_scratch_folder(spark), schema=CSV_SCHEMA
    )


def realign_shifted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign shifted columns, then score live campaigns on the recovered goal and codes."""
    model = fit_converged_logistic(inputs.training(spark, data_dir))
    realigned = realign(inputs.table(spark, data_dir, "live_campaigns"))
    scored = score(
        model, prepare_campaigns(realigned.withColumn("realigned", F.struct("*")))
    )
    return scored.select("realigned.*", "probability")


def portable_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score completed and live campaigns with the exported tree and logistic models."""
    completed = with_subset(inputs.corpus(spark, data_dir))
    live = inputs.live(spark, data_dir).withColumn("subset", F.lit("live"))
    campaigns = completed.unionByName(live, allowMissingColumns=True)
    class_score_cols = [
        vector_to_array(F.col(vector_col))[label].alias(f"{prefix}_{label}")
        for prefix, vector_col in (
            ("raw", "rawPrediction"),
            ("probability", "probability"),
        )
        for label in VALID_LABELS
    ]

    def fit_and_score(
        name: str, fit: Callable[[DataFrame], PipelineModel]
    ) -> DataFrame:
        model = fit(completed.where("subset = 'train'"))
        loaded = PipelineModel.load(
            save_exported_model(spark, model, create_scratch_folder(spark))
        )
        output_cols = ("leaf_id", *class_score_cols, F.col("prediction").cast("int"))
        return loaded.transform(campaigns).select(
            F.lit(name).alias("model"), "subset", KEY, LABEL, *output_cols
        )

    trainers = {"tree": fit_tree, "logistic": fit_converged_logistic}
    tree, logistic = run_in_parallel(
        spark, [partial(fit_and_score, *item) for item in trainers.items()]
    )
    return tree.union(logistic)


def refit_saved_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun a saved logistic grid search on the merged table and return both runs to compare."""
    output_dir = create_scratch_folder(spark)

    def save_and_reload(tuned: tuning.TunedModel, name: str) -> tuning.TunedModel:
        save_task = partial(
            store.save_tuned_model, spark, tuned, f"{output_dir}/{name}"
        )
        export_task = partial(
            save_exported_search, spark, tuned, f"{output_dir}/{name}_export"
        )
        run_in_parallel(spark, [save_task, export_task])
        return store.load_tuned_model(spark, f"{output_dir}/{name}")

    saved = save_and_reload(
        tuning.tune_logistic(inputs.training(spark, data_dir)), "saved"
    )
    updated_training, _ = TEST_SPLIT.split(
        cleaning.merge_campaign_updates(spark, data_dir)
    )
    refitted = save_and_reload(saved.search.fit(updated_training), "refitted")
    return (
        saved.results.select(F.lit("saved").alias("search_run"), "*")
        .union(refitted.results.select(F.lit("refitted"), "*"))
        .drop("run_no", "metric")
    )


def retrain_and_promote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, retrain, and score with the more accurate of the old and new models."""
    output_dir = create_scratch_folder(spark)
    CampaignTable(spark, f"{output_dir}/table").store(inputs.corpus(spark, data_dir))
    feed, live = (
        inputs.table_path(data_dir, name)
        for name in ("campaign_feed", "live_campaigns")
    )
    return retrain_and_promote(
        spark,
        f"{output_dir}/table",
        feed,
        live,
        f"{output_dir}/serving",
        f"{output_dir}/work",
    )
