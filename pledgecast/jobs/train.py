"""Train and evaluate four campaign success models on the clean table, and save three of them."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.execution import run_in_parallel
from pledgecast.ml import tuning
from pledgecast.ml.features import Featurizer
from pledgecast.ml.logistic import logistic_regression
from pledgecast.ml.models import (
    compare_models,
    encode_training_data,
    fit_classifier,
    fit_encoded,
)
from pledgecast.ml.store import save_model, save_tuned_model
from pledgecast.ml.tree import SparseTreeClassifier
from pledgecast.operators.splitting import TEST_SPLIT, VALIDATION_SPLIT, HashSplit
from pledgecast.sources.clean_tables import read_rules
from pledgecast.sources.commits import VersionedFolder
from pledgecast.sources.files import read_parquet

_ALL_TERMS_MIN_DF = 1


def train(
    spark: SparkSession,
    clean_path: str,
    model_path: str,
    *,
    split: HashSplit = TEST_SPLIT,
    folds: HashSplit = VALIDATION_SPLIT,
    logistic_grid: tuning.LogisticGrid = tuning.LOGISTIC_GRID,
    tree_grid: tuning.TreeGrid = tuning.TREE_GRID,
) -> DataFrame:
    """Fit default and tuned logistic regression and tree models, and compare them on one test set.

    ``logistic_tuned``, ``tree`` and ``tree_tuned`` are saved under ``model_path``, each replacing
    its previous version; the default logistic model is only a baseline. The confusion counts and
    test error of all four are saved alongside them as ``evaluation``, and returned. Term counts are
    computed once for all vocabularies, and the models that keep every term share one encoding.
    """
    train_df, test_df = split.split(read_parquet(spark, clean_path))
    featurizer = Featurizer(cleaningRules=read_rules(spark, clean_path).to_json())
    min_dfs = (_ALL_TERMS_MIN_DF, *logistic_grid.min_dfs)
    fold_featurizers, full_featurizers = featurizer.fit_nested(
        train_df, folds.learns(), min_dfs
    )

    with encode_training_data(
        train_df, full_featurizers[_ALL_TERMS_MIN_DF]
    ) as examples:
        fit_on_all_terms = partial(
            fit_encoded, examples, full_featurizers[_ALL_TERMS_MIN_DF]
        )

        def tune(grid, classifier) -> tuning.TunedModel:
            search = tuning.Search(grid, classifier, folds, featurizer)
            results = search.rate(train_df, fold_featurizers)
            best = tuning.get_best_result(results).asDict()
            min_df = search.min_df_at(best)
            best_classifier = search.classifier_at(best)
            if min_df == _ALL_TERMS_MIN_DF:
                return tuning.TunedModel(
                    fit_on_all_terms(best_classifier), results, search
                )
            model = fit_classifier(train_df, full_featurizers[min_df], best_classifier)
            return tuning.TunedModel(model, results, search)

        fit_jobs = [
            partial(tune, tree_grid, SparseTreeClassifier()),
            partial(tune, logistic_grid, logistic_regression()),
            partial(fit_on_all_terms, SparseTreeClassifier()),
            partial(fit_on_all_terms, logistic_regression()),
        ]
        tree_tuned, logistic_tuned, tree, logistic = run_in_parallel(spark, fit_jobs)

    models = {
        "logistic": logistic,
        "logistic_tuned": logistic_tuned.model,
        "tree": tree,
        "tree_tuned": tree_tuned.model,
    }
    report, *_ = run_in_parallel(
        spark,
        [
            partial(_publish_evaluation, models, test_df, f"{model_path}/evaluation"),
            partial(
                save_tuned_model, spark, logistic_tuned, f"{model_path}/logistic_tuned"
            ),
            partial(save_model, spark, tree, f"{model_path}/tree"),
            partial(save_tuned_model, spark, tree_tuned, f"{model_path}/tree_tuned"),
        ],
    )
    return report


def _publish_evaluation(
    models: dict[str, PipelineModel], test: DataFrame, path: str
) -> DataFrame:
    spark = test.sparkSession
    report = compare_models(models, test).select(
        "model",
        F.lit(models["tree"].stages[0].n_rows).cast("bigint").alias("n_train"),
        F.col("n_rows").alias("n_test"),
        *("n_positive", "tp", "fp", "fn", "tn", "accuracy"),
        F.col("error_rate").alias("test_error"),
    )
    published_path = VersionedFolder(spark, path).publish(report.write.parquet)
    return read_parquet(spark, published_path, report.schema)
