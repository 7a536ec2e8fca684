"""Tests for model training, tuning and persistence on synthetic campaigns with a known signal."""

import random
import re
from functools import partial
from itertools import product

import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Params
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import functions as F

from pledgecast.execution import run_in_parallel, materialize
from pledgecast.functions.numbers import checksum
from pledgecast.ml import inspection, store, tuning
from pledgecast.ml.features import FeatureModel, Featurizer
from pledgecast.ml.logistic import logistic_regression
from pledgecast.ml.models import (
    fit_classifier,
    fit_converged_logistic,
    fit_logistic,
    fit_tree,
    score,
)
from pledgecast.ml.tree import SparseTreeClassifier
from pledgecast.operators.splitting import TEST_SPLIT, VALIDATION_SPLIT, HashSplit
from pledgecast.schema import KEY, LABEL
from tests.support import (
    make_clean_campaigns,
    executed_plans,
    rows,
    get_scan_columns,
    table,
    values,
)

SMALL_GRID = tuning.LogisticGrid(min_dfs=(5, 10_000), penalties=(0.01, 1.0))


@pytest.fixture(scope="module")
def campaigns(spark):
    """Return campaigns that succeed given the word "dice" or a small goal, with 5% label noise."""
    rng = random.Random(9)

    def make_campaign() -> dict:
        words = rng.choices(
            "dice film opera quilt novel band print zine the".split(), k=2
        )
        goal = rng.randrange(100, 10_000)
        succeeded = ("dice" in words or goal < 1500) != (rng.random() < 0.05)
        country = rng.choice(["US", "GB", ""])
        return {
            "text": " ".join(words),
            "goal": goal,
            "country2": country,
            LABEL: int(succeeded),
        }

    return materialize(
        make_clean_campaigns(spark, *[make_campaign() for _ in range(900)])
    )


def accuracy(model, df) -> float:
    return score(model, df).selectExpr(f"avg(int(prediction = {LABEL}))").first()[0]


@pytest.mark.parametrize("fit", [fit_logistic, fit_tree])
def test_models_beat_baseline_on_test_set(campaigns, fit):
    train_df, test_df = TEST_SPLIT.split(campaigns)
    failure_rate = 1 - test_df.agg(F.avg(LABEL)).first()[0]
    assert accuracy(fit(train_df), test_df) > max(failure_rate, 0.75)


def test_constant_features_have_zero_weight(spark, campaigns):
    weights_df = inspection.logistic_weights(spark, fit_logistic(campaigns))
    weights = dict(rows(weights_df, "feature", "weight"))
    assert weights["days_campaign"] == weights["currency:USD"] == 0
    assert weights["goal"] < 0 < weights["term:dice"]


@pytest.mark.parametrize("label", [0, 1])
def test_training_on_one_label_predicts_that_label(campaigns, label):
    scored_df = score(
        fit_converged_logistic(campaigns.withColumn(LABEL, F.lit(label))), campaigns
    )
    assert rows(scored_df.select("probability", "prediction").distinct()) == [
        (label, label)
    ]


@pytest.mark.parametrize(
    "fit", [fit_logistic, fit_tree, tuning.tune_logistic, tuning.tune_tree]
)
def test_empty_training_set_raises_value_error(campaigns, fit):
    with pytest.raises(ValueError, match="no rows to learn from"):
        fit(campaigns.where("goal < 0"))


def test_tree_grid_search_matches_independent_fits(spark, campaigns):
    train_df, validation_df = VALIDATION_SPLIT.split(campaigns)

    def fit_and_evaluate(depth: int, n_bins: int) -> tuple:
        model = fit_tree(train_df, depth, n_bins)
        return depth, n_bins, accuracy(model, train_df), accuracy(model, validation_df)

    expected = run_in_parallel(
        spark,
        [partial(fit_and_evaluate, *params) for params in product((1, 3), (2, 20))],
    )
    tuned = tuning.tune_tree(
        campaigns, tuning.TreeGrid(max_depths=(3, 1), max_bins=(20, 2))
    )
    assert (
        rows(tuned.results, "max_depth", "max_bins", "fit_accuracy", "accuracy")
        == expected
    )

    refitted = fit_tree(campaigns, tuned.best.max_depth, tuned.best.max_bins)
    assert tuned.model.stages[-1].tree.nodes == refitted.stages[-1].tree.nodes


def test_logistic_grid_search_matches_independent_fits(spark, campaigns):
    train_df, validation_df = VALIDATION_SPLIT.split(campaigns)
    models = run_in_parallel(
        spark,
        [partial(fit_logistic, train_df, **params) for params in SMALL_GRID.points],
    )
    results = tuning.search_logistic(campaigns, SMALL_GRID).orderBy("grid_no")
    assert values(results, "accuracy") == [
        accuracy(model, validation_df) for model in models
    ]
    assert values(results, "n_terms") == [8, 0, 8, 0]


def test_empty_validation_set_selects_first_grid_point(campaigns):
    results = tuning.search_tree(
        campaigns, tuning.TreeGrid((1, 2), (2,)), HashSplit(100, seed=1)
    )
    assert rows(results, "max_depth", "accuracy", "is_best") == [
        (1, None, True),
        (2, None, False),
    ]


def test_resumed_search_fits_only_missing_grid_points(campaigns, tmp_path, monkeypatch):
    original_classifier_at = tuning.Search.classifier_at
    fitted_penalties = []

    def fail_on_second_penalty(config, params):
        if params["penalty"] == 1.0:
            raise OSError("cluster lost")
        return original_classifier_at(config, params)

    def record_penalty(config, params):
        fitted_penalties.append(params["penalty"])
        return original_classifier_at(config, params)

    def run_search(train_df=campaigns):
        return tuning.search_logistic(train_df, SMALL_GRID, journal_path=str(tmp_path))

    monkeypatch.setattr(tuning.Search, "classifier_at", fail_on_second_penalty)
    with pytest.raises(OSError, match="cluster lost"):
        run_search()
    monkeypatch.setattr(tuning.Search, "classifier_at", record_penalty)
    for _ in range(2):
        assert rows(run_search(), "grid_no", "run_no") == [
            (1, 1),
            (2, 1),
            (3, 2),
            (4, 2),
        ]
    assert fitted_penalties == [1.0, 1.0]
    changes = {
        "goal": F.col("goal") + 1,
        "text": F.reverse("text"),
        "country2": F.lit("US"),
    }
    modified_dfs = [
        campaigns.withColumn(name, value) for name, value in changes.items()
    ]
    for modified_df in (campaigns.where(f"{KEY} > 1"), *modified_dfs):
        with pytest.raises(ValueError, match="other rows"):
            run_search(modified_df)


def test_checksum_distinguishes_duplicated_rows_and_null_positions(spark):
    variants = [[(1, 1), (1, 1)], [(2, 2), (2, 2)], [(1, None)], [(None, 1)]]
    checksums = [
        table(spark, "a int, b int", records).agg(checksum("ab")).first()[0]
        for records in variants
    ]
    assert len(set(checksums)) == len(variants)


def test_loaded_search_reruns_with_saved_config(spark, campaigns, tmp_path):
    search_args = (
        logistic_regression(threshold=0.6),
        HashSplit(60, seed=5),
        Featurizer(vocabSize=3),
    )
    search = tuning.Search(SMALL_GRID, *search_args)
    store.save_tuned_model(spark, search.fit(campaigns), str(tmp_path))
    new_df = campaigns.where(f"{KEY} > 300")
    actual = store.load_tuned_model(spark, str(tmp_path)).search.fit(new_df)
    expected = search.fit(new_df)
    assert rows(actual.results) == rows(expected.results) and actual.best.n_fit < 400
    assert set(values(actual.results, "n_terms")) == {0, 3}
    assert actual.model.stages[-1].getThreshold() == 0.6


def test_save_replaces_previous_model_and_preserves_predictions(
    spark, campaigns, tmp_path
):
    path = str(tmp_path)
    tree = fit_tree(campaigns, max_depth=2)
    tuned = tuning.tune_logistic(campaigns, SMALL_GRID)
    store.save_model(spark, tree, path)
    assert rows(score(store.load_model(spark, path), campaigns)) == rows(
        score(tree, campaigns)
    )

    store.save_tuned_model(spark, tuned, path)
    with pytest.raises(ValueError, match="not MLWritable"):
        store.save_model(spark, PipelineModel([tree.stages[0], Params()]), path)
    loaded = store.load_tuned_model(spark, path)
    assert rows(score(loaded.model, campaigns)) == rows(score(tuned.model, campaigns))
    assert rows(loaded.results) == [(*row, "accuracy") for row in rows(tuned.results)]


def test_stages_support_mllib_pipelines_and_tuning(campaigns, tmp_path):
    featurizer = Featurizer()
    tree = SparseTreeClassifier(maxDepth=2)
    search = TrainValidationSplit(
        estimator=Pipeline(stages=[featurizer, tree]),
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(featurizer.minDF, [10_000, 1])
        .build(),
        evaluator=MulticlassClassificationEvaluator(
            labelCol=LABEL, metricName="accuracy"
        ),
        seed=1,
    )
    assert search.fit(campaigns).bestModel.stages[0].n_terms == 8
    search.getEstimator().save(f"{tmp_path}/unfitted")
    assert (
        Pipeline.load(f"{tmp_path}/unfitted").getStages()[1].getOrDefault("maxDepth")
        == 2
    )


def count_scans(source_df, action) -> int:
    """Return the number of times ``action`` scans the materialized table ``source_df``."""
    marked_df = source_df.where(F.col(KEY) != -123456)
    with executed_plans(source_df.sparkSession) as plans:
        action(marked_df)
    return len(get_scan_columns(plans, "-123456"))


def test_tuning_scans_training_data_once(campaigns):
    assert count_scans(campaigns, partial(tuning.tune_logistic, grid=SMALL_GRID)) == 1


def test_loaded_search_scans_new_data_once(spark, campaigns, tmp_path):
    store.save_tuned_model(
        spark, tuning.tune_logistic(campaigns, SMALL_GRID), str(tmp_path)
    )
    assert (
        count_scans(campaigns, store.load_tuned_model(spark, str(tmp_path)).search.fit)
        == 1
    )


def test_resumed_search_scans_input_once_per_run(campaigns, tmp_path):
    run_search = partial(
        tuning.search_logistic, grid=SMALL_GRID, journal_path=str(tmp_path), budget=2
    )
    assert [count_scans(campaigns, run_search) for _ in range(2)] == [1, 1]


def test_tree_search_uses_one_python_worker_per_task(spark, campaigns):
    with executed_plans(spark) as plans:
        tuning.search_tree(
            campaigns, tuning.TreeGrid(max_depths=(1,), max_bins=(2, 20))
        )
    plan_trees = [re.split(r"== Initial Plan ==|\n\n", plan)[0] for plan in plans]
    assert max(plan_tree.count("ArrowEvalPython") for plan_tree in plan_trees) == 1


def test_tuning_encodes_each_row_once_to_search_and_once_to_refit(
    spark, campaigns, monkeypatch
):
    original_vector = FeatureModel.vector
    n_encoded = spark.sparkContext.accumulator(0)

    def count_vectors(vectors: pa.Array) -> pa.Array:
        n_encoded.add(len(vectors))
        return vectors

    counting_udf = F.arrow_udf(count_vectors, VectorUDT())
    monkeypatch.setattr(
        FeatureModel, "vector", lambda *args: counting_udf(original_vector(*args))
    )
    tuning.tune_logistic(campaigns, tuning.LogisticGrid((5, 150, 10_000), (0.01,)))
    assert n_encoded.value == 2 * campaigns.count()


@pytest.mark.parametrize(("vocabulary_size", "n_terms"), [(1, [1, 1]), (2, [2, 1])])
def test_higher_min_df_trains_only_on_its_own_vocabulary(
    spark, vocabulary_size, n_terms
):
    samples = [("loud " * 9, 1), ("wide", 1), ("wide", 1), ("wide", 1), *[("", 0)] * 6]
    labeled_df = materialize(
        make_clean_campaigns(
            spark, *[{"text": t, LABEL: label} for t, label in samples * 20]
        )
    )
    train_df, validation_df = VALIDATION_SPLIT.split(labeled_df)
    feature_models = Featurizer(vocabSize=vocabulary_size).fit_cut_offs(
        train_df, [1, 25]
    )
    search = tuning.Search(tuning.LogisticGrid((1, 25), (0.01,)), logistic_regression())
    results = search.rate(labeled_df, feature_models).orderBy("grid_no")
    models = [
        fit_classifier(train_df, features, logistic_regression(0.01))
        for features in feature_models.values()
    ]
    expected = [accuracy(model, validation_df) for model in models]
    assert values(results, "accuracy") == expected and expected[0] != expected[1]
    assert values(results, "n_terms") == n_terms


def test_resumed_search_does_not_recompute_term_counts(
    campaigns, tmp_path, monkeypatch
):
    expected_df = tuning.search_logistic(campaigns, SMALL_GRID)
    run_search = partial(
        tuning.search_logistic, campaigns, SMALL_GRID, journal_path=str(tmp_path)
    )
    run_search(budget=1)
    monkeypatch.setattr(
        Featurizer, "fit_cut_offs", lambda *_: pytest.fail("counted again")
    )
    assert rows(run_search().drop("run_no")) == rows(expected_df.drop("run_no"))
