"""Tests that exported models reproduce the original scores using only built-in Spark ML stages."""

import json

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import TrainValidationSplitModel

from pledgecast.cli import main
from pledgecast.ml.models import fit_logistic, fit_tree, score
from pledgecast.ml.store import save_model, save_tuned_model
from pledgecast.ml.tuning import LogisticGrid, TreeGrid, tune_logistic, tune_tree
from pledgecast.plans import inputs
from pledgecast.schema import KEY
from pledgecast.sources.commits import VersionedFolder
from tests.support import assert_same_rows, rows, values


def export_saved_model(spark, base_dir) -> str:
    """Export the saved model, assert it uses only built-in stages, and return the export path."""
    main(["export", f"{base_dir}/own", f"{base_dir}/portable"])
    metadata = [
        json.loads(file.read_text())
        for file in base_dir.glob("portable/**/metadata/part-*")
    ]
    assert metadata and all(
        stage["class"].startswith("org.apache.spark.ml") for stage in metadata
    )
    return VersionedFolder(spark, f"{base_dir}/portable").current()


def assert_same_scores(exported_model, model: PipelineModel, live_df) -> None:
    raw = vector_to_array("rawPrediction")
    probability = vector_to_array("probability")
    assert_same_rows(
        exported_model.transform(live_df)
        .select(KEY, raw[0], raw[1], probability[1], "prediction")
        .collect(),
        rows(score(model, live_df), KEY, "raw_0", "raw_1", "probability", "prediction"),
    )


@pytest.mark.parametrize("min_df", [1, 10_000])
def test_exported_logistic_model_matches_original(spark, odd_dir, tmp_path, min_df):
    model = fit_logistic(inputs.clean(spark, odd_dir), min_df, penalty=0.1)
    save_model(spark, model, f"{tmp_path}/own")
    exported_model = PipelineModel.load(export_saved_model(spark, tmp_path))
    assert_same_scores(exported_model, model, inputs.live(spark, odd_dir))


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_exported_tree_model_matches_original(spark, request, tmp_path, tables):
    input_dir = request.getfixturevalue(tables)
    model = fit_tree(inputs.clean(spark, input_dir), max_depth=11)
    live_df = inputs.live(spark, input_dir)
    save_model(spark, model, f"{tmp_path}/own")
    exported_model = PipelineModel.load(export_saved_model(spark, tmp_path))
    assert_same_scores(exported_model, model, live_df)
    assert rows(exported_model.transform(live_df), KEY, "leaf_id") == rows(
        score(model, live_df), KEY, "leaf_id"
    )


@pytest.mark.parametrize(
    ("tune", "grid"),
    [
        (tune_logistic, LogisticGrid((1, 20), (0.1,))),
        (tune_tree, TreeGrid((1, 2), (200,))),
    ],
    ids=["logistic", "tree"],
)
def test_exported_grid_search_preserves_metrics_and_can_be_refit_with_mllib(
    spark, odd_dir, tmp_path, tune, grid
):
    clean_df = inputs.clean(spark, odd_dir)
    tuned = tune(clean_df, grid)
    save_tuned_model(spark, tuned, f"{tmp_path}/own")
    export_dir = export_saved_model(spark, tmp_path)
    search_model = TrainValidationSplitModel.load(export_dir)
    assert search_model.validationMetrics == values(tuned.results, "accuracy")
    assert_same_scores(search_model, tuned.model, inputs.live(spark, odd_dir))

    split_df = SQLTransformer.load(f"{export_dir}/holdOut").transform(clean_df)
    refit_model = search_model.getEstimator().fit(
        split_df.where("in_fit"), search_model.getEstimatorParamMaps()[0]
    )
    accuracy = search_model.getEvaluator().evaluate(
        refit_model.transform(split_df.where("not in_fit"))
    )
    assert accuracy == pytest.approx(search_model.validationMetrics[0])
