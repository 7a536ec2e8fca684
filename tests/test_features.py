"""Test feature vectors against a pure Python reference and the MLlib pipeline they replace."""

import math
import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.ml import Pipeline
from pyspark.ml import feature as mllib
from pyspark.sql import functions as F

from pledgecast.execution import cache_per_worker
from pledgecast.functions.text import UNICODE_SEPARATORS
from pledgecast.ml import features as features_module
from pledgecast.ml.features import Featurizer
from pledgecast.operators.splitting import VALIDATION_SPLIT
from pledgecast.plans import inputs
from pledgecast.schema import NUMERIC_FEATURES
from tests import brute_force
from tests.support import make_clean_campaigns, get_physical_plan, settings, values


def collect_feature_matrix(df) -> np.ndarray:
    return np.array([vector.toArray() for vector in values(df, "features")])


def collect_named_features(model, df) -> list[dict]:
    names = model.names.to_pylist()
    return [
        {
            names[index]: value
            for index, value in zip(vector.indices, vector.values, strict=True)
        }
        for vector in values(model.transform(df), "features")
    ]


@pytest.mark.parametrize("min_df", [1, 30, 10_000])
def test_vectors_match_python_reference(spark, odd_dir, min_df):
    train_df = inputs.clean(spark, odd_dir)
    live_df = inputs.live(spark, odd_dir)
    expected = brute_force.FeatureLayout(train_df.toArrow().to_pylist(), min_df)
    model = Featurizer(minDF=min_df).fit(train_df.repartition(5))
    assert model.names.to_pylist() == expected.names
    assert (model.n_terms, model.n_features) == (expected.n_terms, len(expected.names))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        vectors = collect_feature_matrix(model.transform(live_df))
    np.testing.assert_allclose(vectors, expected.matrix(live_df.toArrow().to_pylist()))


def test_vectors_match_mllib_pipeline(spark):
    train_df = make_clean_campaigns(
        spark,
        {"text": "Dice, dice and DICE: the game"},
        {"text": "a dice game game", "goal": -1},
        {
            "text": "café café's",
            "country2": "GB",
            "currency2": "GBP",
            "hours_prepa": 0.0,
        },
        {"text": "opera", "country2": "CA"},
    )
    live_df = make_clean_campaigns(
        spark, {"text": "new dice opera", "country2": "ZZ"}, {"currency2": None}
    )
    stages = [
        mllib.RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\W+"),
        mllib.StopWordsRemover(inputCol="tokens", outputCol="terms"),
        mllib.CountVectorizer(inputCol="terms", outputCol="counts"),
        mllib.IDF(inputCol="counts", outputCol="weights"),
        mllib.StringIndexer(
            inputCols=["country2", "currency2"],
            outputCols=["i", "j"],
            handleInvalid="keep",
        ),
        mllib.OneHotEncoder(
            inputCols=["i", "j"], outputCols=["countries", "currencies"]
        ),
        mllib.VectorAssembler(
            inputCols=["weights", *NUMERIC_FEATURES, "countries", "currencies"],
            outputCol="features",
        ),
    ]
    combined_df = train_df.union(live_df)
    np.testing.assert_allclose(
        collect_feature_matrix(Featurizer().fit(train_df).transform(combined_df)),
        collect_feature_matrix(
            Pipeline(stages=stages).fit(train_df).transform(combined_df)
        ),
    )


def test_vectors_omit_zeros_unseen_values_and_null_text(spark):
    model = Featurizer().fit(
        make_clean_campaigns(spark, {"text": "common rare"}, {"text": "common"})
    )
    base_row = {
        "days_campaign": 0,
        "hours_prepa": 0.0,
        "goal": 0,
        "country2": "JP",
        "currency2": None,
    }
    live_df = make_clean_campaigns(
        spark, {**base_row, "text": "common rare rare new"}, {**base_row, "text": None}
    )
    assert collect_named_features(model, live_df) == [
        {"term:rare": pytest.approx(2 * math.log(3 / 2))},
        {},
    ]


def test_vocab_size_applies_after_each_min_df_threshold(spark):
    train_df = make_clean_campaigns(
        spark, {"text": "loud loud loud wide"}, {"text": "wide"}, {"text": "x"}
    )
    models = Featurizer(vocabSize=1).fit_cut_offs(train_df, [1, 2, 3])
    first_feature_names = [model.names[0].as_py() for model in models.values()]
    assert first_feature_names == ["term:loud", "term:wide", "days_campaign"]


def test_nested_models_match_independent_fits(spark, odd_dir):
    clean_df = inputs.clean(spark, odd_dir)
    inner_train_filter = VALIDATION_SPLIT.learns()
    nested_models = Featurizer().fit_nested(clean_df, inner_train_filter, [1, 30])
    for models, train_df in zip(
        nested_models, [clean_df.where(inner_train_filter), clean_df], strict=True
    ):
        records = train_df.toArrow().to_pylist()
        for min_df, model in models.items():
            expected = brute_force.FeatureLayout(records, min_df)
            assert (model.names.to_pylist(), model.n_rows) == (
                expected.names,
                len(records),
            )
            np.testing.assert_allclose(
                model.table["scale"], list(expected.scales.values())
            )


def test_cache_per_worker_reuses_lookup_across_batches(spark):
    lookup = cache_per_worker(spark, uuid.uuid4)
    lookup_id_udf = F.arrow_udf(lambda ids: pa.repeat(lookup().hex, len(ids)), "string")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert (
            len(set(values(spark.range(100, numPartitions=1), lookup_id_udf("id"))))
            == 1
        )


def test_tokenization_and_input_columns_are_configurable(spark):
    train_df = make_clean_campaigns(
        spark, {"text": "Crème brûlée ok"}, {"text": "brûlée", "goal": 7}
    )
    featurizer = Featurizer(
        separators=UNICODE_SEPARATORS,
        minTokenLength=5,
        numericCols=[],
        categoryCols=["goal"],
    )
    model = featurizer.fit(train_df)
    assert model.names.to_pylist() == [
        "term:brûlée",
        "term:crème",
        "goal:5000",
        "goal:7",
    ]
    assert collect_named_features(model, train_df) == [
        {"term:crème": pytest.approx(math.log(3 / 2)), "goal:5000": 1.0},
        {"goal:7": 1.0},
    ]


def test_null_numeric_feature_raises(spark):
    model = Featurizer().fit(make_clean_campaigns(spark, {}))
    with pytest.raises(PythonException, match="goal holds a null"):
        model.transform(make_clean_campaigns(spark, {"goal": None})).collect()


def test_model_too_large_to_broadcast_raises_instead_of_truncating(spark, monkeypatch):
    train_df = make_clean_campaigns(spark, {"country2": "US"}, {"country2": "GB"})
    monkeypatch.setattr(features_module, "MAX_CATEGORIES", 3)
    model = Featurizer().fit(train_df)
    monkeypatch.setattr(features_module, "MAX_CATEGORIES", 2)
    with pytest.raises(ValueError, match="more than 2 values"):
        Featurizer().fit(train_df)
    monkeypatch.setattr(features_module, "MAX_LAYOUT_BYTES", 10)
    with pytest.raises(ValueError, match="too large"):
        model.transform(train_df)
    with pytest.raises(ValueError, match="too large"):
        Featurizer().fit(train_df)


def test_transform_uses_one_arrow_udf_and_no_shuffle(spark, odd_dir):
    clean_df = inputs.clean(spark, odd_dir)
    plan = get_physical_plan(Featurizer().fit(clean_df).transform(clean_df))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
