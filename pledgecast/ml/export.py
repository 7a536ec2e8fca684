"""Export models and hyperparameter searches as native MLlib stages, loadable from Scala and Java.

An exported pipeline reads the same clean table and produces the same scores. It needs neither
this package nor Python, but runs more slowly.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    CountVectorizerModel,
    ElementwiseProduct,
    RegexTokenizer,
    SQLTransformer,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.tuning import TrainValidationSplit, TrainValidationSplitModel
from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from pledgecast.ml.features import FeatureModel, Featurizer
from pledgecast.ml.models import get_cleaning_rules
from pledgecast.ml.tree import SparseTreeClassifier, SparseTreeModel, Tree
from pledgecast.ml.tree.nodes import ROOT
from pledgecast.ml.tuning import SPARK_PARAM_NAMES, Search, TunedModel
from pledgecast.schema import LABEL, TEXT
from pledgecast.sources.clean_tables import write_rules
from pledgecast.sources.commits import VersionedFolder

_TREE_PARAMETERS = ("maxDepth", "maxBins", "minInstancesPerNode", "minInfoGain")


def export_model(model: PipelineModel) -> PipelineModel:
    """Convert a model to an equivalent pipeline of native MLlib stages.

    Both tree and logistic models add ``rawPrediction`` and ``probability`` as vectors with one
    element per class, ``prediction``, and a ``leaf_id`` that is null for the logistic model.
    """
    feature_model, classifier = model.stages
    if isinstance(classifier, SparseTreeModel):
        scoring_stages = [
            _add_columns_transformer(
                f"inline(array({_tree_to_sql(feature_model, classifier.tree)}))"
            ),
            VectorAssembler(
                inputCols=["n_failed", "n_succeeded"], outputCol="rawPrediction"
            ),
            VectorAssembler(
                inputCols=["failure_rate", "success_rate"], outputCol="probability"
            ),
        ]
    else:
        scoring_stages = [
            *_vector_stages(feature_model),
            classifier,
            _add_columns_transformer("int(null) AS leaf_id"),
        ]
    return PipelineModel([_tokenizer(feature_model), *scoring_stages])


def export_search(tuned: TunedModel) -> TrainValidationSplitModel:
    """Export the best model with the search's estimator, parameter grid, evaluator and metrics.

    MLlib draws a random hold-out of the same size; ``save_exported_search`` saves the exact split.
    """
    search = tuned.search
    vectorizer, pipeline = _unfitted_stages(search)
    tunable_stages = (vectorizer, pipeline.getStages()[-1])
    params = {
        key: stage.getParam(name)
        for key, name in SPARK_PARAM_NAMES.items()
        for stage in tunable_stages
        if stage.hasParam(name)
    }
    points = search.grid.points
    metric_by_point = {
        row[:-1]: row[-1]
        for row in tuned.results.select(*points[0], search.metric).collect()
    }
    metrics = [metric_by_point[tuple(point.values())] for point in points]
    param_maps = [
        {params[key]: params[key].typeConverter(value) for key, value in point.items()}
        for point in points
    ]
    validator = TrainValidationSplit(
        estimator=pipeline,
        estimatorParamMaps=param_maps,
        evaluator=search.evaluator,
        trainRatio=search.folds.percent / 100,
        seed=search.folds.seed,
    )
    metrics = [float("nan") if metric is None else metric for metric in metrics]
    return validator._copyValues(
        TrainValidationSplitModel(export_model(tuned.model), metrics)
    )


def save_exported_model(spark: SparkSession, model: PipelineModel, path: str) -> str:
    """Publish an export, replacing older ones, and return the path for ``PipelineModel.load``."""
    return _publish(spark, model, path, export_model(model))


def save_exported_search(spark: SparkSession, tuned: TunedModel, path: str) -> str:
    """Like ``save_exported_model``, but publish a ``TrainValidationSplitModel``.

    The ``holdOut`` subdirectory stores a ``SQLTransformer`` that adds the ``in_fit`` split flag.
    """
    hold_out = _add_columns_transformer(f"{tuned.search.folds.condition} AS in_fit")
    return _publish(spark, tuned.model, path, export_search(tuned), holdOut=hold_out)


def _publish(
    spark: SparkSession,
    model: PipelineModel,
    path: str,
    export: MLWritable,
    **extras: MLWritable,
) -> str:
    def write(version_dir: str) -> None:
        export.save(version_dir)
        write_rules(spark, version_dir, get_cleaning_rules(model))
        for name, stage in extras.items():
            stage.save(f"{version_dir}/{name}")

    return VersionedFolder(spark, path).publish(write)


def _add_columns_transformer(*expressions: str) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT {', '.join(['*', *expressions])} FROM __THIS__"
    )


def _tokenizer(feature_stage: FeatureModel | Featurizer) -> RegexTokenizer:
    rule = feature_stage.term_rule
    return RegexTokenizer(
        inputCol=TEXT,
        outputCol="tokens",
        pattern=rule.separators,
        minTokenLength=rule.min_length,
    )


def _codes_as_tokens(columns: Sequence[str]) -> SQLTransformer:
    """Wrap each category in a one-token array, since MLlib's encoder rejects empty strings."""
    return _add_columns_transformer(
        *[f"array_compact(array(string(`{c}`))) AS `{c}_tokens`" for c in columns]
    )


def _vector_stages(feature_model: FeatureModel) -> list[Transformer]:
    stages = [_codes_as_tokens(feature_model.getOrDefault("categoryCols"))]
    input_cols = []
    for source, span in feature_model.spans.items():
        if source in feature_model.getOrDefault("numericCols"):
            input_cols.append(source)
        elif span:
            vocab = feature_model.table["value"][span.start : span.stop].to_pylist()
            tokens_col = "tokens" if source == TEXT else f"{source}_tokens"
            input_cols.append(f"{source}_counts")
            stages.append(
                CountVectorizerModel.from_vocabulary(vocab, tokens_col, input_cols[-1])
            )
    scales = feature_model.table["scale"].to_numpy()
    return [
        *stages,
        VectorAssembler(inputCols=input_cols, outputCol="amounts"),
        ElementwiseProduct(scalingVec=scales, inputCol="amounts", outputCol="features"),
    ]


def _unfitted_stages(search: Search) -> tuple[CountVectorizer, Pipeline]:
    """Return the text ``CountVectorizer`` and the unfitted MLlib pipeline for a search."""
    get_param = search.featurizer.getOrDefault
    vectorizer = CountVectorizer(
        inputCol="terms",
        outputCol="counts",
        minDF=get_param("minDF"),
        vocabSize=get_param("vocabSize"),
    )
    encoders = [
        CountVectorizer(inputCol=f"{name}_tokens", outputCol=f"{name}_counts")
        for name in get_param("categoryCols")
    ]
    input_cols = [
        "weights",
        *get_param("numericCols"),
        *[encoder.getOutputCol() for encoder in encoders],
    ]
    stages = [
        _tokenizer(search.featurizer),
        StopWordsRemover(
            inputCol="tokens", outputCol="terms", stopWords=get_param("stopWords")
        ),
        vectorizer,
        IDF(inputCol="counts", outputCol="weights"),
        _codes_as_tokens(get_param("categoryCols")),
        *encoders,
        VectorAssembler(inputCols=input_cols, outputCol="features"),
        _to_mllib_classifier(search.classifier),
    ]
    return vectorizer, Pipeline(stages=stages)


def _to_mllib_classifier(classifier: Estimator) -> Estimator:
    if not isinstance(classifier, SparseTreeClassifier):
        return classifier
    tree_params = {name: classifier.getOrDefault(name) for name in _TREE_PARAMETERS}
    return DecisionTreeClassifier(labelCol=LABEL, seed=0, **tree_params)


def _tree_to_sql(feature_model: FeatureModel, tree: Tree) -> str:
    nodes_by_id = {node.node_id: node for node in tree.nodes}

    def node_to_sql(node_id: int) -> str:
        node = nodes_by_id[node_id]
        if node.is_leaf:
            n_failed = node.n_rows - node.n_succeeded
            leaf_stats = {
                "n_failed": n_failed,
                "n_succeeded": node.n_succeeded,
                "failure_rate": n_failed / node.n_rows,
                "success_rate": node.n_succeeded / node.n_rows,
                "prediction": node.prediction,
            }
            fields = ", ".join(
                f"{value}D AS {name}" for name, value in leaf_stats.items()
            )
            return f"struct({node_id} AS leaf_id, {fields})"
        [feature] = feature_model.table.slice(node.feature_index, 1).to_pylist()
        left_condition = f"{_feature_value_sql(**feature)} <= {node.threshold}D"
        return f"if({left_condition}, {node_to_sql(2 * node_id)}, {node_to_sql(2 * node_id + 1)})"

    return node_to_sql(ROOT)


def _feature_value_sql(source: str, value: str | None, scale: float) -> str:
    if value is None:
        return f"`{source}`"
    literal = "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if source == TEXT:
        return f"size(filter(tokens, token -> token = {literal})) * {scale}D"
    return f"int(string(`{source}`) <=> {literal})"
