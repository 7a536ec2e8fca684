"""``pyspark.ml`` estimator and model for the sparse decision tree."""

from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.ml.batches import SparseRows
from pledgecast.ml.persistence import TableBackedModel
from pledgecast.ml.tree.growing import GrowthLimits, grow_trees
from pledgecast.ml.tree.nodes import Node, Tree
from pledgecast.schema import LABEL

_NODE_SCHEMA = pa.schema(
    {
        "node_id": pa.int32(),
        "n_rows": pa.int64(),
        "n_succeeded": pa.int64(),
        "feature_index": pa.int32(),
        "threshold": pa.float64(),
    }
)
_LEAF_TYPE = "struct<node_id: int, n_rows: bigint, n_succeeded: bigint>"


class _TreeParams(
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
):
    maxDepth = Param(
        Params._dummy(), "maxDepth", "most splits above a leaf", TypeConverters.toInt
    )
    maxBins = Param(
        Params._dummy(), "maxBins", "most bins per feature", TypeConverters.toInt
    )
    minInstancesPerNode = Param(
        Params._dummy(),
        "minInstancesPerNode",
        "fewest rows in a leaf",
        TypeConverters.toInt,
    )
    minInfoGain = Param(
        Params._dummy(),
        "minInfoGain",
        "least Gini gain of a split",
        TypeConverters.toFloat,
    )
    leafCol = Param(
        Params._dummy(), "leafCol", "column for the leaf's id", TypeConverters.toString
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            maxDepth=5,
            maxBins=32,
            minInstancesPerNode=1,
            minInfoGain=0.0,
            labelCol=LABEL,
            leafCol="leaf_id",
        )


class SparseTreeClassifier(
    Estimator, _TreeParams, DefaultParamsReadable, DefaultParamsWritable
):
    """A Gini decision tree for 0/1 labels, with MLlib's ``DecisionTreeClassifier`` parameters."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    @property
    def limits(self) -> GrowthLimits:
        """The stopping criteria for tree growth."""
        get_param = self.getOrDefault
        return GrowthLimits(
            get_param("maxDepth"),
            get_param("minInstancesPerNode"),
            get_param("minInfoGain"),
        )

    def _fit(self, dataset: DataFrame) -> "SparseTreeModel":
        get_param = self.getOrDefault
        examples = dataset.select(get_param("featuresCol"), get_param("labelCol")).toDF(
            "features", "label"
        )
        [tree] = grow_trees(examples, [get_param("maxBins")], self.limits)
        table = pa.Table.from_pylist(
            [asdict(node) for node in tree.nodes], _NODE_SCHEMA
        )
        return self._copyValues(SparseTreeModel(table))


class SparseTreeModel(Model, _TreeParams, TableBackedModel):
    """A fitted tree that adds each row's leaf ID, class counts, probabilities and prediction."""

    def __init__(self, table: pa.Table | None = None):
        super().__init__()
        self.table = table

    @property
    def tree(self) -> Tree:
        """The fitted tree, rebuilt from the node table."""
        return Tree(Node(**fields) for fields in self.table.to_pylist())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        routes = self.tree.routes()
        counts = self.table.select(["node_id", "n_rows", "n_succeeded"])
        nodes = counts.to_struct_array().combine_chunks()

        def find_leaf(vectors: pa.Array) -> pa.Array:
            return nodes.take(
                routes.leaves(SparseRows.from_vectors(vectors)).astype(np.int32)
            )

        leaf = F.arrow_udf(find_leaf, _LEAF_TYPE)(self.getFeaturesCol())
        n_rows = F.col("_leaf.n_rows")
        n_succeeded = F.col("_leaf.n_succeeded").cast("double")
        n_failed = n_rows - n_succeeded
        output_cols = {
            self.getOrDefault("leafCol"): F.col("_leaf.node_id"),
            self.getRawPredictionCol(): array_to_vector(F.array(n_failed, n_succeeded)),
            self.getProbabilityCol(): array_to_vector(
                F.array(n_failed / n_rows, n_succeeded / n_rows)
            ),
            self.getPredictionCol(): (n_succeeded > n_failed).cast("double"),
        }
        return dataset.withColumn("_leaf", leaf).withColumns(output_cols).drop("_leaf")
