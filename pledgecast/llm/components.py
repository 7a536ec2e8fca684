"""Distributed connected components over an edge list.

Two steps alternate, following Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014): every edge is redirected to its target's smallest neighbour, and each task contracts its
local edges into stars. Every iteration is materialised, so a lost executor costs at most one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.execution import materialize
from pledgecast.llm.arrays import batch_by_weight
from pledgecast.llm.skew import salted_left_join

EDGE_SCHEMA = "node long, root long"
_EDGES_PER_CONTRACTION = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column integer edge list to its component's ``root``.

    The root is the smallest node in the component and has no row of its own.
    """
    stars = materialize(edges.mapInArrow(_contract, EDGE_SCHEMA))
    while not (root_updates := materialize(_find_unconverged_nodes(stars))).isEmpty():
        stars = materialize(
            salted_left_join(stars, root_updates, ["root"], spread_by=["node"])
            .select("node", F.coalesce("smallest", "root"))
            .repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract, EDGE_SCHEMA)
        )
    return stars.distinct()


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a graph to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batch_by_weight(batches, _EDGES_PER_CONTRACTION):
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        ]
        yield pa.record_batch(list(contract_to_stars(*endpoints)), ["node", "root"])


def _find_unconverged_nodes(stars: DataFrame) -> DataFrame:
    """Return the smallest root of each node that has multiple roots, or both has and is a root."""
    root_nodes = stars.select(F.col("root").alias("node"), F.lit(None).alias("root"))
    return (
        stars.union(root_nodes)
        .groupBy("node")
        .agg(
            F.min("root").alias("smallest"),
            (F.bool_or(F.isnull("root")) | (F.min("root") < F.max("root"))).alias(
                "unsettled"
            ),
        )
        .where(F.col("unsettled") & F.col("smallest").isNotNull())
        .select(F.col("node").alias("root"), "smallest")
    )
