"""Data structures for a fitted decision tree."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np

from pledgecast.ml.tree.histograms import SplitArrays

ROOT = 1


@dataclass(frozen=True)
class Node:
    """A tree node. Node k routes rows with feature <= threshold to 2k, and the rest to 2k + 1."""

    node_id: int
    n_rows: int
    n_succeeded: int
    feature_index: int | None = None
    threshold: float | None = None

    @property
    def depth(self) -> int:
        """The number of splits above this node."""
        return self.node_id.bit_length() - 1

    @property
    def is_leaf(self) -> bool:
        """Whether the node has no children."""
        return self.feature_index is None

    @property
    def prediction(self) -> int:
        """The majority class of the node's training rows, or 0 (failure) on a tie."""
        return int(2 * self.n_succeeded > self.n_rows)

    @property
    def impurity(self) -> float:
        """The Gini impurity, weighted by the number of training rows."""
        return 2 * self.n_succeeded * (self.n_rows - self.n_succeeded) / self.n_rows


class Tree:
    """A decision tree, stored as nodes keyed by id."""

    def __init__(self, nodes: Iterable[Node]):
        self._nodes = {node.node_id: node for node in nodes}

    @property
    def nodes(self) -> list[Node]:
        """All nodes sorted by id, which is breadth-first order."""
        return [self._nodes[node_id] for node_id in sorted(self._nodes)]

    def split(
        self,
        leaf: Node,
        feature_index: int,
        threshold: float,
        left_counts: tuple[int, int],
    ) -> None:
        """Split a leaf in place, given the left child's row and success counts."""
        n_rows, n_succeeded = left_counts
        for node in (
            replace(leaf, feature_index=feature_index, threshold=threshold),
            Node(2 * leaf.node_id, n_rows, n_succeeded),
            Node(
                2 * leaf.node_id + 1,
                leaf.n_rows - n_rows,
                leaf.n_succeeded - n_succeeded,
            ),
        ):
            self._nodes[node.node_id] = node

    def worth(self, node: Node) -> float:
        """Return the weighted impurity decrease of a node's split."""
        left = self._nodes[2 * node.node_id]
        right = self._nodes[2 * node.node_id + 1]
        imbalance = left.n_succeeded * right.n_rows - right.n_succeeded * left.n_rows
        return 2 * imbalance**2 / (node.n_rows * left.n_rows * right.n_rows)

    def truncated(self, max_depth: int) -> "Tree":
        """Return a copy pruned to ``max_depth``, as if training had stopped at that depth."""
        return Tree(
            (
                node
                if node.depth < max_depth
                else replace(node, feature_index=None, threshold=None)
            )
            for node in self._nodes.values()
            if node.depth <= max_depth
        )

    def ancestor(self, node_id: int, max_depth: int) -> Node:
        """Return the node's ancestor at ``max_depth``, or the node itself if it is no deeper."""
        return self._nodes[node_id >> max(self._nodes[node_id].depth - max_depth, 0)]

    def routes(self) -> SplitArrays:
        """Return the splits as arrays, in the same order as ``nodes``."""
        nodes = self.nodes
        index_by_id = {node.node_id: index for index, node in enumerate(nodes)}
        return SplitArrays(
            feature=np.array([node.feature_index or 0 for node in nodes]),
            threshold=np.array([node.threshold or 0.0 for node in nodes]),
            left=np.array([index_by_id.get(2 * node.node_id, -1) for node in nodes]),
        )
