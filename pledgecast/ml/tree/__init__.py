"""A sparse decision tree whose cost scales with the number of non-zero input entries.

MLlib's tree densifies every row to one integer per feature. With a full vocabulary that is a
megabyte per campaign, for only about twenty non-zero entries. This implementation keeps rows
sparse and produces the same tree regardless of partitioning.
"""

from pledgecast.ml.tree.classifier import SparseTreeClassifier, SparseTreeModel
from pledgecast.ml.tree.growing import GrowthLimits, grow_trees
from pledgecast.ml.tree.nodes import Node, Tree

__all__ = [
    "GrowthLimits",
    "Node",
    "SparseTreeClassifier",
    "SparseTreeModel",
    "Tree",
    "grow_trees",
]
