"""Extract fitted trees and compile a small forest into a single column expression.

MLlib scores a row by building a vector and passing it through UDFs. Compiled to nested conditionals
on the input columns, the same trees run many times faster inside Spark's generated code, and only
the columns used in splits are read.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from holdfast.model.features import FeatureSpace, FeatureSlot
from holdfast.runtime.folders import Folder
from holdfast.runtime.scratch import get_checkpoint_folder

# The default forest has at most 248 nodes. Not far above that, the generated method becomes too
# large for the JVM to compile, and MLlib is faster.
MAX_INLINED_NODES = 250

_NODE_TABLE = """treeID int, nodeData struct<
    id int, prediction double, impurityStats array<double>, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>>>"""


class Node(NamedTuple):
    """A decision tree node. A row goes ``left`` if its ``feature`` value is at most ``threshold``.

    In a classification tree, ``statistics`` holds the weighted count of each class.
    """

    prediction: float
    statistics: list[float]
    left: int
    right: int
    feature: int
    threshold: float | None

    @property
    def is_leaf(self) -> bool:
        return self.left < 0


# Nodes keyed by id. The root has id 0.
Tree = dict[int, Node]


def load_trees(model_folder: Folder) -> list[Tree]:
    """Load the trees of a saved ensemble trained on continuous features."""
    nodes_df = model_folder.spark.read.schema(_NODE_TABLE).parquet(
        (model_folder / "data").path
    )
    trees: dict[int, Tree] = defaultdict(dict)
    for tree_id, (node_id, *fields, (feature, thresholds)) in nodes_df.collect():
        trees[tree_id][node_id] = Node(
            *fields, feature, thresholds[0] if thresholds else None
        )
    return [trees[tree_id] for tree_id in sorted(trees)]


def extract_trees(spark: SparkSession, model: MLWritable) -> list[Tree]:
    """Extract the trees of a fitted ensemble. MLlib exposes them only in the saved model data."""
    with get_checkpoint_folder(spark).temporary_child("holdfast") as folder:
        model.write().save(folder.path)
        return load_trees(folder)


def forest_probability(trees: Sequence[Tree], feature_space: FeatureSpace) -> Column:
    """Build the class 1 probability expression over imputed numeric and raw categorical columns."""
    slots = feature_space.slots
    return F.expr(" + ".join(_tree_to_sql(tree, 0, slots) for tree in trees)) / len(
        trees
    )


def _tree_to_sql(tree: Tree, node_id: int, slots: Sequence[FeatureSlot]) -> str:
    """Return SQL for the class 1 probability predicted by the subtree rooted at ``node_id``."""
    node = tree[node_id]
    if node.is_leaf:
        return f"double('{node.statistics[1] / (sum(node.statistics) or 1)!r}')"
    field, category, *_ = slots[node.feature]
    value = (
        field
        if category is None
        else f"int({field} <=> string(X'{category.encode().hex()}'))"
    )
    left = _tree_to_sql(tree, node.left, slots)
    right = _tree_to_sql(tree, node.right, slots)
    return f"if({value} <= double('{node.threshold!r}'), {left}, {right})"
