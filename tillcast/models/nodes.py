"""Grown trees, and handing them to MLlib, which applies and saves them like its own."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
)
from pyspark.sql import SparkSession

from tillcast.models.learners import TreeEstimator, TreeModel
from tillcast.sources.scratch import scratch_folder
from tillcast.sources.tables import create_small_dataframe

_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)


@dataclass
class Node:
    """Training ``rows`` and the ``total`` of their targets. The right child follows the ``left``.

    A split is a ``cell`` of the histogram, which is a ``threshold`` on a ``slot`` of the vector.
    """

    depth: int
    rows: float = 0.0
    total: float = 0.0
    left: int = -1
    cell: int = 0
    slot: int = -1
    threshold: float = math.nan
    gain: float = -1.0

    @property
    def mean(self) -> float:
        return self.total / self.rows if self.rows else 0.0


Tree = list[Node]


def to_mllib_model(
    spark: SparkSession,
    estimator: TreeEstimator,
    trees: Sequence[Tree],
    weights: Sequence[float],
    slot_count: int,
) -> TreeModel:
    """The trees as a model of ``estimator``. MLlib takes finished trees only from saved tables."""
    boosted = isinstance(estimator, GBTRegressor)
    model_class = GBTRegressionModel if boosted else RandomForestRegressionModel

    def described(name: str, parameters: dict, **sizes: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{name}",
            "uid": estimator.uid,
        }
        header |= {"timestamp": 0, "sparkVersion": spark.version}
        return json.dumps(
            {**header, "paramMap": parameters, "defaultParamMap": {}, **sizes}
        )

    chosen = {param.name: value for param, value in estimator.extractParamMap().items()}
    whole = described(
        model_class.__name__, chosen, numFeatures=slot_count, numTrees=len(trees)
    )
    single = described("DecisionTreeRegressionModel", {})
    listed = [(at, single, weight) for at, weight in enumerate(weights)]
    nodes = [
        (at, _serialize_node(*node))
        for at, tree in enumerate(trees)
        for node in enumerate(tree)
    ]
    with scratch_folder(spark, "trees") as path:
        create_small_dataframe(spark, [(whole,)], "value string").coalesce(
            1
        ).write.text(f"{path}/metadata")
        create_small_dataframe(spark, listed, _TREES_SCHEMA).coalesce(1).write.parquet(
            f"{path}/treesMetadata"
        )
        create_small_dataframe(spark, nodes, _NODES_SCHEMA).write.parquet(
            f"{path}/data"
        )
        return model_class.read().session(spark).load(path)


def _serialize_node(number: int, node: Node) -> tuple:
    """A node's variance is not known, since the drop in variance follows from sums alone."""
    is_leaf = node.left < 0
    children = (-1, -1) if is_leaf else (node.left, node.left + 1)
    split = (node.slot, [] if is_leaf else [node.threshold], -1)
    moments = [node.rows, node.total, math.nan]
    return (
        number,
        node.mean,
        math.nan,
        moments,
        int(node.rows),
        node.gain,
        *children,
        split,
    )
