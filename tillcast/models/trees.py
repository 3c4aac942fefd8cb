"""A saved tree ensemble as arrays, for executor-side operations that MLlib does not provide."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillcast.models.forecaster import Forecaster, TreeExpression, encoded_column_name
from tillcast.models.learners import RANDOM_FOREST
from tillcast.models.recipes import ENCODED_FEATURE_ORDER
from tillcast.schemas import ONE_HOT_INPUTS


@dataclass(frozen=True)
class Ensemble:
    """The nodes of all trees, flattened into parallel arrays.

    A node splits on the encoded feature at index ``input`` or, if its ``category`` is
    non-negative, on that category's one-hot indicator. A leaf is its own child, and its ``value``
    is already scaled by the tree's weight.
    """

    roots: np.ndarray
    left: np.ndarray
    right: np.ndarray
    input: np.ndarray
    category: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    training_rows: np.ndarray

    def goes_left(
        self, node: np.ndarray | int, feature_values: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the rows routed to the left child, given their split feature values."""
        split_values = np.where(
            self.category[node] < 0,
            feature_values,
            feature_values == self.category[node],
        )
        return split_values <= self.threshold[node]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the prediction for each row of an encoded feature matrix."""
        row_indices = np.arange(len(features))
        predictions = np.zeros(len(features))
        for root in self.roots:
            node = np.full(len(features), root)
            while (self.left[node] != node).any():
                goes_left = self.goes_left(
                    node, features[row_indices, self.input[node]]
                )
                node = np.where(goes_left, self.left[node], self.right[node])
            predictions += self.value[node]
        return predictions

    def formula(self) -> TreeExpression:
        """Return the prediction as nested CASE WHEN expressions, which Spark codegen compiles."""

        def node_to_sql(node: int) -> str:
            if self.left[node] == node:
                return f"{float(self.value[node])!r}D"
            split_expr = encoded_column_name(ENCODED_FEATURE_ORDER[self.input[node]])
            if self.category[node] >= 0:
                split_expr = f"DOUBLE({split_expr} = {self.category[node]})"
            return (
                f"CASE WHEN {split_expr} <= {float(self.threshold[node])!r}D "
                f"THEN {node_to_sql(self.left[node])} ELSE {node_to_sql(self.right[node])} END"
            )

        split_features = np.unique(self.input[self.left != np.arange(len(self.left))])
        return TreeExpression(
            [ENCODED_FEATURE_ORDER[i] for i in split_features],
            " + ".join(map(node_to_sql, self.roots)),
        )

    def paths(self) -> Iterator[tuple[int, list[tuple[int, int]]]]:
        """Yield each leaf with the (parent, child) edges on its path from the root."""
        stack = [(root, []) for root in self.roots]
        while stack:
            node, edges = stack.pop()
            if self.left[node] == node:
                yield node, edges
            else:
                children = (self.left[node], self.right[node])
                stack += [(child, [*edges, (node, child)]) for child in children]


def read_ensemble(spark: SparkSession, model: Forecaster, path: str) -> Ensemble:
    """Read the trees of ``model`` from the MLlib node table saved under ``path``."""
    nodes = (
        spark.read.parquet(f"{path}/trees/data")
        .select("treeID", "nodeData.*")
        .select(
            "treeID",
            "id",
            "leftChild",
            "rightChild",
            "prediction",
            "rawCount",
            F.greatest("split.featureIndex", F.lit(0)).alias("slot"),
            F.coalesce(F.get("split.leftCategoriesOrThreshold", 0), F.lit(0.0)).alias(
                "threshold"
            ),
        )
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    tree_id, node_id, left, right, prediction, row_count, slot, threshold = map(
        np.array, nodes.columns
    )
    index = np.arange(len(nodes))
    weights = np.array(model.trees.treeWeights)
    if model.learner is RANDOM_FOREST:
        weights /= len(weights)
    offsets = np.array([model.encoder.offset(name) for name in ENCODED_FEATURE_ORDER])
    feature_indices = np.searchsorted(offsets, slot, "right") - 1
    is_one_hot = np.isin(ENCODED_FEATURE_ORDER, ONE_HOT_INPUTS)[feature_indices]
    return Ensemble(
        roots=index[node_id == 0],
        left=np.where(left < 0, index, index - node_id + left),
        right=np.where(right < 0, index, index - node_id + right),
        input=feature_indices,
        category=np.where(is_one_hot, slot - offsets[feature_indices], -1),
        threshold=threshold,
        value=prediction * weights[tree_id],
        training_rows=row_count,
    )


def as_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a writable matrix, with nulls as NaN."""
    column = arrays.combine_chunks() if isinstance(arrays, pa.ChunkedArray) else arrays
    return np.array(column.flatten(), dtype=float).reshape(len(column), -1)
