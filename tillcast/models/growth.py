"""Histogram-based tree training on packed rows, configured by an MLlib estimator.

The algorithm follows MLlib: splits maximize variance reduction, boosting fits twice the residual,
and bootstrapping uses Poisson sampling. One Spark job processes a level of all trees. It aggregates
only the smaller child of each split; the sibling is derived by histogram subtraction.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, replace
from itertools import groupby
from operator import attrgetter

import numpy as np
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from tillcast.models.binning import Bins
from tillcast.models.histograms import TOP_NODES, RowSampler, BinnedTree, Targets
from tillcast.models.learners import TreeEstimator, TreeModel
from tillcast.models.nodes import Node, Tree, to_mllib_model
from tillcast.sources.scratch import scratch_folder
from tillcast.sources.tables import write_table

# Limits a job's result size, at 16 bytes per cell. A task uses a few times that much memory.
CELLS_PER_JOB = 2_000_000
# Checkpoint boosting residuals after this many trees to limit the trees evaluated in each pass.
TREES_PER_RESIDUAL = 8


def fit_packed(estimator: TreeEstimator, rows: Targets) -> TreeModel:
    """Fit the model configured by ``estimator`` on all packed ``rows``."""
    grower = _Grower(estimator, rows.bins)
    weights = _tree_weights(estimator)
    if isinstance(estimator, GBTRegressor):
        trees = list(_boost(grower, rows, weights))
    else:
        trees = grower.grow(rows, len(weights))
    return to_mllib_model(
        rows.blocks.sparkSession, estimator, trees, weights, grower.slot_count
    )


def grow_packed_trees(estimator: TreeEstimator, rows: Targets) -> Iterator[BinnedTree]:
    """Yield binned trees whose outputs sum to the ``fit_packed`` prediction. Boosting is lazy."""
    grower = _Grower(estimator, rows.bins)
    weights = _tree_weights(estimator)
    if isinstance(estimator, GBTRegressor):
        with closing(_boost(grower, rows, weights)) as trees:
            yield from map(grower.routes, trees, weights)
    else:
        for tree in grower.grow(rows, len(weights)):
            yield grower.routes(tree, 1 / len(weights))


def _tree_weights(estimator: TreeEstimator) -> list[float]:
    if isinstance(estimator, GBTRegressor):
        return [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
    return [1.0] * estimator.getNumTrees()


def _boost(
    grower: "_Grower", rows: Targets, weights: Sequence[float]
) -> Iterator[Tree]:
    spark = rows.blocks.sparkSession
    with ExitStack() as checkpoint_stack:
        for weight in weights:
            if len(rows.earlier) == TREES_PER_RESIDUAL:
                with checkpoint_stack.pop_all():
                    path = checkpoint_stack.enter_context(
                        scratch_folder(spark, "residuals")
                    )
                    rows = replace(
                        rows, blocks=write_table(rows.residuals(), path), earlier=()
                    )
                    rows = replace(rows, blocks=rows.in_tasks())
            (tree,) = grower.grow(rows, 1)
            yield tree
            rows = replace(
                rows, earlier=[*rows.earlier, grower.routes(tree, weight)], scale=2.0
            )


@dataclass(frozen=True)
class _PendingLeaf:
    """A leaf awaiting its histogram, which is subtracted from ``parent`` to get ``sibling``'s."""

    tree: int
    node: int
    sibling: int | None = None
    parent: np.ndarray | None = None


class _Grower:
    """Grows trees. Each histogram cell is a candidate split: a threshold or a single category."""

    def __init__(self, estimator: TreeEstimator, bins: Bins) -> None:
        self.bins = bins
        self._max_depth = estimator.getMaxDepth()
        self._min_rows = estimator.getMinInstancesPerNode()
        self._min_gain = estimator.getMinInfoGain()
        self._random = np.random.default_rng(estimator.getSeed() % 2**64)
        self._copies = _copies(estimator)
        self._input = np.repeat(np.arange(len(bins.edges)), bins.sizes)
        self._bin = np.arange(len(self._input)) - bins.starts[self._input]
        self._one_hot = np.array(bins.one_hot)[self._input]
        widths = np.where(bins.one_hot, bins.sizes - 1, 1)
        self._slot = (widths.cumsum() - widths)[self._input] + self._one_hot * (
            self._bin - 1
        )
        edges = np.concatenate(
            [np.append(feature_edges, np.inf) for feature_edges in bins.edges]
        )
        self._threshold = np.where(self._one_hot, 0.5, edges)
        self._is_split = ~self._one_hot | (self._bin > 0)
        self._cells_of_one_input = bins.sizes[0]
        self.slot_count = int(widths.sum())
        self._eligible = _features_per_split(estimator, self.slot_count)

    def grow(self, targets: Targets, count: int) -> list[Tree]:
        """Grow ``count`` trees together, each on its own row sample.

        Without row or feature sampling all trees are identical, so one is grown and reused.
        """
        if (
            count > 1
            and (self._copies == 1).all()
            and self._eligible >= self.slot_count
        ):
            return self.grow(targets, 1) * count
        trees = [[Node(depth=0)] for _ in range(count)]
        multipliers = self._random.integers(2**32, size=count, dtype=np.uint32) | 1
        pending = [_PendingLeaf(tree_id, 0) for tree_id in range(count)]
        batch_size = max(CELLS_PER_JOB // len(self._input), 1)
        by_tree = attrgetter("tree")
        while pending:
            # LIFO order limits the parent histograms held in memory for very wide trees.
            pending, leaves = pending[:-batch_size], sorted(
                pending[-batch_size:], key=by_tree
            )
            requests = [
                (
                    self.routes(trees[i]),
                    RowSampler(self._copies, multipliers[i]),
                    [leaf.node for leaf in group],
                )
                for i, group in groupby(leaves, by_tree)
            ]
            for leaf, histogram in zip(
                leaves, targets.histograms(requests), strict=True
            ):
                pending += self._split(trees, leaf.tree, leaf.node, histogram)
                if leaf.parent is not None:
                    pending += self._split(
                        trees, leaf.tree, leaf.sibling, leaf.parent - histogram
                    )
        return trees

    def routes(self, tree: Tree, weight: float = 1.0) -> BinnedTree:
        cell, left = np.array([(node.cell, node.left) for node in tree]).T
        is_leaf = left < 0
        one_hot = self._one_hot[cell]
        dtype = self.bins.dtype
        low = np.where(is_leaf, 0, self._bin[cell] + ~one_hot)
        depths_below_top = [node.depth for node in tree[TOP_NODES:]]
        return BinnedTree(
            steps=(
                max(depths_below_top) - min(depths_below_top) + 1
                if depths_below_top
                else 0
            ),
            input=self._input[cell],
            low=low.astype(dtype),
            span=np.where(one_hot & ~is_leaf, 0, np.iinfo(dtype).max - low).astype(
                dtype
            ),
            left=np.where(is_leaf, np.arange(len(tree)) - 1, left),
            value=weight * np.array([node.mean for node in tree]),
        )

    def _split(
        self, trees: list[Tree], tree_id: int, node_id: int, histogram: np.ndarray
    ) -> list[_PendingLeaf]:
        """Apply a leaf's best split, if any, and return the child to aggregate next."""
        tree, node = trees[tree_id], trees[tree_id][node_id]
        totals = histogram[:, : self._cells_of_one_input].sum(axis=1, keepdims=True)
        node.rows, node.total = totals.ravel().tolist()
        # Each feature covers all rows, so subtracting the totals resets the sum between features.
        cumulative = (
            histogram - totals * ((self._bin == 0) & (self._input > 0))
        ).cumsum(axis=1)
        left = np.where(self._one_hot, totals - histogram, cumulative)
        right = totals - left
        is_valid = self._is_split & (np.minimum(left[0], right[0]) >= self._min_rows)
        if self._eligible < self.slot_count:
            is_valid &= (
                self._random.permutation(self.slot_count)[self._slot] < self._eligible
            )
        candidates = np.flatnonzero(is_valid)
        (left_count, left_sum), (right_count, right_sum) = (
            left[:, candidates],
            right[:, candidates],
        )
        mean_diffs = left_sum / left_count - right_sum / right_count
        gains = left_count * right_count * mean_diffs**2 / node.rows**2
        best_gain = float(gains.max(initial=0))
        if (
            node.depth == self._max_depth
            or best_gain == 0
            or best_gain < self._min_gain
        ):
            return []
        best_cell = int(candidates[gains.argmax()])
        node.cell, node.gain, node.left = best_cell, best_gain, len(tree)
        node.slot, node.threshold = int(self._slot[best_cell]), float(
            self._threshold[best_cell]
        )
        tree += [
            Node(node.depth + 1, *stats[:, best_cell].tolist())
            for stats in (left, right)
        ]
        if node.depth + 1 == self._max_depth:
            return []
        smaller, larger = sorted(
            (node.left, node.left + 1), key=lambda child: tree[child].rows
        )
        return [_PendingLeaf(tree_id, smaller, larger, histogram.copy())]


def _copies(estimator: TreeEstimator) -> np.ndarray:
    """Return evenly spaced quantiles of the number of times a row is sampled."""
    rate = estimator.getSubsamplingRate()
    quantile_levels = (np.arange(2**16) + 0.5) / 2**16
    if isinstance(estimator, RandomForestRegressor) and estimator.getBootstrap():
        poisson_pmf = [math.exp(-rate) * rate**k / math.factorial(k) for k in range(16)]
        return np.searchsorted(np.cumsum(poisson_pmf), quantile_levels).astype(np.uint8)
    return (quantile_levels < rate).astype(np.uint8)


def _features_per_split(estimator: TreeEstimator, feature_count: int) -> int:
    strategy = estimator.getFeatureSubsetStrategy().lower()
    if strategy == "auto":
        strategy = "all" if estimator.getNumTrees() == 1 else "onethird"
    sizes = {
        "all": feature_count,
        "sqrt": feature_count**0.5,
        "log2": math.log2(feature_count),
        "onethird": feature_count / 3,
    }
    if strategy in sizes:
        return max(math.ceil(sizes[strategy]), 1)
    if strategy.isdigit() and int(strategy) > 0:
        return int(strategy)
    if not 0 < float(strategy) <= 1:
        raise ValueError(f"cannot honour inputs_per_split={strategy!r}")
    return math.ceil(float(strategy) * feature_count)
