"""Compute per-node histograms, residuals and errors over packed rows."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.execution import arrow_batch_bytes, make_task_function
from tillcast.models.binning import BLOCK_SCHEMA, BLOCKS_PER_CHUNK, Bins, as_block

TASKS_PER_CORE = 2
# An average. Scans are partitioned by bytes, so highly compressible rows can make a task much larger.
ROWS_PER_TASK = 1_500_000
SUMS_PER_PART = 2**16
# Up to this many partial sums across all tasks are collected directly, without a shuffle.
UNSHUFFLED_SUMS = 2**20
# Small batches let a task start while later blocks are still in transit, and avoid large buffers.
BATCH_BYTES = 2**20
# The root plus 127 pairs of children, so that their node IDs fit in a byte.
TOP_NODES = 255
# Features are aggregated jointly as long as their combined bin index fits in a byte and the joint
# histogram has at most this many cells across a tree's leaves.
JOINT_CELLS = 8192

# Multiples of this step sum exactly, so trees do not depend on row or task order.
TARGET_STEP = 2.0**-16


@dataclass(frozen=True)
class BinnedTree:
    """A decision tree over binned features, stored as arrays with one entry per node.

    A row goes to node ``left + 1`` if its bin for ``input`` is in ``[low, low + span]``, and to
    ``left`` otherwise. Leaves point to themselves. ``steps`` is the maximum number of levels left
    to traverse after the first ``TOP_NODES`` nodes.
    """

    steps: int
    input: np.ndarray
    low: np.ndarray
    span: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def leaves(self, binned: np.ndarray) -> np.ndarray:
        row_count, frontier = binned.shape[1], []
        positions = np.broadcast_to(self._through_top(binned, 0, frontier), row_count)
        nodes = np.array(frontier).take(positions)
        starts = self.input * row_count
        for _ in range(self.steps):
            # Bins are unsigned, so values below ``low`` wrap around and exceed the span.
            offsets = binned.take(
                starts.take(nodes) + np.arange(row_count)
            ) - self.low.take(nodes)
            nodes = self.left.take(nodes) + (offsets <= self.span.take(nodes))
        return nodes

    def _through_top(
        self, binned: np.ndarray, node_id: int, frontier: list[int]
    ) -> np.ndarray | int:
        """Evaluate each top split on all rows, which beats per-row traversal when splits are few.

        Append the terminal nodes of the top subtree to ``frontier`` from left to right, and return
        each row's index in it. Indices under a right child always exceed those under the left.
        """
        left = int(self.left[node_id])
        if not node_id < left < TOP_NODES:
            frontier.append(node_id)
            return len(frontier) - 1
        left_pos = self._through_top(binned, left, frontier)
        right_pos = self._through_top(binned, left + 1, frontier)
        bins = binned[self.input[node_id]]
        low = self.low[node_id]
        span = self.span[node_id]
        is_right = (bins >= low if span == ~low else bins - low <= span).view(np.uint8)
        if isinstance(left_pos, int) and isinstance(right_pos, int):
            return np.add(is_right, left_pos, out=is_right)
        if isinstance(left_pos, int):
            return (right_pos - left_pos) * is_right + left_pos
        return np.maximum(
            left_pos, np.multiply(is_right, right_pos, out=is_right), out=left_pos
        )


@dataclass(frozen=True)
class RowSampler:
    """Per-tree row sampler that hashes each key to one of 65,536 sample counts in ``copies``."""

    copies: np.ndarray
    odd_factor: np.uint32

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self.copies.take((keys * self.odd_factor) >> 16)


HistogramRequest = tuple[BinnedTree, RowSampler, Sequence[int]]


@dataclass(frozen=True)
class Targets:
    """Packed rows whose training targets are ``scale`` times the ``earlier`` trees' residuals."""

    blocks: DataFrame
    bins: Bins
    row_count: int
    earlier: Sequence[BinnedTree] = ()
    scale: float = 1.0

    def in_tasks(self) -> DataFrame:
        """Coalesce to a few moderately sized partitions, since each task emits full histograms.

        Cache after coalescing. Coalescing already cached partitions loses data locality, so every
        pass would fetch most of its blocks from other executors.
        """
        return self.blocks.coalesce(self._task_count())

    def _task_count(self) -> int:
        cores = self.blocks.sparkSession.sparkContext.defaultParallelism
        return cores * max(
            TASKS_PER_CORE, math.ceil(self.row_count / (cores * ROWS_PER_TASK))
        )

    def histograms(self, requests: Sequence[HistogramRequest]) -> np.ndarray:
        """Return the row count and target sum per cell for each leaf, in request order.

        Each task aggregates its own partition. Unless the partial results are small, they are
        merged in a shuffle so that the collected size does not grow with the row count.
        """
        histogram_fn = make_task_function(
            _compute_partial_histograms,
            bins=self.bins,
            earlier=self.earlier,
            scale=self.scale,
            requests=requests,
        )
        schema = "part int, sums binary"
        partial_df = self.blocks.mapInArrow(histogram_fn, schema)
        cell_count = self.bins.sizes.sum()
        leaf_count = sum(len(leaves) for _, _, leaves in requests)
        sums = np.zeros(leaf_count * 2 * cell_count)
        if self._task_count() * len(sums) > UNSHUFFLED_SUMS:
            partial_df = partial_df.groupBy("part").applyInArrow(
                make_task_function(_merge_partial_histograms), schema
            )
        with arrow_batch_bytes(self.blocks.sparkSession, BATCH_BYTES):
            parts = partial_df.toArrow()
        for part_id, part_sums in zip(
            parts["part"].to_pylist(), parts["sums"], strict=True
        ):
            sums[part_id * SUMS_PER_PART :][:SUMS_PER_PART] += np.frombuffer(
                part_sums.as_buffer()
            )
        return sums.reshape(leaf_count, 2, cell_count)

    def residuals(self) -> DataFrame:
        """Return the blocks with the earlier trees' predictions subtracted from the labels."""
        residual_fn = make_task_function(
            _residual_blocks, bins=self.bins, earlier=self.earlier
        )
        return self.blocks.mapInArrow(residual_fn, BLOCK_SCHEMA)

    def mean_squared_error(self, trees: Sequence[BinnedTree]) -> float:
        """Return the MSE of the summed predictions of ``trees`` against the labels."""
        sum_squares_fn = make_task_function(_sum_squares, bins=self.bins, trees=trees)
        partial_df = self.blocks.mapInArrow(sum_squares_fn, "squares double")
        with arrow_batch_bytes(self.blocks.sparkSession, BATCH_BYTES):
            return partial_df.agg(F.sum("squares")).first()[0] / self.row_count


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values * (1 / TARGET_STEP)) * TARGET_STEP


def _sum_squares(
    batches: Iterator[pa.RecordBatch], bins: Bins, trees: Sequence[BinnedTree]
) -> Iterator[pa.RecordBatch]:
    errors = (
        _residuals(binned, labels, trees) for binned, labels, _ in bins.unpack(batches)
    )
    total = math.fsum(_quantize(error * error).sum() for error in errors)
    yield pa.record_batch([[total]], names=["squares"])


def _residuals(
    binned: np.ndarray, labels: np.ndarray, trees: Sequence[BinnedTree]
) -> np.ndarray:
    for tree in trees:
        labels = labels - tree.value.take(tree.leaves(binned))
    return labels


def _residual_blocks(
    batches: Iterator[pa.RecordBatch], bins: Bins, earlier: Sequence[BinnedTree]
) -> Iterator[pa.RecordBatch]:
    # As in packing, read all input before yielding to avoid stalling the worker's socket.
    for binned, labels, keys in list(bins.unpack(batches)):
        chunk = (binned, _residuals(binned, labels, earlier), keys)
        block_count = min(BLOCKS_PER_CHUNK, len(keys))
        yield from map(
            as_block, *(np.array_split(array, block_count, axis=-1) for array in chunk)
        )


def _compute_partial_histograms(
    batches: Iterator[pa.RecordBatch],
    bins: Bins,
    earlier: Sequence[BinnedTree],
    scale: float,
    requests: Sequence[HistogramRequest],
) -> Iterator[pa.RecordBatch]:
    max_leaves = max(len(leaves) for _, _, leaves in requests)
    groups = group_features(bins.sizes, min(JOINT_CELLS // max_leaves, 256))
    shapes = [bins.sizes[group] for group in groups]

    def iter_joint_bins(binned: np.ndarray) -> Iterator[np.ndarray]:
        return (
            _combination(binned, *group) for group in zip(groups, shapes, strict=True)
        )

    # Complex cells let one addition update both the row count (real) and target sum (imaginary).
    sums = [
        [np.zeros((len(leaves), *shape), complex) for shape in shapes]
        for _, _, leaves in requests
    ]
    for binned, labels, keys in bins.unpack(batches):
        all_joint_bins = [] if earlier else list(iter_joint_bins(binned))
        for tree_sums, request in zip(sums, requests, strict=True):
            row_indices, positions, weights = _sample_leaf_rows(request, binned, keys)
            targets = _take_rows(labels, row_indices)
            if earlier:
                sampled = _take_rows(binned, row_indices)
                targets = _residuals(sampled, targets, earlier)
                joint_bins = iter_joint_bins(sampled)
            else:
                joint_bins = (
                    _take_rows(column, row_indices) for column in all_joint_bins
                )
            stats = np.empty(len(row_indices), complex)
            stats.real, stats.imag = weights, weights * _quantize(targets * scale)
            _accumulate_rows(tree_sums, joint_bins, positions, stats)
    flat = np.concatenate(
        [_per_feature_histograms(tree_sums, groups) for tree_sums in sums]
    ).ravel()
    for part_id, start in enumerate(range(0, len(flat), SUMS_PER_PART)):
        yield _make_histogram_batch(part_id, flat[start : start + SUMS_PER_PART])


def group_features(sizes: Sequence[int], most: int) -> list[list[int]]:
    """Greedily group features so each group has one feature or up to ``most`` bin combinations."""
    groups = []
    for feature in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        candidates = [
            group
            for group in groups
            if math.prod(sizes[i] for i in (*group, feature)) <= most
        ]
        if candidates:
            candidates[0].append(feature)
        else:
            groups.append([feature])
    return groups


def _combination(
    binned: np.ndarray, group: Sequence[int], sizes: np.ndarray
) -> np.ndarray:
    joint_bins = binned[group[0]]
    for feature, size in zip(group[1:], sizes[1:].tolist(), strict=True):
        joint_bins = joint_bins * size + binned[feature]
    return joint_bins


def _take_rows(array: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Select ascending indices ``rows`` on the last axis, without copying if all are selected."""
    return (
        array
        if len(rows) == array.shape[-1]
        else array.take(rows, axis=-1, mode="clip")
    )


def _sample_leaf_rows(
    request: HistogramRequest, binned: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the indices, leaf positions and weights of sampled rows in the requested leaves."""
    tree, sampler, leaves = request
    position_by_node = np.full(
        len(tree.left), len(leaves), np.min_scalar_type(len(leaves))
    )
    position_by_node[leaves] = range(len(leaves))
    positions = position_by_node.take(tree.leaves(binned))
    candidates = np.flatnonzero(positions < len(leaves))
    if (sampler.copies == 1).all():
        return candidates, _take_rows(positions, candidates).astype(np.intp), np.ones(1)
    weights = sampler.of(_take_rows(keys, candidates))
    sampled = np.flatnonzero(weights > 0)
    rows = _take_rows(candidates, sampled)
    return (
        rows,
        _take_rows(positions, rows).astype(np.intp),
        _take_rows(weights, sampled).astype(float),
    )


def _accumulate_rows(
    sums: Sequence[np.ndarray],
    bins: Iterable[np.ndarray],
    positions: np.ndarray,
    stats: np.ndarray,
) -> None:
    for joint_sums, column in zip(sums, bins, strict=True):
        cells = column.astype(np.intp)
        if len(joint_sums) > 1:
            cells += positions * joint_sums[0].size
        np.add.at(joint_sums.reshape(-1), cells, stats)


def _per_feature_histograms(
    sums: Sequence[np.ndarray], groups: Sequence[Sequence[int]]
) -> np.ndarray:
    """Marginalize each group's joint histogram into per-feature histograms for every leaf."""
    marginals = {}
    for joint_sums, group in zip(sums, groups, strict=True):
        for axis, feature in enumerate(group, start=1):
            marginals[feature] = joint_sums.sum(
                tuple(i for i in range(1, joint_sums.ndim) if i != axis)
            )
    cells = np.concatenate(
        [marginals[feature] for feature in sorted(marginals)], axis=1
    )
    return np.stack([cells.real, cells.imag], axis=1)


def _merge_partial_histograms(parts: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(sums.as_buffer()) for sums in parts["sums"])
    return pa.Table.from_batches(
        [_make_histogram_batch(parts["part"][0].as_py(), total)]
    )


def _make_histogram_batch(part_id: int, sums: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([part_id], pa.int32()), [sums.tobytes()]]
    return pa.record_batch(columns, names=["part", "sums"])
