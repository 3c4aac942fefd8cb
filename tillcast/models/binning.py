"""Discretize training features and pack the rows, thousands at a time, into binary columns.

A packed row takes 36 bytes, and blocks move between memory, disk and tasks without conversion.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.execution import make_task_function

BLOCK_SCHEMA = "bins binary, labels binary, keys binary"
BLOCKS_PER_CHUNK = 8

# Sample size for computing bin edges. For comparison, MLlib samples 10,000 rows.
EDGE_SAMPLE_ROWS = 50_000
# Up to this many edges, a linear scan is faster than a binary search.
MAX_LINEAR_SEARCH_EDGES = 64


@dataclass(frozen=True)
class Bins:
    """Ascending bin ``edges`` per feature. A value's bin index is the number of edges below it.

    A ``one_hot`` feature uses bin 0 for rows without a category, followed by one bin per category.
    The bins of all features, concatenated, form the cells of a histogram.
    """

    edges: Sequence[np.ndarray]
    one_hot: Sequence[bool]

    @classmethod
    def learn(
        cls, sample: np.ndarray, cardinalities: Sequence[int | None], count: int
    ) -> "Bins":
        """Fit up to ``count`` bins per column, or categorical bins if its cardinality is given."""
        edges = [
            _quantile_edges(values, count) if size is None else np.arange(size) - 0.5
            for values, size in zip(sample.T, cardinalities, strict=True)
        ]
        return cls(edges, [size is not None for size in cardinalities])

    @property
    def sizes(self) -> np.ndarray:
        return np.array([len(edges) + 1 for edges in self.edges])

    @property
    def starts(self) -> np.ndarray:
        """The offset of each feature's first histogram cell."""
        return self.sizes.cumsum() - self.sizes

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.sizes.max() - 1)

    def unpack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        """Yield bins (features x rows), labels and keys per chunk of blocks. Runs on executors."""
        dtype = self.dtype
        blocks = (
            (
                np.frombuffer(bins, dtype).reshape(len(self.edges), -1),
                np.frombuffer(labels, np.float64),
                np.frombuffer(keys, np.uint32),
            )
            for batch in batches
            for bins, labels, keys in zip(
                *map(_zero_copy_buffers, batch.columns), strict=True
            )
        )
        for chunk in batched(blocks, BLOCKS_PER_CHUNK):
            yield [
                np.concatenate(arrays, axis=-1) for arrays in zip(*chunk, strict=True)
            ]


def pack(
    rows: DataFrame, inputs: Sequence[Column], fills: Sequence[float], bins: Bins
) -> DataFrame:
    """Pack each row's bin indices, label and sampling key into binary blocks.

    Non-finite values are replaced with the feature's fill value before binning. Features are passed
    as separate columns because building an array per row costs more than all other steps combined.
    """
    selected_df = rows.select(*inputs, F.col("label").cast("double"), F.hash("row_id"))
    renamed_df = selected_df.toDF(
        *(f"input_{i}" for i in range(len(inputs))), "label", "key"
    )
    return renamed_df.mapInArrow(
        make_task_function(_pack, fills=fills, bins=bins), BLOCK_SCHEMA
    )


def finite_numbers(column: pa.Array, fill: float) -> np.ndarray:
    """Convert to doubles, replacing null, NaN and infinity with ``fill``. Runs on executors."""
    values = column.to_numpy(zero_copy_only=False).astype(float, copy=False)
    is_finite = np.isfinite(values)
    return values if is_finite.all() else np.where(is_finite, values, fill)


def as_block(bins: np.ndarray, labels: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    columns = [[array.tobytes()] for array in (bins, labels, keys)]
    return pa.record_batch(columns, names=["bins", "labels", "keys"])


def _zero_copy_buffers(column: pa.Array) -> list[pa.Buffer]:
    """Return a zero-copy slice for each binary value, since scalar access would copy it."""
    _, offsets, data = column.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    bounds = np.frombuffer(offsets, offset_dtype, column.offset + len(column) + 1)[
        column.offset :
    ]
    return [data[start:end] for start, end in pairwise(bounds.tolist())]


def _pack(
    batches: Iterator[pa.RecordBatch], fills: Sequence[float], bins: Bins
) -> Iterator[pa.RecordBatch]:
    """Pack all batches before yielding, as a worker can stall if its socket fills up both ways."""
    blocks, dtype = [], bins.dtype
    for batch in filter(len, batches):
        feature_values = map(finite_numbers, batch.columns, fills)
        binned = np.array(
            list(map(_count_edges_below, bins.edges, feature_values)), dtype
        )
        blocks.append(
            as_block(binned, batch["label"].to_numpy(), batch["key"].to_numpy())
        )
    yield from blocks


def _count_edges_below(edges: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    if len(edges) > MAX_LINEAR_SEARCH_EDGES:
        return np.searchsorted(edges, numbers)
    return (edges[:, None] < numbers).view(np.uint8).sum(axis=0, dtype=np.uint8)


def _quantile_edges(numbers: np.ndarray, count: int) -> np.ndarray:
    """Return midpoints between distinct values that define up to ``count`` quantile bins."""
    values, frequencies = np.unique(numbers, return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= count:
        return midpoints
    next_midranks = frequencies.cumsum()[1:] - frequencies[1:] / 2
    steps = np.arange(1, count)
    nearest = np.searchsorted(next_midranks, steps * len(numbers) / count, "right")
    # A frequent value can produce duplicate edges, so shift those to the following midpoints.
    indices = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[indices[indices < len(midpoints)]]
