"""Ragged arrays backed by two NumPy arrays, with conversion to and from Arrow binary columns."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import numpy.typing as npt
import pyarrow as pa


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: npt.ArrayLike) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_column(
        cls, column: pa.Array | pa.ChunkedArray, dtype: npt.DTypeLike = np.uint8
    ) -> "Ragged":
        """Read a string or binary column as rows of ``dtype``. The column must have no nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer[offsets[0] : offsets[-1]], dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:stop] for start, stop in zip(bounds, bounds[1:]))

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def to_binary(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize).cast(pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(self.values.tobytes())]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: npt.ArrayLike) -> np.ndarray:
    """Return the start offsets (exclusive prefix sums) of ``lengths``, followed by the total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def group_by_label(labels: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, Ragged]:
    """Return the distinct labels in ascending order and each label's values in input order."""
    order = np.argsort(labels, kind="stable")
    starts = np.flatnonzero(run_start_mask(labels[order]))
    return labels[order[starts]], Ragged(values[order], np.append(starts, len(values)))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each holds about ``target_bytes`` of ``text``."""
    for batch in batches:
        offsets = Ragged.of_column(batch["text"]).offsets
        bounds = [
            *np.flatnonzero(run_start_mask(offsets[:-1] // target_bytes)),
            len(batch),
        ]
        yield from (batch[start:stop] for start, stop in zip(bounds, bounds[1:]))
