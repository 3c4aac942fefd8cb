"""Range partitioning into similarly sized blocks, so that no window holds an entire hot key.

A window partitioned by store sends all of a store's rows to one task. Here, range boundaries are
sampled from the full sort key, so even a single store and date can span many blocks. The sample
only affects load balancing: any boundaries give the same result. They are embedded in the plan as
literals, so a task retried after executor loss assigns the same blocks.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.execution import estimate_source_bytes
from tillcast.functions.literals import literal_array

SortKey = Mapping[str, Any]

BLOCK = "_block"
IS_COPY = "_is_copy"

MIN_BLOCK_ROWS = 5_000
# A task sorts its block, then sorts it again with all features added if it writes partitioned files.
FULL_BLOCK_ROWS = 500_000
MAX_BLOCKS = 50_000
BLOCKS_PER_CORE = 2
SAMPLES_PER_BLOCK = 60
MIN_SAMPLES = 2_000
TYPICAL_ROW_BYTES = 10
# Resample if the sample is too small or too large by this factor.
SAMPLE_TOLERANCE = 3


@dataclass(frozen=True)
class Blocks:
    """Contiguous, ascending ranges of the ``order`` columns, numbered from 0.

    ``starts[i]`` is the first sort key of block i + 1. ``lead_ins[i]`` is the key in block i where
    the lookback overlap begins: rows from that key onward are also needed by block i + 1.
    """

    order: tuple[str, ...]
    key_type: str
    starts: Sequence[SortKey]
    lead_ins: Sequence[SortKey]

    @classmethod
    def plan(cls, rows: DataFrame, order: Sequence[str], lookback: int = 0) -> "Blocks":
        """Choose block boundaries for ``rows`` from a sample of at most nine million sort keys.

        Sort columns may hold numbers (except NaN), dates or strings. An overlap begins ``lookback``
        sampled rows before its block, so it contains at least that many input rows, provided that
        sort keys are unique and ``rows`` is deterministic.
        """
        keys = rows.select(*order)
        block_count, sample = _draw_sample(keys)
        starts, overlap_starts = [], []
        if block_count > 1:
            step = max(math.ceil(len(sample) / block_count), lookback, 1)
            boundary_indices = np.arange(step, len(sample), step)
            starts = sample.take(boundary_indices).to_pylist()
            overlap_starts = sample.take(boundary_indices - lookback).to_pylist()
        return cls(tuple(order), keys.schema.simpleString(), starts, overlap_starts)

    def __len__(self) -> int:
        return len(self.starts) + 1

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the ``BLOCK`` column using a binary search unrolled into generated code."""
        starts = self._constant(self.starts)
        return self._count_starts(rows, BLOCK, partial(self._is_from, starts))

    def assign_to_all(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``BLOCK``, replicating each row to every block that can contain its ``keys``.

        The keys must be a prefix of ``order``, with matching types.
        """
        start_prefixes = [{name: start[name] for name in keys} for start in self.starts]
        starts = literal_array(
            start_prefixes, lookup_df.select(*keys).schema.simpleString()
        )
        key = F.struct(*keys)
        ranges_df = self._count_starts(
            lookup_df, "_first", lambda index: F.get(starts, index) < key
        )
        ranges_df = self._count_starts(
            ranges_df, "_last", lambda index: F.get(starts, index) <= key
        )
        return ranges_df.select(
            *lookup_df.columns, F.explode(F.sequence("_first", "_last")).alias(BLOCK)
        )

    def assign_with_lead_ins(self, rows: DataFrame, group: Sequence[str]) -> DataFrame:
        """Add ``BLOCK`` and copy overlap rows to the next block, flagged with ``IS_COPY``.

        Only rows of the group that spans the boundary are copied.
        """
        block = F.col(BLOCK)
        needs_copy = self._is_from(self._constant(self.lead_ins), block)
        next_start = F.get(self._constant(self.starts), block)
        for name in group:
            needs_copy &= next_start[name].eqNullSafe(F.col(name))
        copy_flags = F.when(needs_copy, F.lit([False, True])).otherwise(F.lit([False]))
        exploded_df = self.assign(rows).withColumn(IS_COPY, F.explode(copy_flags))
        return exploded_df.withColumn(BLOCK, block + F.col(IS_COPY).cast("int"))

    def spread(self, assigned_df: DataFrame) -> DataFrame:
        """Repartition to one partition per block, in order. Hashing would cause collisions."""
        return assigned_df.repartitionById(len(self), F.col(BLOCK))

    def _is_from(self, keys: Column, index: Column) -> Column:
        """Return whether a row's sort key is >= ``keys[index]``; null if ``index`` is out of range.

        The first column usually decides the comparison, which avoids building the full key.
        """
        boundary = F.get(keys[self.order[0]], index)
        value = F.col(self.order[0])
        return F.when(boundary != value, boundary < value).otherwise(
            F.get(keys, index) <= F.struct(*self.order)
        )

    def _count_starts(
        self, rows: DataFrame, name: str, is_reached: Callable[[Column], Column]
    ) -> DataFrame:
        rows = rows.withColumn(name, F.lit(0))
        for power in reversed(range(len(self.starts).bit_length())):
            candidate_count = F.col(name) + 2**power
            updated_count = F.when(
                is_reached(candidate_count - 1), candidate_count
            ).otherwise(F.col(name))
            rows = rows.withColumn(name, updated_count)
        return rows

    def _constant(self, keys: Sequence[SortKey]) -> Column:
        return literal_array(keys, self.key_type)


def _choose_block_count(row_count: int, cores: int) -> int:
    """Choose a block count that keeps all cores busy, adjusted to avoid oversized or tiny blocks."""
    target_count = max(BLOCKS_PER_CORE * cores, row_count // FULL_BLOCK_ROWS)
    return max(1, min(target_count, row_count // MIN_BLOCK_ROWS, MAX_BLOCKS))


def _sample_size(block_count: int) -> int:
    return max(block_count * SAMPLES_PER_BLOCK, MIN_SAMPLES)


def _draw_sample(keys: DataFrame) -> tuple[int, pa.Table]:
    """Return the block count and a sample of keys from which to choose boundaries.

    The sampling fraction is derived from the source file size and the row count is estimated from
    the sample, so this takes a single pass. Rows are only counted if the file size was misleading.
    """
    cores = keys.sparkSession.sparkContext.defaultParallelism

    def sample_keys(row_count: int) -> tuple[pa.Table, float, int]:
        target_size = _sample_size(_choose_block_count(row_count, cores))
        fraction = min(target_size / max(row_count, 1), 1.0)
        max_size = SAMPLE_TOLERANCE * target_size
        return (
            keys.sample(fraction, seed=0).limit(max_size).toArrow(),
            fraction,
            max_size,
        )

    sample, fraction, max_size = sample_keys(
        estimate_source_bytes(keys) // TYPICAL_ROW_BYTES
    )
    block_count = _choose_block_count(round((len(sample) + 1) / fraction), cores)
    is_undersampled = (
        block_count > 1
        and fraction < 1
        and len(sample) * SAMPLE_TOLERANCE < _sample_size(block_count)
    )
    if is_undersampled or len(sample) == max_size:
        row_count = keys.count()
        block_count = _choose_block_count(row_count, cores)
        sample = sample_keys(row_count)[0]
    return block_count, _sort_distinct_keys(sample)


def _sort_distinct_keys(sample: pa.Table) -> pa.Table:
    """Deduplicate keys and sort them as Spark does: nulls first, strings by their UTF-8 bytes."""
    distinct_keys = sample.group_by(sample.column_names).aggregate([])
    sort_order = [(name, "ascending") for name in sample.column_names]
    return distinct_keys.sort_by(sort_order, null_placement="at_start")
