"""Exact value counts for multiple numeric columns in a single pass."""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.execution import make_task_function
from tillcast.operators.splits import Period

BATCHES_PER_TALLY = 200


def count_numeric_values(
    rows: DataFrame, names: Sequence[str], periods: Sequence[Period]
) -> DataFrame:
    """Count rows as ``weight`` per ``period`` (its index), ``input_name`` and ``value``.

    NaN is treated as null. Each task computes partial counts by sorting whole columns, which is
    much cheaper than hashing a row per value. The partial counts are then summed in a shuffle.
    """
    projected = rows.select(
        *(F.col(name).cast("double") for name in names),
        *(
            period.holds().eqNullSafe(True).alias(f"_in_{i}")
            for i, period in enumerate(periods)
        ),
    )
    count_fn = make_task_function(_count_partition_values, width=len(names))
    partial_counts = projected.mapInArrow(
        count_fn, "period long, input long, value double, weight long"
    )
    counts = partial_counts.groupBy("period", "input", "value").agg(
        F.sum("weight").alias("weight")
    )
    input_name = F.lit(list(names))[F.col("input")].alias("input_name")
    return counts.select(input_name, "value", F.col("period").cast("int"), "weight")


def _count_partition_values(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial value counts for a partition.

    All input is consumed first, since the worker socket can deadlock if both directions fill up.
    """
    output_batches = []
    for chunk in batched(batches, BATCHES_PER_TALLY):
        columns = pa.Table.from_batches(chunk).columns
        period_masks = [flags.to_numpy() for flags in columns[width:]]
        for i, column in enumerate(columns[:width]):
            column_values = column.to_numpy()
            for period, mask in enumerate(period_masks):
                values, weights = np.unique(column_values[mask], return_counts=True)
                keys = {
                    "period": np.full(len(values), period),
                    "input": np.full(len(values), i),
                }
                counts = {
                    "value": pa.array(values, from_pandas=True),
                    "weight": weights,
                }
                output_batches.append(pa.record_batch(keys | counts))
    yield from filter(len, output_batches)
