"""Pearson correlations over pairwise-complete observations."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.execution import make_task_function
from tillcast.operators.reshape import fill_missing_keys

_PAIR_COLUMNS = ("column_a", "column_b")
_PAIR_SCHEMA = "column_a string, column_b string"
_MOMENTS = ("rows", "mean_a", "mean_b", "squares_a", "squares_b", "products")


def pearson(left: Column, right: Column) -> Column:
    """Aggregate like ``corr``, but return null instead of raising when a variable is constant."""

    def has_variance(value: Column, other: Column) -> Column:
        # Merging partial means can give a constant column a tiny variance, so compare min and max.
        paired_value = F.when(other.isNotNull(), value)
        return F.min(paired_value) < F.max(paired_value)

    denominator = F.sqrt(F.regr_sxx(left, right)) * F.sqrt(F.regr_syy(left, right))
    is_defined = has_variance(left, right) & has_variance(right, left)
    return F.when(is_defined, F.try_divide(F.regr_sxy(left, right), denominator))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the lower triangle in long format: one row per pair, ``column_a`` the later column.

    ``pair_rows`` counts the rows where both are finite, and ``correlation`` is null if either is
    constant over those rows. Hundreds of ``corr`` aggregates would exceed codegen limits, so each
    task reduces its partition to central moments per pair, which Spark then merges.
    """
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    schema = ", ".join([_PAIR_SCHEMA, *(f"{moment} double" for moment in _MOMENTS)])
    moments_df = numeric_df.mapInArrow(
        make_task_function(_compute_partition_moments, columns=list(columns)), schema
    )
    pairs = [
        (column_a, column_b)
        for i, column_a in enumerate(columns)
        for column_b in columns[:i]
    ]
    return fill_missing_keys(_merge_moments(moments_df), _PAIR_COLUMNS, pairs).fillna(
        {"pair_rows": 0}
    )


def _merge_moments(moments_df: DataFrame) -> DataFrame:
    """Merge per-partition moments into correlations, correcting for differing partition means."""
    count = F.col("rows")
    pair_window = Window.partitionBy(*_PAIR_COLUMNS)

    def compute_mean_offset(side: str) -> Column:
        mean = F.col(f"mean_{side}")
        return mean - F.sum(count * mean).over(pair_window) / F.sum(count).over(
            pair_window
        )

    def compute_centred_norm(side: str) -> Column:
        sum_squares = F.col(f"squares_{side}")
        delta = F.col(f"offset_{side}")
        has_variance = (F.sum(sum_squares) > 0) | (
            F.min(f"mean_{side}") < F.max(f"mean_{side}")
        )
        return F.when(has_variance, F.sqrt(F.sum(sum_squares + count * delta * delta)))

    sum_products = F.sum(
        F.col("products") + count * F.col("offset_a") * F.col("offset_b")
    )
    return (
        moments_df.where(count > 0)
        .withColumns(
            {"offset_a": compute_mean_offset("a"), "offset_b": compute_mean_offset("b")}
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            F.sum(count).cast("bigint").alias("pair_rows"),
            F.try_divide(
                sum_products, compute_centred_norm("a") * compute_centred_norm("b")
            ).alias("correlation"),
        )
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], columns: list[str]
) -> Iterator[pa.RecordBatch]:
    """Accumulate moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    # Entry [a, b] describes column a over the rows where both a and b are finite.
    count, mean, sum_squares, sum_products = np.zeros((4, len(columns), len(columns)))
    for batch in batches:
        for finite_mask, block in _group_by_finite_mask(batch):
            # Shifting by the first row keeps the variance of a constant column at exactly zero.
            block_mean = block[0] + (block - block[0]).mean(axis=0)
            centred = block - block_mean
            scatter = centred.T @ centred
            pair_mask = np.outer(finite_mask, finite_mask)
            weight = pair_mask * len(block) / (count + len(block))
            delta = block_mean[:, None] - mean
            sum_squares += (
                pair_mask * np.diag(scatter)[:, None] + count * weight * delta * delta
            )
            sum_products += scatter + count * weight * delta * delta.T
            mean += weight * delta
            count += pair_mask * len(block)
    a, b = np.tril_indices(len(columns), -1)
    labels = np.array(columns)
    moments = [
        count[a, b],
        mean[a, b],
        mean[b, a],
        sum_squares[a, b],
        sum_squares[b, a],
        sum_products[a, b],
    ]
    yield pa.record_batch(
        [labels[a], labels[b], *moments], names=[*_PAIR_COLUMNS, *_MOMENTS]
    )


def _group_by_finite_mask(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group rows by finite-column mask, yielding (mask, rows) with non-finite values set to 0."""
    values = np.column_stack(
        [array.to_numpy(zero_copy_only=False) for array in batch.columns]
    )
    packed_masks = np.packbits(np.isfinite(values), axis=1)
    sort_indices = np.lexsort(packed_masks.T)
    boundaries = (
        np.flatnonzero(np.diff(packed_masks[sort_indices], axis=0).any(axis=1)) + 1
    )
    for block in np.split(values[sort_indices], boundaries):
        if len(block):
            finite_mask = np.isfinite(block[0])
            yield finite_mask, np.where(finite_mask, block, 0.0)
