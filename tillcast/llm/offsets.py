"""Compute running totals and consecutive row numbers over arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.execution import get_shuffle_partitions
from tillcast.llm.corpus import hash_bucket, required_partitions

BLOCK_ROWS = 1_000_000


def with_offsets(
    df: DataFrame,
    output_col: str,
    amount: Column,
    block_col: str,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``amount`` within each ``group_cols`` group.

    Rows are ordered by ``block_col``, then ``order_cols``. Each window partition holds one block's
    rows or one total per block, never a whole group. ``df`` is read twice, so it should be staged.
    """

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    block_keys = [*group_cols, block_col]
    block_totals = df.groupBy(*block_keys).agg(F.sum(amount).alias(output_col))
    block_offsets = block_totals.withColumn(
        output_col, sum_preceding(F.col(output_col), group_cols, [block_col])
    )
    return df.join(block_offsets, block_keys).withColumn(
        output_col, F.col(output_col) + sum_preceding(amount, block_keys, order_cols)
    )


def with_row_numbers(
    df: DataFrame, output_col: str, group_col: str, id_cols: Sequence[str], n_rows: int
) -> DataFrame:
    """Add zero-based row numbers per ``group_col``, in an order determined by ``id_cols``."""
    n_blocks = max(
        required_partitions(n_rows, BLOCK_ROWS), get_shuffle_partitions(df.sparkSession)
    )
    bucketed = df.withColumn("block", hash_bucket(F.struct(*id_cols), n_blocks))
    return with_offsets(
        bucketed, output_col, F.lit(1), "block", id_cols, [group_col]
    ).drop("block")
