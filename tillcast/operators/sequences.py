"""Exact window functions over groups of any size: lags, running sums and row numbers.

Each function is equivalent to a plain window partitioned by ``group`` and ordered by ``order``.
An empty ``group`` means a global window over the whole table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.blocks import BLOCK, IS_COPY, Blocks


def earlier(name: str, steps: int) -> Column:
    """Return column ``name`` lagged by ``steps`` rows, as added by :func:`with_lagged_values`."""
    return F.col(_lag_column_name(name, steps) if steps else name)


def _lag_column_name(name: str, steps: int) -> str:
    return f"_{name}_{steps}_back"


def with_lagged_values(
    rows: DataFrame,
    columns: Sequence[str],
    group: Sequence[str],
    order: Sequence[str],
    lookback: int,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Add lags 1 to ``lookback`` of ``columns`` in a single shuffle.

    ``order`` must be unique within a group. Access the lags with :func:`earlier`. If ``blocks`` is
    provided, the result retains the ``BLOCK`` column for further per-block processing.
    """
    temp_cols = [IS_COPY] if blocks else [IS_COPY, BLOCK]
    blocks = blocks or Blocks.plan(rows, [*group, *order], lookback=lookback)
    partitioned = blocks.spread(blocks.assign_with_lead_ins(rows, group))
    window = Window.partitionBy(*group, BLOCK).orderBy(*order)
    lag_cols = {
        _lag_column_name(name, steps): F.lag(name, steps).over(window)
        for name in columns
        for steps in range(1, lookback + 1)
    }
    return partitioned.withColumns(lag_cols).where(~F.col(IS_COPY)).drop(*temp_cols)


def with_running_sums(
    rows: DataFrame,
    exprs: Mapping[str, Column],
    group: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add each expression's inclusive running sum ``<name>_so_far`` and group sum ``<name>_total``.

    Sums are computed within each block, then offset by the group's sums from other blocks.
    """
    blocks = Blocks.plan(rows, [*group, *order])
    assigned = blocks.assign(rows)
    window = Window.partitionBy(*group, BLOCK).orderBy(*order)
    frames = {
        "so_far": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    sums = {
        f"{name}_{suffix}": F.sum(expr).over(frame)
        for name, expr in exprs.items()
        for suffix, frame in frames.items()
    }
    local_sums = blocks.spread(assigned).withColumns(sums)
    if len(blocks) == 1:
        return local_sums.drop(BLOCK)
    # Only groups that span a block boundary need offsets, so there are at most two rows per boundary.
    offsets = F.broadcast(_sums_in_other_blocks(assigned, exprs, group))
    joined = local_sums.withColumn("_piece", F.struct(*group, BLOCK)).join(
        offsets, "_piece", "left"
    )
    final_sums = [
        _null_safe_add(F.col(name), F.col("_elsewhere")[name]).alias(name)
        for name in sums
    ]
    return joined.select(*rows.columns, *final_sums)


def _sums_in_other_blocks(
    assigned: DataFrame, exprs: Mapping[str, Column], group: Sequence[str]
) -> DataFrame:
    block_sums = assigned.groupBy(*group, BLOCK).agg(
        *(F.sum(expr).alias(f"_{name}_in_block") for name, expr in exprs.items())
    )
    window = Window.partitionBy(*group).orderBy(BLOCK)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = []
    for name in exprs:
        block_sum = F.col(f"_{name}_in_block")
        sums.append(F.sum(block_sum).over(preceding_frame).alias(f"{name}_so_far"))
        sums.append(
            _null_safe_add(F.sum(block_sum).over(full_frame), -block_sum).alias(
                f"{name}_total"
            )
        )
    offsets = block_sums.select(
        F.struct(*group, BLOCK).alias("_piece"),
        F.struct(*sums).alias("_elsewhere"),
        F.count("*").over(full_frame).alias("_pieces"),
    )
    return offsets.where(F.col("_pieces") > 1).drop("_pieces")


def _null_safe_add(left: Column, right: Column) -> Column:
    """Add two columns, ignoring a null operand as ``sum`` does."""
    return F.coalesce(left + right, left, right)


def with_row_number(
    rows: DataFrame, name: str, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number per group. Without a group, the output partitions are ordered."""
    numbered = with_running_sums(rows, {name: F.lit(1)}, group, order)
    return numbered.withColumnRenamed(f"{name}_so_far", name).drop(f"{name}_total")


def top_n_per_group(
    rows: DataFrame,
    n: int,
    name: str,
    group: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in column ``name``.

    For ``n`` up to 1,000 Spark pushes the limit below the shuffle, so a skewed group shuffles at
    most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(name, row_number).where(F.col(name) <= n)


def collect_latest_values(
    rows: DataFrame,
    value_col: str,
    n: int,
    name: str,
    group: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Collect each group's latest ``n`` values into the array column ``name``, newest first."""
    latest = top_n_per_group(
        rows, n, "_age", group, [F.desc(column) for column in order]
    )
    sorted_entries = F.sort_array(F.collect_list(F.struct("_age", value_col)))
    return latest.groupBy(*group).agg(sorted_entries[value_col].alias(name))
