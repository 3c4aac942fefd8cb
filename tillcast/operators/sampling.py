"""Deterministic random samples and permutations that depend only on a seed and the row keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.joins import join_aggregates
from tillcast.operators.sequences import top_n_per_group

ROWS_PER_PERMUTATION_BUCKET = 2_000


def sample_per_group(
    rows: DataFrame, group: Sequence[str], key: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per group without replacement, keeping all rows of smaller groups.

    Selects the rows with the lowest hashes of the unique ``key``, so input order and partitioning
    do not matter. Adds ``group_rows``. Before ranking, a hash threshold prefilters each group to
    an expected 2 * size + 100 rows; the probability that fewer than ``size`` pass is below 1e-21.
    """
    group_sizes = rows.groupBy(*group).agg(F.count("*").alias("group_rows"))
    key_hash = F.xxhash64(F.lit(seed), key)
    uniform = key_hash / 2.0**64 + 0.5
    candidates = join_aggregates(rows, group_sizes, group).where(
        uniform * F.col("group_rows") <= 2 * size + 100
    )
    return top_n_per_group(candidates, size, "_draw", group, [key_hash, key]).drop(
        "_draw"
    )


def with_permuted_column(
    rows: DataFrame, column: str, output_col: str, key: str, row_count: int, seed: int
) -> DataFrame:
    """Add ``output_col``, a random permutation of ``column`` over all ``row_count`` rows.

    Rows are hashed into small buckets, and each takes the next row's value, wrapping at the end.
    Every other row is equally likely to supply a row's value, and no global sort is needed.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    num_buckets = max(1, row_count // ROWS_PER_PERMUTATION_BUCKET)
    window = Window.partitionBy(F.pmod(key_hash, num_buckets)).orderBy(key_hash, key)
    is_last = F.lead(key).over(window).isNull()
    first_value = F.first(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumn(
        output_col, F.when(is_last, first_value).otherwise(F.lead(column).over(window))
    )
