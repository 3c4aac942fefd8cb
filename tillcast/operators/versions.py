"""Deduplication to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row for each key by ``order``, with all its columns. Nulls sort first.

    ``extra_aggs`` are computed over all of a key's rows and replace columns of the same name.
    Partial aggregation reduces keys with many versions before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*order, *value_cols), F.struct(*order)).alias("_winner"),
        *extra_aggs
    )
    top_level_cols = set(latest.columns)
    return latest.select(
        *(
            name if name in top_level_cols else F.col("_winner")[name].alias(name)
            for name in rows.columns
        )
    )
