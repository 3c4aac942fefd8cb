"""Many-to-one lookup joins that handle large inputs on either side and skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.execution import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)
from tillcast.operators.blocks import BLOCK, Blocks
from tillcast.schemas import ROW_ID_COLUMNS
from tillcast.sources.scratch import stage
from tillcast.sources.tables import create_small_dataframe

HOT_KEY_SAMPLE_SHARE = 0.02
SLICES_PER_TASK = 16
LOOKUP_BYTES_PER_BLOCK = 2**24

_SLICE = "_slice"
_SLICES = "_slices"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Join ``rows`` to a table that has at most one row per key.

    The lookup table is broadcast if its size is within ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise both sides are shuffled: each skewed key is salted in proportion to its frequency in
    ``rows``, and its lookup row is replicated per salt bucket. Frequencies are estimated from a
    sample; if ``rows`` is expensive to compute, pass a cheaper frame to sample as ``keys_like``.

    Rows already partitioned into ``blocks`` by these keys are not reshuffled; each lookup row is
    replicated to the blocks that cover its key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    keys = list(keys)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    if blocks and _can_join_by_blocks(rows, lookup, keys, blocks):
        return rows.join(
            blocks.spread(blocks.assign_to_all(lookup, keys)), [*keys, BLOCK], how
        )
    total_buckets = SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    skewed_keys = _find_skewed_keys(
        rows if keys_like is None else keys_like, keys, total_buckets
    )
    if skewed_keys is None:
        return rows.join(lookup, keys, how)
    key_buckets = F.coalesce(F.col(_SLICES), F.lit(1))
    # Null keys never match, so salt them across all buckets to avoid overloading one task.
    has_null_key = reduce(or_, map(F.isnull, keys))
    num_buckets = F.when(has_null_key, total_buckets).otherwise(key_buckets)
    # A hash-based salt, unlike a random one, is deterministic across task retries.
    hash_cols = [
        name for name in rows.columns if name in ROW_ID_COLUMNS
    ] or rows.columns
    salted = rows.join(skewed_keys, keys, "left").select(
        *rows.columns, F.pmod(F.hash(*hash_cols), num_buckets).alias(_SLICE)
    )
    replicated = lookup.join(skewed_keys, keys, "left").select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), key_buckets - 1)).alias(_SLICE)
    )
    return salted.join(replicated, [*keys, _SLICE], how).drop(_SLICE)


def join_aggregates(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-key aggregates to ``rows``, staging them first so their actual size is known."""
    return lookup_join(rows, stage(aggregates, "summary"), keys, how)


def _can_join_by_blocks(
    rows: DataFrame, lookup: DataFrame, keys: list[str], blocks: Blocks
) -> bool:
    """Check that the keys prefix the block order, types match, and the lookup fits the blocks."""
    return (
        list(blocks.order[: len(keys)]) == keys
        and rows.select(*keys).dtypes == lookup.select(*keys).dtypes
        and estimate_size_bytes(lookup) <= len(blocks) * LOOKUP_BYTES_PER_BLOCK
    )


def _find_skewed_keys(
    rows: DataFrame, keys: list[str], total_buckets: int
) -> DataFrame | None:
    """Return skewed keys (fewer than ``total_buckets``) with their salt bucket counts, or None."""
    sample = rows.select(*keys).sample(HOT_KEY_SAMPLE_SHARE, seed=0)
    counts = sample.groupBy(*keys).agg(F.count("*").alias("_rows"))
    fraction = F.col("_rows") / counts.agg(F.sum("_rows")).scalar()
    bucket_counts = counts.select(
        *keys, F.ceil(fraction * total_buckets).cast("int").alias(_SLICES)
    )
    # Collect to the driver so both sides of the join see the same bucket counts on recomputation.
    skewed = bucket_counts.where(F.col(_SLICES) > 1).collect()
    return (
        F.broadcast(
            create_small_dataframe(
                rows.sparkSession, skewed, bucket_counts.schema.toDDL()
            )
        )
        if skewed
        else None
    )
