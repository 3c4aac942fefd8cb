"""Assign documents to shards balanced by bytes, tokens and rows, using vector bin packing.

Each document group is a vector of those three metrics, each normalized by its total. Groups are
assigned in descending size order to the shard whose residual capacity maximizes the dot product.

This greedy heuristic is sequential, so it is parallelized over independent buckets ("lanes"). The
few heavy groups are assigned first. The rest are hashed into lanes of bounded size, and each lane
fills a proportional share of the remaining capacity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillcast.execution import make_task_function
from tillcast.llm.corpus import Corpus, hash_bucket, required_partitions, working_space
from tillcast.llm.offsets import with_row_numbers
from tillcast.operators.joins import join_aggregates
from tillcast.sources.scratch import stage

LANE_GROUPS = 20_000
# Groups using at least this fraction of a shard are heavy, so at most 3 / HEAVY_SHARE per shard.
HEAVY_SHARE = 1 / 256

_AMOUNTS = ("size", "n_tokens", "n_rows")


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group_by: str | None = None,
    tokens: str | None = None,
) -> DataFrame:
    """Assign each document a shard and a slot within that shard.

    Returns one row per document: ``doc_id``, ``size``, ``n_tokens``, ``shard``, ``slot`` and
    ``document``. ``size`` is the text's UTF-8 length plus one separator byte, so null and empty
    texts have size 1. ``tokens`` names a token count column (null counts as 0); the default is the
    word count. Slots are consecutive, zero-based row numbers within a shard.

    Documents with the same ``group_by`` value (by default, the same text) go to the same shard.
    If a group exceeds a shard's capacity, its documents are assigned individually. Byte size takes
    priority: no shard exceeds its byte capacity while another can still fit the group.
    See ``tillcast.llm.corpus`` for other edge cases.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    corpus = Corpus.of(docs)
    document = F.col("document")
    n_tokens = document[tokens] if tokens else F.regexp_count("text", F.lit(r"\S+"))
    doc_metrics = corpus.rows.select(
        "key",
        F.xxhash64(document[group_by] if group_by else "text").alias("group"),
        (F.octet_length("text").cast("long") + 1).alias("size"),
        F.greatest(n_tokens.cast("long"), F.lit(0)).alias("n_tokens"),
        F.lit(1).alias("n_rows"),
    )
    with working_space(docs.sparkSession) as stage_result:
        doc_metrics = stage(doc_metrics, "measured")
        totals = [
            total or 1 for total in doc_metrics.agg(*map(F.sum, _AMOUNTS)).first()
        ]
        capacity = np.array(totals) / n_shards
        doc_metrics = _split_oversized_groups(doc_metrics, capacity)
        group_shards = _assign_groups_to_shards(doc_metrics, capacity, n_shards)
        assigned = stage(
            join_aggregates(doc_metrics, group_shards, ["group"]), "placed"
        )
        slots = stage_result(
            with_row_numbers(assigned, "slot", "shard", ["key"], totals[-1]), "slots"
        )
    return corpus.rows.join(slots, "key").select(
        "doc_id", "size", "n_tokens", "shard", "slot", "document"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as a new Parquet table partitioned by shard.

    A large shard is written by several tasks, each file holding a contiguous range of slots.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def pack_vectors(vectors: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Return the bin index of each vector, given each bin's remaining capacity in ``room``.

    Only the first dimension determines whether a vector fits. A vector that fits in no bin goes
    to the one with the most remaining capacity in that dimension.
    """
    room = room.copy()
    bins = np.empty(len(vectors), np.int32)
    for row in np.argsort(-vectors[:, 0], kind="stable"):
        vector = vectors[row]
        fits = room[:, 0] >= vector[0]
        scores = np.where(fits, room @ vector, -np.inf) if fits.any() else room[:, 0]
        bins[row] = scores.argmax()
        room[bins[row]] -= vector
    return bins


def _group_shares(doc_metrics: DataFrame, capacity: np.ndarray) -> DataFrame:
    """Return each group's total bytes, tokens and rows as fractions of shard capacity."""
    shares = [
        (F.sum(name) / limit).alias(name)
        for name, limit in zip(_AMOUNTS, capacity.tolist())
    ]
    return doc_metrics.groupBy("group").agg(*shares)


def _largest_share() -> Column:
    return F.greatest(*_AMOUNTS)


def _split_oversized_groups(doc_metrics: DataFrame, capacity: np.ndarray) -> DataFrame:
    """Split oversized groups (fewer than 3 per shard) into single-document groups."""
    oversized = _group_shares(doc_metrics, capacity).where(_largest_share() > 1)
    oversized_ids = [row["group"] for row in oversized.collect()]
    singleton_id = F.when(
        F.col("group").isin(oversized_ids), F.xxhash64("group", "key")
    )
    return doc_metrics.withColumn("group", singleton_id.otherwise(F.col("group")))


def _assign_groups_to_shards(
    doc_metrics: DataFrame, capacity: np.ndarray, n_shards: int
) -> DataFrame:
    groups = stage(_group_shares(doc_metrics, capacity), "groups")

    def pack_groups(subset: DataFrame, n_lanes: int, room: np.ndarray) -> DataFrame:
        lanes = subset.withColumn("lane", hash_bucket("group", n_lanes))
        schema = StructType([*lanes.schema, StructField("shard", IntegerType())])
        return lanes.groupBy("lane").applyInArrow(
            make_task_function(_pack_lane, room=room), schema
        )

    is_heavy = _largest_share() >= HEAVY_SHARE
    room = np.ones((n_shards, len(_AMOUNTS)))
    heavy = stage(pack_groups(groups.where(is_heavy), 1, room), "heavy-groups")
    for shard, *load in heavy.groupBy("shard").sum(*_AMOUNTS).collect():
        # Round so that floating-point summation order cannot change assignments between runs.
        room[shard] = np.maximum(1 - np.round(load, 9), 1e-9)
    light = pack_groups(
        groups.where(~is_heavy), required_partitions(groups.count(), LANE_GROUPS), room
    )
    return heavy.union(light).select("group", "shard")


def _pack_lane(groups: pa.Table, room: np.ndarray) -> pa.Table:
    """Assign a lane's groups to shards, scaling the capacity in ``room`` to the lane's totals."""
    groups = groups.sort_by("group")
    vectors = np.column_stack([groups[name].to_numpy() for name in _AMOUNTS])
    # Break ties differently per lane, or every lane's largest group would go to the same shard.
    shards = np.random.default_rng(groups["lane"][0].as_py()).permutation(len(room))
    bins = pack_vectors(vectors, room[shards] * vectors.sum(axis=0) / room.sum(axis=0))
    return groups.append_column("shard", pa.array(shards[bins], pa.int32()))
