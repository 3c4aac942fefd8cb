"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.execution import get_shuffle_partitions, make_task_function
from tillcast.llm.corpus import required_partitions
from tillcast.operators.joins import join_aggregates, lookup_join
from tillcast.sources.scratch import stage

TASK_LINKS = 1_000_000
# Contracting by minimum key collapses a duplicate cluster in one round, but barely shortens a path.
ORDERED_MERGES = 3


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return each node's ``key`` and ``component``, the smallest key reachable from it.

    ``edges`` has the columns ``key`` and ``other``. It is hash-partitioned into tasks of up to
    about ``TASK_LINKS`` edges, and each task links every node to the minimum of its local
    component. Each node is then contracted into its leader, the minimum of itself and its
    neighbours, and the process repeats until no edges remain. After ``ORDERED_MERGES`` rounds,
    leaders are chosen by hash instead of by key, which shrinks any graph by a constant factor
    on average.
    """
    edges = stage(edges.select("key", "other"), "links")
    n_edges = edges.count()
    if not n_edges:
        return edges.toDF("key", "component")
    n_tasks = max(
        get_shuffle_partitions(edges.sparkSession),
        required_partitions(n_edges, TASK_LINKS),
    )
    partitioned = edges.repartition(n_tasks, "key", "other")
    edges = stage(
        partitioned.mapInArrow(make_task_function(_resolve), "key long, other long"),
        "part-labels",
    )
    contract_by_key = depth < ORDERED_MERGES
    endpoints = edges.select(
        F.explode(F.array("key", "other")).alias("end"), "key", "other"
    )
    hashed_endpoints = [
        F.struct(
            F.xxhash64(endpoint, F.lit(depth)).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("key", "other")
    ]
    leader = (
        F.min("other") if contract_by_key else F.min(F.least(*hashed_endpoints))["node"]
    )
    leaders = stage(endpoints.groupBy("end").agg(leader).toDF("key", "hub"), "hubs")
    key_joined = lookup_join(edges, leaders, ["key"])
    joined = lookup_join(
        key_joined, leaders.toDF("other", "other_hub"), ["other"], keys_like=edges
    )
    contracted_edges = joined.where(F.col("hub") != F.col("other_hub")).select(
        F.least("hub", "other_hub").alias("key"),
        F.greatest("hub", "other_hub").alias("other"),
    )
    leader_roots = connected_components(contracted_edges.distinct(), depth + 1).toDF(
        "hub", "root"
    )
    roots = lookup_join(leaders, leader_roots, ["hub"]).select(
        "key", F.coalesce("root", "hub").alias("root")
    )
    roots = stage(roots, "roots")
    if contract_by_key:
        return roots.toDF("key", "component")
    min_keys = roots.groupBy("root").agg(F.min("key").alias("component"))
    return stage(
        join_aggregates(roots, min_keys, ["root"]).select("key", "component"), "labels"
    )


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition, mapping each node to its local component's smallest key."""
    if not (input_batches := list(batches)):
        return
    edges = pa.Table.from_batches(input_batches)
    endpoints = np.stack([edges["key"].to_numpy(), edges["other"].to_numpy()])
    keys, roots = np.unique(endpoints, return_inverse=True)
    roots = roots.reshape(endpoints.shape)
    parents = np.arange(len(keys))
    while (roots := roots[:, roots[0] != roots[1]]).size:
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        roots = parents[roots]
    yield pa.record_batch({"key": keys, "other": keys[parents]})
