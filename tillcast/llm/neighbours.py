"""Nearest neighbours by Euclidean distance, as a block matrix join in 8-bit integers.

Every block of queries meets every block of vectors in one task. There both are quantised, and a
tile of integer products gives the distances between the quantised vectors. By the triangle
inequality, each is off by no more than the two quantisation errors. Only pairs whose lower bound
is within the query's k-th upper bound are recomputed in double precision, so no neighbour is lost.
"""

import heapq
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillcast.execution import make_task_function
from tillcast.llm.corpus import hash_bucket, required_partitions
from tillcast.llm.ragged import run_start_mask, concat_ranges

BLOCK_VALUES = 1 << 19
TILE_PAIRS = 1 << 19

_LARGEST_CODE = 127
# Widens the bounds by far more than the rounding of the arithmetic that computes them.
_SLACK = 1e-6
_RESULT = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "distance": pa.float64(),
    }
)


class Quantised(NamedTuple):
    """Vectors as ``codes * scales``, with that product's squared length and its error."""

    codes: np.ndarray
    scales: np.ndarray
    squares: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        scales = np.maximum(
            np.abs(vectors).max(axis=1) / _LARGEST_CODE, np.finfo(float).tiny
        )
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        rounded = codes * scales[:, None]
        squares = np.square(rounded).sum(axis=1)
        errors = np.linalg.norm(vectors - rounded, axis=1) + _SLACK * np.sqrt(squares)
        return cls(codes, scales, squares, errors)

    def distance_bounds(self, others: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds on the distance from each of these vectors to each other."""
        # NumPy multiplies only floats through BLAS, so the integers use the narrowest exact one.
        exact = (
            np.float32 if self.codes.shape[1] * _LARGEST_CODE**2 < 2**24 else np.float64
        )
        products = self.codes.astype(exact) @ others.codes.astype(exact).T
        inner = products * self.scales[:, None] * others.scales
        distances = np.sqrt(
            np.maximum(self.squares[:, None] + others.squares - 2 * inner, 0)
        )
        errors = self.errors[:, None] + others.errors
        return distances - errors, distances + errors


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Each query's ``k`` nearest vectors: ``query_id``, ``rank`` from 1, ``vec_id``, ``distance``.

    Both inputs have ``vec_id`` and the array ``embedding``; other columns are ignored. A query
    never finds a row with its own id, nor a vector of another length. Ties go to the smaller id.

    Rows without an id take no part, nor do vectors that are null, zero or hold a null or
    non-finite component. A repeated row of ``vectors`` is found again; of queries that share an
    id, the least vector is asked. A query with fewer than ``k`` candidates gets those there are.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = _filter_valid_vectors(vectors)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    n_rows = _count_blocks(queries)
    n_columns = _count_blocks(vectors)
    tile = ("row", "column", "width")
    pairs = (
        _replicate(queries, "row", n_rows, "column", n_columns)
        .groupBy(*tile)
        .cogroup(_replicate(vectors, "column", n_columns, "row", n_rows).groupBy(*tile))
    )
    search = make_task_function(lambda blocks: _search_block(*blocks, k))
    found = pairs.applyInArrow(
        lambda asked, offered: search((asked, offered)),
        "query_id long, distance double, vec_id long",
    )
    by_query = found.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        make_task_function(_merge_top_k, k=k), from_arrow_schema(_RESULT)
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    )
    # NaN compares as greater than infinity, and a null component makes the condition null.
    finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    nonzero = F.exists("embedding", lambda value: value != 0)
    return typed.where(F.isnotnull("vec_id") & finite & nonzero)


def _count_blocks(rows: DataFrame) -> int:
    return required_partitions(
        rows.agg(F.sum(F.size("embedding"))).first()[0] or 0, BLOCK_VALUES
    )


def _replicate(
    rows: DataFrame, own: str, n_own: int, other: str, n_other: int
) -> DataFrame:
    return rows.select(
        "vec_id",
        "embedding",
        F.size("embedding").alias("width"),
        hash_bucket("vec_id", n_own).alias(own),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1))).alias(other),
    )


def _block_to_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    block = block.sort_by("vec_id")
    values = block["embedding"].combine_chunks().flatten().to_numpy()
    return block["vec_id"].to_numpy(), values.reshape(len(block), -1)


def _top_k_per_label(labels: np.ndarray, order: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` entries for each label, of an ``order`` that sorts the labels."""
    lengths = np.diff(np.flatnonzero(run_start_mask(labels[order])), append=len(order))
    return order[concat_ranges(0, lengths) < count]


def _search_block(asked: pa.Table, offered: pa.Table, k: int) -> pa.Table:
    found = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
    if len(asked) and len(offered):
        query_ids, queries = _block_to_matrix(asked)
        ids, vectors = _drop_excess_duplicates(*_block_to_matrix(offered), k)
        quantised = Quantised.of(vectors)
        step = max(1, TILE_PAIRS // len(ids))
        for start in range(0, len(queries), step):
            tile_ids = query_ids[start : start + step]
            tile = queries[start : start + step]
            rows, columns = _prune_candidates(
                Quantised.of(tile), quantised, tile_ids[:, None] == ids, k
            )
            distances = _compute_distances(tile, vectors, rows, columns)
            best = _top_k_per_label(rows, np.lexsort((columns, distances, rows)), k)
            found.append((tile_ids[rows[best]], distances[best], ids[columns[best]]))
    return pa.table(
        list(map(np.concatenate, zip(*found))), ["query_id", "distance", "vec_id"]
    )


def _drop_excess_duplicates(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Of equal vectors, only the first ``k`` beside a query's own rows can win a tie."""
    as_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    kinds = np.unique(as_bytes, return_inverse=True)[1]
    own_rows = np.unique(ids, return_counts=True)[1].max()
    kept = np.sort(
        _top_k_per_label(kinds, np.argsort(kinds, kind="stable"), k + own_rows)
    )
    return ids[kept], vectors[kept]


def _prune_candidates(
    queries: Quantised, vectors: Quantised, own: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    lower, upper = queries.distance_bounds(vectors)
    upper[own] = np.inf
    kth = min(k, upper.shape[1]) - 1
    too_far = lower > np.partition(upper, kth, axis=1)[:, kth, None]
    return np.nonzero(~too_far & ~own)


def _compute_distances(
    queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(rows))
    step = max(1, BLOCK_VALUES // vectors.shape[1])
    for start in range(0, len(rows), step):
        some = slice(start, start + step)
        distances[some] = np.linalg.norm(
            queries[rows[some]] - vectors[columns[some]], axis=1
        )
    return distances


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Stream each query's finds from all blocks through a heap of ``k``."""
    finds = (find for batch in batches for find in zip(*batch.to_pydict().values()))
    ranked = (
        (query_id, rank, vec_id, distance)
        for _, own in groupby(finds, itemgetter(0))
        for rank, (query_id, distance, vec_id) in enumerate(heapq.nsmallest(k, own), 1)
    )
    for rows in batched(ranked, 10_000):
        yield pa.record_batch(list(map(list, zip(*rows))), _RESULT)
