"""Compute corpus-wide fingerprint frequencies and make them available to each chunk.

Most shingles and substrings in a corpus are unique and cannot match anything. Shuffling one row
for each just to count them would move many times the size of the text. Instead, texts are
hash-partitioned into chunks and pre-aggregated. A chunk sends each distinct fingerprint to its
bucket once, as a four-byte code and a count, and receives totals only for repeated fingerprints.
Even a fingerprint that occurs in every document adds only one entry per chunk to its bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import numpy.typing as npt
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.execution import make_task_function
from tillcast.llm.corpus import Corpus, hash_bucket, required_partitions
from tillcast.llm.ragged import Ragged, run_start_mask, group_by_label

CHUNK_BYTES = 4 << 20
BUCKET_FINGERPRINTS = 1_000_000

_ENTRIES = "chunk long, bucket long, codes binary, counts binary"
# The odd integer closest to 2 ** 64 divided by the golden ratio.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def fold(hashes: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Update each sequence's 64-bit hash with one more 64-bit value."""
    mixed = (hashes ^ values) * _SPREAD
    mixed ^= mixed >> 32
    return mixed


class Frequencies(NamedTuple):
    """Corpus-wide counts for a chunk's fingerprints, storing only counts greater than one."""

    addresses: np.ndarray
    counts: np.ndarray
    n_buckets: int

    def of(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's count, which is exact unless inflated by a hash collision."""
        if not len(self.addresses):
            return np.ones(len(fingerprints), np.int64)
        lookup_keys = _to_bucket_codes(fingerprints, self.n_buckets)
        indices = np.searchsorted(self.addresses[:-1], lookup_keys)
        return np.where(self.addresses[indices] == lookup_keys, self.counts[indices], 1)


@dataclass(frozen=True)
class Chunks:
    """Corpus texts partitioned into chunks of about ``CHUNK_BYTES``.

    All passes within a query reuse the same shuffle. Callbacks receive each chunk as a table
    with ``key`` and ``text`` columns, in document order.
    """

    texts: DataFrame
    n_chunks: int
    n_bytes: int

    @classmethod
    def of(cls, corpus: Corpus) -> "Chunks":
        n_bytes = corpus.text_bytes()
        parallelism = corpus.rows.sparkSession.sparkContext.defaultParallelism
        n_chunks = max(required_partitions(n_bytes, CHUNK_BYTES), parallelism)
        texts = corpus.texts.withColumn("chunk", hash_bucket("key", n_chunks))
        return cls(texts.repartition("chunk"), n_chunks, n_bytes)

    def map_with_rows(
        self,
        rows: DataFrame,
        function: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``function`` to each chunk and the ``rows`` whose keys belong to that chunk."""
        chunked_rows = rows.withColumn("chunk", hash_bucket("key", self.n_chunks))
        return self._beside(chunked_rows, function, schema)

    def map_with_frequencies(
        self,
        fingerprints: Callable[[pa.Table], np.ndarray],
        bytes_per_fingerprint: float,
        function: Callable[[pa.Table, Frequencies], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count 64-bit ``fingerprints`` across all chunks, then apply ``function`` per chunk."""
        n_buckets = required_partitions(
            self.n_bytes / bytes_per_fingerprint, BUCKET_FINGERPRINTS
        )
        count_chunk = make_task_function(
            _count_in_chunk, fingerprints=fingerprints, n_buckets=n_buckets
        )
        partial_counts = self.texts.groupBy("chunk").applyInArrow(count_chunk, _ENTRIES)
        total_counts = partial_counts.groupBy("bucket").applyInArrow(
            make_task_function(_aggregate_counts), _ENTRIES
        )
        return self._beside(
            total_counts,
            lambda texts, totals: function(
                texts, _build_frequencies(totals, n_buckets)
            ),
            schema,
        )

    def _beside(self, rows: DataFrame, function: Callable, schema: str) -> DataFrame:
        task_function = make_task_function(lambda tables: function(*tables))
        # Re-alias the columns to avoid ambiguity when both sides derive from the same DataFrame.
        grouped_texts = self.texts.toDF(*self.texts.columns).groupBy("chunk")
        return grouped_texts.cogroup(rows.groupBy("chunk")).applyInArrow(
            lambda texts, chunk_rows: task_function((texts.sort_by("key"), chunk_rows)),
            schema,
        )


def _to_bucket_codes(fingerprints: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack each fingerprint's bucket into the high 32 bits and its code into the low 32 bits."""
    buckets = (fingerprints >> 32) * np.uint64(n_buckets) >> 32
    return (buckets << 32 | fingerprints & 0xFFFFFFFF).view(np.int64)


def _count_in_chunk(
    texts: pa.Table, fingerprints: Callable, n_buckets: int
) -> pa.Table:
    bucket_codes, counts = np.unique(
        _to_bucket_codes(fingerprints(texts), n_buckets), return_counts=True
    )
    buckets, codes = group_by_label(bucket_codes >> 32, bucket_codes.astype(np.uint32))
    chunks = np.full(len(buckets), texts["chunk"][0].as_py())
    return _entries(chunks, buckets, codes, counts)


def _aggregate_counts(questions: pa.Table) -> pa.Table:
    codes = Ragged.of_column(questions["codes"], np.uint32)
    counts = Ragged.of_column(questions["counts"], np.uint32).values
    order = np.argsort(codes.values)
    group_ids = np.cumsum(run_start_mask(codes.values[order]))
    totals = np.empty(len(order), np.int64)
    totals[order] = np.bincount(group_ids, counts[order])[group_ids]
    is_repeated = totals > 1
    repeated_codes = codes.where(is_repeated)
    total_counts = _entries(
        questions["chunk"], questions["bucket"], repeated_codes, totals[is_repeated]
    )
    return total_counts.filter(repeated_codes.lengths > 0)


def _entries(
    chunks: npt.ArrayLike, buckets: npt.ArrayLike, codes: Ragged, counts: np.ndarray
) -> pa.Table:
    clamped = np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)
    columns = [
        chunks,
        buckets,
        codes.to_binary(),
        Ragged(clamped, codes.offsets).to_binary(),
    ]
    return pa.table(columns, names=["chunk", "bucket", "codes", "counts"])


def _build_frequencies(total_counts: pa.Table, n_buckets: int) -> Frequencies:
    total_counts = total_counts.sort_by("bucket")
    codes = Ragged.of_column(total_counts["codes"], np.uint32)
    counts = Ragged.of_column(total_counts["counts"], np.uint32).values.astype(np.int64)
    buckets = np.repeat(total_counts["bucket"].to_numpy(), codes.lengths)
    return Frequencies(buckets << 32 | codes.values, counts, n_buckets)
