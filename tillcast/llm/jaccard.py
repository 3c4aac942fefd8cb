"""Cluster near-duplicates using an exact Jaccard self-join with adaptive prefix filtering.

Each document's shingles are sorted by ascending frequency. If two documents share ``overlap``
shingles, their first ``size - overlap + m`` shingles have at least ``m`` in common. A longer prefix
produces more postings but fewer candidates, so each document uses the ``m`` with the lowest
estimated cost. A pair is verified only if its prefix match count reaches the smaller ``m``.

A cluster of n near-duplicates has O(n * n) edges, but only n - 1 are needed to connect it.
Identical sets are therefore deduplicated first, then each document is compared with the leaders
of its posting lists, and only pairs still in different components are joined exhaustively.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.components import connected_components
from tillcast.llm.corpus import Corpus, working_space
from tillcast.llm.frequencies import Chunks, Frequencies
from tillcast.llm.ragged import lengths_to_offsets
from tillcast.llm.shingles import shingle_sets
from tillcast.operators.joins import join_aggregates, lookup_join
from tillcast.sources.scratch import stage

MAX_MATCHES = 8
# Verifying this many shingles costs about as much as joining one posting.
SHINGLES_PER_POSTING = 10
BROADCAST_PAIRS = 500_000

_SETS = "key long, size long, digest binary, shared array<long>, prefix_length int, matches int"


@dataclass(frozen=True)
class SimilarityRule:
    """The Jaccard similarity threshold and shingle width used to identify near-duplicates."""

    threshold: float = 0.75
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0.001 <= self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be from 0.001 to 1, and a shingle needs a word"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding never drops a pair exactly at it."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def near_copy_groups(
    docs: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and the near-duplicate ``component_id`` of each document.

    ``component_id`` is the id of the first document in the connected component, which may be the
    document itself. Null texts and texts without words match nothing, not even duplicates of the
    same row. See ``tillcast.llm.corpus`` for other edge cases.
    """
    corpus = Corpus.of(docs)
    groups = corpus.with_ids(
        corpus.with_ids(_find_duplicate_groups(corpus, similarity)),
        "component",
        "first_id",
    )
    return groups.selectExpr("doc_id", "size AS n_shingles", "first_id AS component_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the first document of each ``near_copy_groups`` group, leaving all columns unchanged."""
    corpus = Corpus.of(docs)
    return corpus.without(
        _find_duplicate_groups(corpus, similarity).where("key != component")
    )


def _find_duplicate_groups(corpus: Corpus, similarity: SimilarityRule) -> DataFrame:
    with working_space(corpus.rows.sparkSession) as stage_result:
        sets = stage(_build_ordered_shingle_sets(corpus, similarity), "shingle-sets")
        prefixes = stage(_build_prefixes(sets), "prefixes")
        duplicate_edges = prefixes.where("key != original").selectExpr(
            "key", "original AS other"
        )
        representatives = prefixes.where("key = original")

        leader_pairs = _leader_candidates(representatives, similarity)
        labels = connected_components(
            duplicate_edges.union(_verified(leader_pairs, sets, similarity))
        )
        cross_component_pairs = _remaining_candidates(
            representatives, labels, similarity
        )
        cross_component_edges = _verified(cross_component_pairs, sets, similarity)
        labels = connected_components(
            labels.toDF("key", "other").union(cross_component_edges)
        )
        return stage_result(
            _with_component_labels(sets.select("key", "size"), labels),
            "near-copy-groups",
        )


def _with_component_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "key", "left").withColumn(
        "component", F.coalesce("component", "key")
    )


def _build_ordered_shingle_sets(
    corpus: Corpus, similarity: SimilarityRule
) -> DataFrame:
    return Chunks.of(corpus).map_with_frequencies(
        fingerprints=lambda chunk: shingle_sets(
            chunk["text"], similarity.shingle_words
        ).values,
        bytes_per_fingerprint=6,
        function=partial(_order_chunk_shingles, similarity=similarity),
        schema=_SETS,
    )


def _order_chunk_shingles(
    chunk: pa.Table, frequencies: Frequencies, similarity: SimilarityRule
) -> pa.Table:
    """Return each document's size and, if it has enough to match, its shared shingles in order.

    Unique shingles come first in frequency order and cannot match, so they are only counted.
    """
    sets = shingle_sets(chunk["text"], similarity.shingle_words)
    counts = frequencies.of(sets.values)
    numerator, denominator = similarity.ratio
    min_overlaps = np.maximum(-(-sets.lengths * numerator // denominator), 1)
    can_match = np.diff(lengths_to_offsets(counts > 1)[sets.offsets]) >= min_overlaps
    digests, shared, prefix_lengths, matches = ([None] * len(chunk) for _ in range(4))
    for row in np.flatnonzero(can_match):
        doc_slice = slice(*sets.offsets[row : row + 2])
        order = np.argsort(counts[doc_slice], kind="stable")
        order = order[counts[doc_slice][order] > 1]
        shortest = len(order) - min_overlaps[row] + 1
        digests[row] = xxhash.xxh3_128_digest(sets.values[doc_slice].tobytes())
        shared[row] = sets.values[doc_slice][order].view(np.int64)
        matches[row] = optimal_match_count(
            counts[doc_slice][order] - 1, shortest, doc_slice.stop - doc_slice.start
        )
        prefix_lengths[row] = shortest + matches[row] - 1
    return pa.table(
        {
            "key": chunk["key"],
            "size": sets.lengths,
            "digest": pa.array(digests, pa.binary()),
            "shared": pa.array(shared, pa.list_(pa.int64())),
            "prefix_length": pa.array(prefix_lengths, pa.int32()),
            "matches": pa.array(matches, pa.int32()),
        }
    )


def optimal_match_count(other_doc_counts: np.ndarray, shortest: int, size: int) -> int:
    """Return the lowest-cost number of required prefix matches for a set of ``size`` shingles.

    ``other_doc_counts`` holds the number of other documents containing each shingle, and
    ``shortest`` is the prefix length for a single match. The cost of a prefix covers joining its
    postings and verifying its candidates. Every candidate must appear in the postings of the
    shortest prefix, so the candidate count is estimated as those postings divided by the number
    of required matches.
    """
    postings = np.cumsum(other_doc_counts[: shortest + MAX_MATCHES - 1], dtype=float)[
        shortest - 1 :
    ]
    candidates = postings[0] / np.arange(1, len(postings) + 1)
    return 1 + int(np.argmin(postings + candidates * size / SHINGLES_PER_POSTING))


def _build_prefixes(sets: DataFrame) -> DataFrame:
    """Return each matchable document's prefix and the first document with an identical set."""
    matchable = sets.where(F.col("digest").isNotNull())
    prefixes = matchable.select(
        "key",
        "size",
        "digest",
        "matches",
        F.size("shared").alias("n_shared"),
        F.slice("shared", 1, F.col("prefix_length")).alias("prefix"),
    )
    representatives = matchable.groupBy("digest").agg(F.min("key").alias("original"))
    return join_aggregates(prefixes, representatives, ["digest"]).drop("digest")


def _build_postings(
    prefixes: DataFrame, similarity: SimilarityRule, match: str
) -> DataFrame:
    """Return postings for prefix shingles that could be a pair's ``match``-th shared shingle.

    ``match`` is a SQL expression. The later a match occurs, the fewer shingles remain to reach the
    required overlap, so each posting has a ``reach``: the largest set size it can still match.
    """
    numerator, denominator = similarity.ratio
    max_overlap = f"bigint(least(n_shared, n_shared - place + {match} - 1))"
    exploded = prefixes.select("*", F.posexplode("prefix").alias("place", "shingle"))
    max_other_size = F.expr(
        f"{max_overlap} * {numerator + denominator} div {numerator} - size"
    )
    postings = exploded.where(f"{max_overlap} * {denominator} >= size * {numerator}")
    return postings.withColumn("reach", max_other_size).drop("prefix")


def _leader_candidates(prefixes: DataFrame, similarity: SimilarityRule) -> DataFrame:
    """Return candidate pairs with each shingle's leader: the document where it ranks earliest."""
    postings = _build_postings(prefixes, similarity, "matches")
    leader = F.expr(
        "min(struct(size - n_shared + place AS position, size, key, reach, matches))"
    )
    leaders = postings.groupBy("shingle").agg(
        leader.alias("leader"), F.count("*").alias("n")
    )
    shingle_matches = join_aggregates(
        postings, leaders.where("n > 1").drop("n"), ["shingle"]
    ).where("key != leader.key AND leader.size <= reach AND size <= leader.reach")
    pairs = shingle_matches.groupBy("key", F.col("leader.key").alias("other")).agg(
        (F.count("*") >= F.min(F.least("matches", "leader.matches"))).alias("enough")
    )
    return stage(pairs.where("enough").drop("enough"), "candidates")


def _remaining_candidates(
    prefixes: DataFrame, labels: DataFrame, similarity: SimilarityRule
) -> DataFrame:
    """Return all candidate pairs whose documents are in different components.

    A pair is found at its first shared shingle, where the smaller document's posting must satisfy
    ``size <= reach``. Each posting is first joined to per-component bounds on those postings, and
    to the postings themselves only if it is within the bounds. This avoids generating pairs inside
    a component, or among the many documents that fall just below the threshold.
    """
    postings = _build_postings(
        _with_component_labels(prefixes, labels), similarity, "1"
    )
    index_postings = postings.where("size <= reach").selectExpr(
        "shingle",
        "component AS side",
        "key AS other",
        "size AS other_size",
        "reach AS other_reach",
    )
    component_bounds = index_postings.groupBy("shingle", "side").agg(
        F.min("other_size").alias("least_size"),
        F.max("other_reach").alias("most_reach"),
    )
    probe_postings = postings.join(stage(component_bounds, "sides"), "shingle").where(
        "component != side AND least_size <= least(size, reach) AND size <= most_reach"
    )
    shingle_matches = probe_postings.join(index_postings, ["shingle", "side"]).where(
        "other_size <= least(size, reach) AND size <= other_reach"
    )
    pairs = shingle_matches.selectExpr(
        "greatest(key, other) AS key", "least(key, other) AS other"
    )
    left_prefixes = prefixes.select("key", "prefix", "matches")
    right_prefixes = left_prefixes.toDF("other", "other_prefix", "other_matches")
    joined = pairs.distinct().join(left_prefixes, "key").join(right_prefixes, "other")
    prefix_filter = (
        "size(array_intersect(prefix, other_prefix)) >= least(matches, other_matches)"
    )
    return stage(joined.where(prefix_filter).select("key", "other"), "candidates")


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityRule
) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold.

    For up to ``BROADCAST_PAIRS`` pairs, a broadcast semi-join drops unused sets before the shuffle.
    """
    numerator, denominator = similarity.ratio
    left_sets = sets.where(F.col("digest").isNotNull()).select("key", "size", "shared")
    n_pairs = pairs.count()
    if not n_pairs:
        return pairs
    if n_pairs <= BROADCAST_PAIRS:
        candidate_keys = pairs.select(F.explode(F.array("key", "other")).alias("key"))
        left_sets = left_sets.join(F.broadcast(candidate_keys), "key", "left_semi")
    right_sets = left_sets.toDF("other", "other_size", "other_shared")
    with_left_set = lookup_join(pairs, left_sets, ["key"], "inner")
    with_both_sets = lookup_join(
        with_left_set, right_sets, ["other"], "inner", keys_like=pairs
    )
    overlap = F.size(F.array_intersect("shared", "other_shared")).cast("long")
    meets_threshold = (
        overlap * (numerator + denominator)
        >= (F.col("size") + F.col("other_size")) * numerator
    )
    return with_both_sets.where(meets_threshold).select("key", "other")
