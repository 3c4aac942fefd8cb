"""Detect test set contamination with MinHash containment search, using only SQL functions.

A short item inside a long document has a very low Jaccard similarity, which a fixed-length
signature cannot detect. Documents are therefore partitioned by size, in powers of two, and each
partition's upper bound determines its signature length. Signatures use one-permutation hashing:
the hash range is split into bins, and a signature holds the minimum shingle hash of each bin.
Item-document pairs that match in enough bins are then verified against the actual shingles.

Test items are often generated from a template, whose phrases would pair every item with every
document that uses them. Template shingles are therefore excluded from the index, as long as any
document that contains the item is still guaranteed to have one of its remaining shingles.

An item with fewer words than a shingle has no comparable signature. It is instead joined directly
to document shingles of the same width.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.corpus import Corpus, let, working_space
from tillcast.operators.joins import join_aggregates, lookup_join
from tillcast.sources.scratch import stage

BROADCAST_BYTES = 4 << 20
# A shingle shared by more than this many items is treated as a template phrase.
TEMPLATE_ITEMS = 8

_WORD = r"[\p{L}\p{N}\p{M}]+"
_HASH_BITS = 64
_N_PARTITIONS = 32
# Floating-point tolerance: 0.55 * 100 evaluates to just above 55 and must not round up to 56.
_ROUNDING = 1e-12


@dataclass(frozen=True)
class ContainmentRule:
    """A document contains an item if it has at least ``threshold`` of the item's distinct shingles.

    ``miss_rate`` bounds the false negative probability for a pair exactly at the threshold.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "threshold and miss_rate must be shares, and a shingle needs a word"
            )


def find_contamination(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and exact ``containment`` for each item found in a document.

    ``items`` has ``item_id`` and ``text`` columns. Words are lowercased runs of letters and digits.
    An item with fewer words than a shingle is treated as a single shingle and matches any document
    that has those words consecutively. Null texts and texts without words match nothing. Duplicate
    items are deduplicated, while duplicate documents are each reported. See ``tillcast.llm.corpus``
    for other edge cases.
    """
    corpus = Corpus.of(docs)
    return corpus.with_ids(_find_contained_items(corpus, items, rule)).select(
        "doc_id", "item_id", "containment"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, leaving all columns unchanged."""
    corpus = Corpus.of(docs)
    return corpus.without(_find_contained_items(corpus, items, rule))


def signature_bits(max_doc_size: int, overlap: int, rule: ContainmentRule) -> int:
    """Return log2 of the minimum bin count needed to detect one of ``overlap`` shared shingles."""
    union_size = max_doc_size / rule.threshold
    for bits in range(1, _HASH_BITS):
        load_factor = union_size / 2**bits
        miss_probability = 1 + math.expm1(-load_factor) / load_factor
        if miss_probability**overlap <= rule.miss_rate:
            return bits
    return _HASH_BITS


def _find_contained_items(
    corpus: Corpus, items: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Find the items contained in each document.

    Items are broadcast if their text totals at most ``BROADCAST_BYTES``, and shuffled otherwise.
    """
    with working_space(items.sparkSession) as stage_result:
        distinct_items = items.select(
            "item_id", F.col("text").cast("string")
        ).distinct()
        shingled = distinct_items.select(
            "item_id",
            F.xxhash64("text").alias("item"),
            F.octet_length("text").alias("n_bytes"),
            F.size(_words()).alias("n_words"),
            _shingles(rule, lambda words: F.array_join(words, " ")).alias("wanted"),
            F.sort_array(_shingles(rule, F.xxhash64)).alias("hashes"),
        )
        items = stage(shingled, "items").where(F.size("wanted") > 0)
        is_short = F.col("n_words") < rule.shingle_words
        short_widths = F.collect_set(F.when(is_short, F.col("n_words")))
        n_bytes, widths = items.agg(F.sum("n_bytes"), short_widths).first()
        maybe_broadcast = (
            F.broadcast if (n_bytes or 0) <= BROADCAST_BYTES else lambda df: df
        )
        short_items, items = items.where(is_short), items.where(~is_short)

        index = stage(_build_item_index(items, rule), "item-index")
        min_overlap = index.agg(F.min("overlap")).first()[0] or 1
        hash_matches = _minhash_signatures(corpus.texts, min_overlap, rule).join(
            maybe_broadcast(index), "value"
        )
        candidates = stage(_filter_candidate_pairs(hash_matches, rule), "candidates")
        candidate_docs = corpus.texts.join(candidates, "key", "left_semi").select(
            "key", _shingles(rule, lambda words: F.array_join(words, " ")).alias("held")
        )
        pairs = candidates.join(
            maybe_broadcast(items.select("item", "item_id", "wanted")), "item"
        )
        containment = F.size(F.array_intersect("held", "wanted")) / F.size("wanted")
        scored = candidate_docs.join(pairs, "key").select(
            "key", "item_id", containment.alias("containment")
        )
        if widths:
            scored = scored.union(
                _find_single_shingle_matches(corpus.texts, short_items, widths, rule)
            )
        return stage_result(
            scored.where(F.col("containment") >= rule.threshold), "contained"
        )


def _find_single_shingle_matches(
    texts: DataFrame, items: DataFrame, widths: list[int], rule: ContainmentRule
) -> DataFrame:
    """Return document-item matches for single-shingle items of the given ``widths``."""
    shingles = [
        _shingles(
            replace(rule, shingle_words=width), lambda words: F.array_join(words, " ")
        )
        for width in sorted(widths)
    ]
    doc_shingles = texts.select(
        "key", F.explode(F.array_distinct(F.concat(*shingles))).alias("shingle")
    )
    # Wrap the id in a struct because collect_list would otherwise drop null ids.
    items_by_shingle = items.groupBy(F.get("wanted", 0).alias("shingle")).agg(
        F.collect_list(F.struct("item_id")).alias("items")
    )
    return join_aggregates(doc_shingles, items_by_shingle, ["shingle"]).select(
        "key", F.inline("items"), F.lit(1.0).alias("containment")
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)


def _shingles(rule: ContainmentRule, encode: Callable[[Column], Column]) -> Column:
    """Return the distinct encoded shingles of ``text``, or null if it has no words."""

    def build_shingles(words: Column) -> Column:
        last_start = F.greatest(F.size(words) - rule.shingle_words + 1, F.lit(1))
        shingles = F.transform(
            F.sequence(F.lit(1), last_start),
            lambda start: encode(F.slice(words, start, rule.shingle_words)),
        )
        return F.when(F.size(words) > 0, shingles)

    return F.array_distinct(let(_words(), build_shingles))


def _is_bin_minimum(value: Column, previous: Column, bits: Column) -> Column:
    """Check whether a hash is its bin's minimum, given the previous hash in the same sorted set."""
    bin_diff = F.call_function(
        "shiftrightunsigned", value.bitwiseXOR(previous), _HASH_BITS - bits
    )
    return F.isnull(previous) | (bin_diff != 0)


def _explode_with_previous(
    rows: DataFrame, *passthrough_cols: str | Column
) -> DataFrame:
    """Explode the sorted ``hashes`` into one row per ``value``, with its ``previous`` value."""
    exploded = rows.select("*", F.posexplode_outer("hashes").alias("place", "value"))
    return exploded.select(
        *passthrough_cols,
        "value",
        F.get("hashes", F.col("place") - 1).alias("previous")
    )


def _minhash_signatures(
    texts: DataFrame, min_overlap: int, rule: ContainmentRule
) -> DataFrame:
    """Return one row per document and MinHash ``value``, using its size partition's bin count."""
    bits = [
        signature_bits(2**power, min_overlap, rule) for power in range(_N_PARTITIONS)
    ]
    hashed = texts.select(
        "key", F.sort_array(_shingles(rule, F.xxhash64)).alias("hashes")
    )
    with_size = hashed.withColumn("size", F.size("hashes"))
    with_bits = with_size.withColumn(
        "bits", F.get(F.lit(bits), F.ceil(F.log2("size")).cast("int"))
    )
    exploded = _explode_with_previous(with_bits, "key", "size", "bits")
    return exploded.where(
        _is_bin_minimum(*map(F.col, ("value", "previous", "bits")))
    ).drop("previous")


def _build_item_index(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Build one item signature index for all size partitions; ``previous`` identifies bin minima.

    Template phrases are excluded, most frequent first. ``overlap`` is the number of remaining
    shingles a document must have to contain the item, and is always at least one.
    """
    distinct_items = items.select("item", "hashes").distinct()
    item_hashes = _explode_with_previous(
        distinct_items, "item", F.size("hashes").alias("item_size")
    )
    hash_counts = item_hashes.groupBy("value").agg(F.count("*").alias("n_items"))
    template_phrases = stage(
        hash_counts.where(F.col("n_items") > TEMPLATE_ITEMS), "template-phrases"
    )

    item_window = Window.partitionBy("item")
    min_overlap = F.ceil(rule.threshold * F.col("item_size") * (1 - _ROUNDING))
    n_excluded = F.least(F.count("n_items").over(item_window), min_overlap - 1)
    rank = F.row_number().over(
        item_window.orderBy(F.desc_nulls_last("n_items"), "value")
    )
    flagged = lookup_join(item_hashes, template_phrases, ["value"], "left").select(
        *item_hashes.columns,
        (min_overlap - n_excluded).alias("overlap"),
        (rank > n_excluded).alias("stays")
    )
    return flagged.where("stays").drop("stays")


def _filter_candidate_pairs(
    hash_matches: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Keep pairs whose matching bin count reaches the Chernoff lower bound for a contained item."""
    bin_matches = hash_matches.where(
        _is_bin_minimum(*map(F.col, ("value", "previous", "bits")))
    )
    pairs = bin_matches.groupBy(
        "key", "size", "bits", "item", "item_size", "overlap"
    ).count()
    union_size = F.col("size") + (1 - rule.threshold) * F.col("item_size")
    load_factor = union_size / F.pow(F.lit(2), "bits")
    expected = F.col("overlap") * -F.expm1(-load_factor) / load_factor
    min_matches = expected - F.sqrt(-2 * math.log(rule.miss_rate) * expected)
    return pairs.where(F.col("count") >= min_matches).select("key", "item")
