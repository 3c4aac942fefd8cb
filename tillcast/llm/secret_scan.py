"""Finding credentials in texts through a trigram inverted index, with SQL functions only.

Each rule's pattern implies a Boolean query over trigrams. The query is answered from the index's
postings, and the pattern is then run on the candidates alone. A rule whose pattern implies no
trigram is run on every text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.corpus import Corpus, let
from tillcast.llm.trigram_queries import (
    MATCH_ALL,
    AndQuery,
    Query,
    build_trigram_query,
    trigrams_in,
)


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: the leftmost matches of ``pattern`` that do not overlap.

    A match is dropped if its capture ``group`` (0 is all of it) is shorter than ``min_length``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# A value assigned to a telling name, a cloud access key id, and a long hexadecimal number.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Those, and the shapes of a PEM private key, an HTTP bearer token and a URL with a password.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]{1,128}:[^\s/@]{3,128}@"),
)

_BLOCK_BITS = 6


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """One row per document: ``doc_id`` and its ``spans``, ordered by start and then by rule.

    A span is the ``kind``, ``start`` and ``end`` of a whole match, in code points from 0 with the
    end excluded. Spans of different kinds may overlap. Null and empty texts have none, and a
    repeated row has them again; ``tillcast.llm.corpus`` has the rules for other odd rows.

    ``index`` is a saved ``trigram_index`` of the same documents. Without one, only the posting
    lists that the rules ask for are built.
    """
    if not rules:
        raise ValueError("a scan needs at least one rule")
    corpus = Corpus.of(docs)
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    texts = corpus.texts
    if trigrams := set().union(*map(trigrams_in, queries)):
        if index is None:
            held = (
                F.when(F.col("folded").contains(one), one) for one in sorted(trigrams)
            )
            index = _build_posting_lists(texts, F.array(*held))
        candidates = _candidate_bitmaps(
            index.where(F.col("trigram").isin(*sorted(trigrams))), queries
        )
        texts = texts.withColumn("block", _block()).join(candidates, "block", "left")
    found = []
    for number, (rule, query) in enumerate(zip(rules, queries)):
        listed = F.col("candidates")[number].bitwiseAND(_document_bitmask()) != 0
        matches = _match_lengths(rule, number)
        found.append(matches if query == MATCH_ALL else F.when(listed, matches))
    lengths = texts.select(
        "key", F.inline_outer(F.flatten(F.array_compact(F.array(*found))))
    )
    return corpus.with_ids(_lengths_to_spans(lengths, rules)).select("doc_id", "spans")


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """The posting lists of all ASCII trigrams of the lower-cased texts, for any later rules.

    A list is cut into blocks of 64 documents, each a row of ``trigram``, ``block`` and the bitmap
    ``documents``. So the list of a trigram that every text holds is spread like any other.
    """
    overlapping = F.regexp_extract_all("folded", F.lit(r"(?=(\p{ASCII}{3}))"), 1)
    return _build_posting_lists(Corpus.of(docs).texts, F.array_distinct(overlapping))


def _build_posting_lists(texts: DataFrame, trigrams: Column) -> DataFrame:
    """``trigrams`` lists those of a text, which it finds lower-cased in the column ``folded``."""
    postings = texts.select("key", F.lower("text").alias("folded")).select(
        "key", F.explode(trigrams).alias("trigram")
    )
    lists = postings.where(F.isnotnull("trigram")).groupBy(
        "trigram", _block().alias("block")
    )
    return lists.agg(F.bit_or(_document_bitmask()).alias("documents"))


def _block() -> Column:
    return F.shiftright("key", _BLOCK_BITS)


def _document_bitmask() -> Column:
    place = F.pmod("key", F.lit(1 << _BLOCK_BITS)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def _candidate_bitmaps(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """For each block, one bitmap per query: its postings intersected and united."""

    def answer(query: Query) -> Column:
        if isinstance(query, str):
            return F.coalesce(F.try_element_at("postings", F.lit(query)), F.lit(0))
        if isinstance(query, AndQuery):
            return reduce(
                lambda a, b: a.bitwiseAND(b), map(answer, query.parts), F.lit(-1)
            )
        return reduce(lambda a, b: a.bitwiseOR(b), map(answer, query.parts))

    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "documents")))
    blocks = index.groupBy("block").agg(postings.alias("postings"))
    bitmaps = [answer(query).cast("long") for query in queries]
    return blocks.select("block", F.array(*bitmaps).alias("candidates"))


def _match_lengths(rule: SecretRule, number: int) -> Column:
    """The lengths of the rule's matches and of the gap before each; null if there is none."""
    pattern = F.lit(rule.pattern)

    def measure(piece: Column, place: Column) -> Column:
        return F.struct(
            F.lit(number).alias("rule"),
            place.alias("place"),
            F.length(piece["gap"]).alias("gap"),
            F.length(piece["match"]).alias("length"),
            (F.length(piece["value"]) >= rule.min_length).alias("counts"),
        )

    def describe(matches: Column) -> Column:
        gaps = F.slice(F.split("text", pattern), 1, F.size(matches))
        values = (
            F.regexp_extract_all("text", pattern, rule.group) if rule.group else matches
        )
        pieces = F.arrays_zip(gaps, matches, values).cast(
            "array<struct<gap: string, match: string, value: string>>"
        )
        return F.when(F.size(matches) > 0, F.transform(pieces, measure))

    return let(F.regexp_extract_all("text", pattern, 0), describe)


def _lengths_to_spans(lengths: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Turn lengths into places: a match ends where all gaps and matches up to it end."""
    so_far = Window.partitionBy("key", "rule").orderBy("place")
    placed = lengths.repartition("key").withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(so_far)
    )
    span = F.struct((F.col("end") - F.col("length")).alias("start"), "rule", "end")
    kinds = F.lit([rule.kind for rule in rules])
    spans = F.transform(
        F.sort_array(F.collect_list(F.when(F.col("counts"), span))),
        lambda one: F.struct(
            kinds[one["rule"]].alias("kind"),
            one["start"].alias("start"),
            one["end"].alias("end"),
        ),
    )
    return placed.groupBy("key").agg(spans.alias("spans"))
