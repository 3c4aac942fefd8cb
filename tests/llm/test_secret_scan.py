import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import get_physical_plan
from tests.llm.texts import (
    row_counts,
    documents,
    normalize_and_sort,
    make_edge_case_documents,
)
from tillcast.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    scan_secrets,
    build_trigram_index,
)
from tillcast.llm.trigram_queries import (
    MATCH_ALL,
    AndQuery,
    OrQuery,
    build_trigram_query,
)
from tillcast.sources.scratch import stage

# All credentials below are fake test data.
FRAGMENTS = (
    "password=hunter22",
    'API_KEY": "abc.def/ghi"',
    "apikey = short",
    "secret: token: abcdefgh",
    "Token='" + "0a1b" * 7,
    "AKIA" + "MADEUP42" * 2,
    "AKIA" + "X" * 15,
    "f" * 23,
    "Bearer " + "t0ken" * 5,
    "db://user:made-up@host",
    "-----BEGIN TEST PRIVATE KEY-----",
    "paſſword=unicode",
    *("🙂", "İ", " ", "\n", "0", "plain words"),
)


def brute_force(rows, rules):
    for doc_id, text in normalize_and_sort(rows):
        spans = [
            (rule.kind, *match.span())
            for rule in rules
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if len(match[rule.group]) >= rule.min_length
        ]
        yield doc_id, tuple(sorted(spans, key=lambda span: span[1]))


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AndQuery) else any)(
        matches_query(part, text) for part in query.parts
    )


def test_matches_brute_force_without_python_udfs(spark):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))) for n in range(400)
    ]
    rows += [(400, "token=abcdef " * 20_000), *make_edge_case_documents()]
    result_df = scan_secrets(documents(spark, rows))
    assert row_counts(result_df) == Counter(brute_force(rows, DEFAULT_RULES))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


@pytest.mark.parametrize("pattern", [r"\d+", r"pin\d+"], ids=["full scan", "index"])
def test_supports_custom_rules_and_negative_ids(spark, pattern):
    rows = [
        (doc_id, f"pin{abs(doc_id)}" if doc_id % 3 else "") for doc_id in range(-70, 70)
    ]
    rules = [SecretRule("pin", pattern)]
    assert row_counts(scan_secrets(documents(spark, rows), rules)) == Counter(
        brute_force(rows, rules)
    )


def test_saved_index_prefilters_documents_for_indexed_rules(spark):
    rows = list(enumerate(FRAGMENTS))
    docs = documents(spark, rows)
    index = stage(build_trigram_index(docs), "index")
    assert row_counts(scan_secrets(docs, index=index)) == Counter(
        brute_force(rows, DEFAULT_RULES)
    )
    unindexed_rules = [rule for rule in DEFAULT_RULES if rule.kind == "hex"]
    assert row_counts(scan_secrets(docs, index=index.limit(0))) == Counter(
        brute_force(rows, unindexed_rules)
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        (r"AKIA[A-Z0-9]+", AndQuery(frozenset({"aki", "kia"}))),
        (r"(abc|xyz)\d", OrQuery(frozenset({"abc", "xyz"}))),
        (r"ab[cd]", OrQuery(frozenset({"abc", "abd"}))),
        (r"abc.*(xyz)?", "abc"),
        (r"[0-9a-f]{24,}", MATCH_ALL),
        (r"abc|\d", MATCH_ALL),
        (r"a[^b]c", MATCH_ALL),
    ],
)
def test_builds_trigram_query_from_regex(pattern, query):
    assert build_trigram_query(pattern) == query


PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "ab", "Ba", "abc", "[ab]", "[^ab]", ".", r"\b"]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,4}"])
        ),
    ),
    max_leaves=6,
)


@settings(deadline=None, max_examples=300)
@given(PATTERNS, st.text("abcB ", max_size=12))
def test_trigram_query_has_no_false_negatives(pattern, text):
    pattern = f"a{pattern}b"
    assert matches_query(build_trigram_query(pattern), f"a{text}b") or not re.search(
        pattern, f"a{text}b"
    )


def test_rejects_pattern_matching_empty_string():
    with pytest.raises(ValueError, match="empty"):
        build_trigram_query("a*")
