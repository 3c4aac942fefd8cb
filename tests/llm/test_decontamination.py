import random
import re
from collections import Counter

import pytest

from tests.llm.texts import (
    row_counts,
    documents,
    normalize_and_sort,
    make_edge_case_documents,
    make_text,
    words,
)
from tillcast.llm import decontamination
from tillcast.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    find_contamination,
    signature_bits,
)
from tillcast.sources.scratch import stage
from tillcast.sources.tables import create_small_dataframe


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def shingles(text, width=5):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    starts = range(max(len(tokens) - width + 1, 1))
    return {tuple(tokens[i : i + width]) for i in starts if tokens}


def brute_force(rows, items):
    item_shingles = [(item_id, shingles(text)) for item_id, text in set(items)]
    for doc_id, text in normalize_and_sort(rows):
        doc_shingles = set().union(*(shingles(text, width) for width in range(1, 6)))
        scores = (
            (item_id, len(doc_shingles & item) / len(item))
            for item_id, item in item_shingles
            if item
        )
        yield from (
            (doc_id, item_id, score) for item_id, score in scores if score >= 0.75
        )


def make_contaminated_documents(items, n_docs):
    """Yield documents of widely varying length, each quoting 50-100% of an item in uppercase."""
    rng = random.Random(1)
    for doc_id in range(n_docs):
        item_words = rng.choice(items)[1].split()
        excerpt = ", ".join(
            item_words[: rng.randint(len(item_words) // 2, len(item_words))]
        ).upper()
        yield doc_id, f"{make_text(rng.choice([0, 30, 300, 3000]), doc_id)} «{excerpt}»"


def test_matches_brute_force_with_edge_case_rows(spark):
    items = [(n, make_text(8 + 3 * n, ("item", n))) for n in range(20)]
    rows = [
        *make_contaminated_documents(items, 100),
        (100, "So short!"),
        (101, "so short it is not"),
    ]
    items += [items[0], (None, items[1][1]), (30, None), (31, "?!"), (32, "so short")]
    rows += make_edge_case_documents()
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert row_counts(result_df) == Counter(brute_force(rows, items))


def test_matches_brute_force_with_short_signatures_and_no_broadcast(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 0)
    items = [(n, make_text(150 + 20 * n, ("item", n))) for n in range(10)]
    rows = list(make_contaminated_documents(items, 100))
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert row_counts(result_df) == Counter(brute_force(rows, items))


def test_detects_items_shorter_than_a_shingle_in_longer_documents(spark, as_if_large):
    items = [
        (1, "Red"),
        (2, "red fox"),
        (None, "Red fox!"),
        (3, "a red fox"),
        (4, "a red fox ran"),
    ]
    rows = [
        (1, f"{make_text(50, 1)} A red fox, ran. {make_text(50, 2)} red fox"),
        (2, f"{make_text(50, 3)} a fox, red foxes"),
        (3, "red"),
        (4, "a bored fox ran far away"),
    ]
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    expected_pairs = [*((1, item_id) for item_id, _ in items), (2, 1), (3, 1)]
    assert row_counts(result_df) == Counter((*pair, 1.0) for pair in expected_pairs)


def test_shared_template_does_not_cause_candidate_pair_explosion(spark, monkeypatch):
    staged_counts = {}

    def stage_spy(df, purpose):
        staged_df = stage(df, purpose)
        staged_counts[purpose] = staged_df.count()
        return staged_df

    monkeypatch.setattr(decontamination, "stage", stage_spy)
    template = " ".join(words(14, "template"))
    items = [(n, f"{template} {' '.join(words(10, ('item', n)))}") for n in range(100)]
    rows = [(n, f"{make_text(40, n)} {template}") for n in range(200)]
    rows += [(200 + n, f"{make_text(500, n)} {text}") for n, text in items[:5]]
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert row_counts(result_df) == Counter(brute_force(rows, items))
    assert 5 <= staged_counts["candidates"] < 20


def test_detects_items_that_are_mostly_template_text(spark):
    template = " ".join(words(24, "template"))
    items = [(n, " ".join([template, *words(n % 10, ("item", n))])) for n in range(40)]
    rows = [*make_contaminated_documents(items, 60), (60, template)]
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert row_counts(result_df) == Counter(brute_force(rows, items))


def test_drops_document_exactly_at_threshold(spark):
    item = words(12, "item")
    docs = documents(
        spark, [(1, " ".join(item[:10])), (2, " ".join(item[:9])), (3, None)]
    )
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, " ".join(item))]))
    assert clean_df.columns == docs.columns
    assert row_counts(clean_df, "doc_id", "size") == {(2, "size"): 1, (3, "size"): 1}


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_input_returns_no_rows(spark, rows, items):
    assert (
        find_contamination(documents(spark, rows), benchmark(spark, items)).count() == 0
    )


def test_signature_bits_increase_for_larger_documents_and_smaller_items():
    rule = ContainmentRule()
    assert signature_bits(2**10, 200, rule) < signature_bits(2**16, 200, rule) < 16
    assert signature_bits(2**16, 200, rule) < signature_bits(2**16, 10, rule)
