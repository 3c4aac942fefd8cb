import random
from collections import Counter
from itertools import product

import pytest

from tests.llm.texts import (
    row_counts,
    documents,
    normalize_and_sort,
    make_edge_case_documents,
    make_text,
)
from tillcast.llm.lines import drop_repeated_lines, find_repeated_lines


def brute_force(rows, width, min_words=8):
    seen = set()
    for doc_id, text in normalize_and_sort(rows):
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        removed = set()
        for start, size in product(range(len(nonblank_indices)), range(1, width + 1)):
            indices = nonblank_indices[start : start + size]
            window = tuple(lines[i].strip() for i in indices)
            if len(window) < size or (
                size < width and len(" ".join(window).split()) < min_words
            ):
                continue
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        yield doc_id, deduped_text, tuple(sorted(removed))


@pytest.mark.parametrize(("width", "n_kinds"), [(1, 900), (3, 12), (5, 4)])
def test_matches_brute_force(spark, width, n_kinds):
    rng = random.Random(width)
    line_pool = [f"line {i}" for i in range(n_kinds)] + ["", " ", " line 0\r"]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randrange(25)))) for n in range(100)
    ]
    rows += [(100, "same\n" * 9), *make_edge_case_documents()]
    result_df = find_repeated_lines(documents(spark, rows), width).fillna({"text": ""})
    assert row_counts(result_df) == Counter(brute_force(rows, width))


@pytest.mark.parametrize(("width", "min_words"), [(3, 8), (5, 12), (2, 1)])
def test_matches_brute_force_with_varying_line_lengths(
    spark, as_if_large, width, min_words
):
    rng = random.Random(width)
    line_pool = [make_text(1 + i % 13, i) for i in range(20)] + ["", "a \t b  c\r"]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randrange(12)))) for n in range(150)
    ]
    result_df = find_repeated_lines(documents(spark, rows), width, min_words)
    assert row_counts(result_df) == Counter(brute_force(rows, width, min_words))


def test_removes_single_duplicate_line_only_if_it_meets_min_words(spark):
    long = make_text(8, "long")
    short = make_text(7, "short")
    rows = [(1, f"a\n{long}\nb\n{short}"), (2, f"c\n{long}\nd\n{short}\ne\n {long}")]
    result_df = find_repeated_lines(documents(spark, rows))
    assert row_counts(result_df, "doc_id", "removed_lines") == {
        (1, ()): 1,
        (2, (1, 5)): 1,
    }


def test_min_words_applies_to_combined_word_count_of_two_lines(spark):
    first = make_text(5, "one")
    second = make_text(3, "other")
    rows = [
        (1, f"{first}\n{second}"),
        (2, f"a\n{first}\n\n{second}\nb"),
        (3, f"{second}\n{first}"),
    ]
    deduped_df = drop_repeated_lines(documents(spark, rows))
    assert row_counts(deduped_df, "doc_id", "text") == Counter(
        [rows[0], (2, "a\nb"), rows[2]]
    )


def test_drops_exact_duplicate_of_long_single_line_document(spark):
    rows = [
        (1, make_text(168, "copy")),
        (2, make_text(168, "copy")),
        (3, "Thanks!"),
        (4, "Thanks!"),
    ]
    deduped_df = drop_repeated_lines(documents(spark, rows))
    assert row_counts(deduped_df, "doc_id", "text") == Counter([rows[0], *rows[2:]])


def test_preserves_other_columns_and_texts_without_duplicates(spark):
    rows = [
        (1, "a\nb\nc"),
        (2, "new\na\n\nb\nc\nend"),
        (3, "a\nb\nc\n"),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert row_counts(deduped_df, "doc_id", "text", "removed") == Counter(
        (*row, "removed")
        for row in [(1, "a\nb\nc"), (2, "new\nend"), (4, None), (5, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_lines(documents(spark, [])).count() == 0
