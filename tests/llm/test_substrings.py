import os
import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    row_counts,
    documents,
    normalize_and_sort,
    make_edge_case_documents,
    make_text,
)
from tillcast.llm import frequencies, substrings
from tillcast.llm.substrings import remove_repeated_substrings
from tillcast.llm.suffix_runs import front_code, merge_runs


def brute_force(rows, width):
    seen = set()
    for doc_id, text in normalize_and_sort(rows):
        content = text.encode()
        removed = [False] * len(content)
        for start in range(len(content) - width + 1):
            if content[start : start + width] in seen:
                removed[start : start + width] = [True] * width
            seen.add(content[start : start + width])
        groups = groupby(range(len(content)), removed.__getitem__)
        runs = [list(run) for is_removed, run in groups if is_removed]
        deduplicated = bytes(
            byte for byte, is_removed in zip(content, removed) if not is_removed
        )
        yield doc_id, len(content), deduplicated, tuple(
            (run[0], run[-1] + 1) for run in runs
        )


def make_overlapping_documents(count, seed):
    """Build documents from overlapping slices of one passage to vary the match boundaries."""
    rng = random.Random(seed)
    passage = make_text(150, seed)

    def random_slice():
        start = rng.randrange(len(passage))
        return passage[start : start + rng.randint(60, 260)] + make_text(
            rng.randint(0, 5), start
        )

    return [
        (doc_id, "".join(random_slice() for _ in range(4))) for doc_id in range(count)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab\x00", max_size=6).map(str.encode), max_size=8), max_size=7
    )
)
def test_loser_tree_merge_returns_sorted_order_and_lcp_lengths(runs):
    iterators = [iter(sorted(run)) for run in runs]
    merged = list(merge_runs([front_code(sorted(run)) for run in runs]))
    strings = [next(iterators[run]) for run, _ in merged]
    assert strings == sorted(string for run in runs for string in run)
    adjacent_pairs = zip([b"", *strings], strings)
    assert [lcp for _, lcp in merged] == [
        len(os.path.commonprefix(p)) for p in adjacent_pairs
    ]


@pytest.mark.parametrize("part_anchors", [2000, 5], ids=["plain", "hot anchors"])
def test_matches_brute_force(spark, monkeypatch, part_anchors):
    monkeypatch.setattr(substrings, "PART_ANCHORS", part_anchors)
    monkeypatch.setattr(frequencies, "BUCKET_FINGERPRINTS", 1000)
    digits = "".join(map(str, range(100, 200)))
    rows = [
        *make_overlapping_documents(120, seed=1),
        (200, "a" * 100),
        (201, "b" * 101),
        (202, "abc" * 500),
        (203, digits),
        (204, f"<{digits[:99]}>{digits[150:250]}>"),
        (205, digits[20:70]),
        (206, digits[70:140]),
    ]
    rows += make_edge_case_documents() if part_anchors > 5 else []
    result = remove_repeated_substrings(documents(spark, rows))
    assert row_counts(result) == Counter(brute_force(rows, 100))


def test_short_windows_with_small_alphabet(spark):
    rng = random.Random(2)
    rows = [
        (n, "".join(rng.choices("a\x00", k=rng.randrange(400)))) for n in range(100)
    ]
    result = remove_repeated_substrings(documents(spark, rows), min_bytes=19)
    assert row_counts(result) == Counter(brute_force(rows, 19))


def test_result_is_unchanged_after_shuffle_output_loss(spark):
    result = remove_repeated_substrings(
        documents(spark, make_overlapping_documents(40, seed=3))
    )
    expected = sorted(result.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result.collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0
