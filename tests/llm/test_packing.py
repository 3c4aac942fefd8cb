import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import (
    documents,
    normalize_and_sort,
    make_edge_case_documents,
    make_text,
)
from tillcast.llm.packing import pack_documents
from tillcast.llm.patterns import (
    best_fit_decreasing,
    fit_repeats,
    find_exact_fit_patterns,
    plan_patterns,
)
from tillcast.llm.tokens import TOKEN, Encoding


def count_sequences(plan):
    return sum(pattern.repeats for pattern in plan)


@settings(deadline=None, max_examples=40)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=24))
def test_plan_packs_each_piece_exactly_once_within_capacity(counts):
    packed_counts = np.zeros(len(counts) + 1, np.int64)
    for pattern in plan_patterns(np.array([0, *counts])):
        assert (
            0 < sum(length * n for length, n in pattern.copies.items()) <= len(counts)
        )
        for length, n in pattern.copies.items():
            packed_counts[length] += n * pattern.repeats
    assert packed_counts.tolist() == [0, *counts]


def test_least_squares_finds_the_perfect_packing_that_best_fit_misses():
    histogram = np.bincount([51, 26, 23] * 600 + [44, 29, 27] * 300, minlength=101)
    patterns = find_exact_fit_patterns(histogram)
    assert patterns.tolist() == [[44, 29, 27], [51, 26, 23]]
    assert fit_repeats(patterns, histogram) == pytest.approx([300, 600])
    assert (
        count_sequences(plan_patterns(histogram))
        == 900
        < count_sequences(best_fit_decreasing(histogram))
    )


def test_plan_is_near_optimal_for_lognormal_lengths():
    lengths = np.random.default_rng(1).lognormal(5, 1, 50_000).astype(int) % 512 + 1
    assert (
        count_sequences(plan_patterns(np.bincount(lengths)))
        <= 1.002 * lengths.sum() / 512
    )


def test_sequences_contain_all_documents_without_gaps(spark, byte_tokenizer):
    capacity = 128
    rng = random.Random(1)
    rows = [
        (n, make_text(rng.randrange(90), n)) for n in range(300)
    ] + make_edge_case_documents()
    rows += [(300, " a" * (capacity - 1)), (301, " a" * capacity)]
    encoding = Encoding.load(spark, byte_tokenizer, end_id=0)
    packing = pack_documents(documents(spark, rows), encoding, capacity)
    sequences = {row["sequence_id"]: row for row in packing.sequences().collect()}
    pieces = (
        packing.pieces.join(packing.places, ["key", "piece"])
        .orderBy("key", "piece")
        .collect()
    )

    unpacked = defaultdict(list)
    for piece in pieces:
        assert piece["start"] == len(unpacked[piece["key"], piece["doc_id"]])
        assert piece["piece"] == 0 or piece["length"] == capacity
        ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], TOKEN)[
            piece["offset"] :
        ]
        unpacked[piece["key"], piece["doc_id"]] += ids[: piece["length"]].tolist()
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    expected = [
        (doc_id, tokenizer.encode(text).ids + [0])
        for doc_id, text in normalize_and_sort(rows)
    ]
    assert [(doc_id, ids) for (_, doc_id), ids in unpacked.items()] == expected

    lengths = [
        len(sequences[sequence_id]["ids"]) // 4 for sequence_id in range(len(sequences))
    ]
    assert sum(lengths) == sum(len(ids) for _, ids in expected)
    assert max(lengths) == capacity
    assert len(lengths) <= 1.01 * sum(lengths) / capacity
    piece_counts = Counter(piece["doc_id"] for piece in pieces)
    assert (piece_counts[300], piece_counts[301]) == (1, 2)


def test_empty_input_returns_no_sequences(spark, byte_tokenizer):
    packing = pack_documents(
        documents(spark, []), Encoding.load(spark, byte_tokenizer, 0)
    )
    assert packing.sequences().count() == 0
