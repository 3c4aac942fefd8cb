import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.texts import (
    row_counts,
    documents,
    normalize_and_sort,
    make_edge_case_documents,
    make_text,
    words,
)
from tillcast.llm import components, frequencies, jaccard
from tillcast.llm.components import connected_components
from tillcast.llm.jaccard import (
    SimilarityRule,
    optimal_match_count,
    drop_near_duplicates,
    near_copy_groups,
)
from tillcast.sources.tables import create_small_dataframe


def shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def min_reachable_labels(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force(rows, percent=75, width=5):
    ids, shingle_sets = zip(
        *((doc_id, shingles(text, width)) for doc_id, text in normalize_and_sort(rows))
    )
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]
    labels = min_reachable_labels(range(len(ids)), edges)
    return Counter(
        (ids[node], len(shingle_sets[node]), ids[label])
        for node, label in labels.items()
    )


def make_near_duplicates(n_docs, seed):
    """Generate clusters of texts by slightly editing earlier ones, many near the threshold."""
    rng = random.Random(seed)
    texts = [words(rng.randint(20, 150), (seed, cluster)) for cluster in range(6)]
    while len(texts) < n_docs:
        tokens = list(rng.choice(texts))
        for _ in range(rng.randint(0, 4)):
            start = rng.randrange(len(tokens))
            tokens[start : start + rng.randint(0, 3)] = words(
                rng.randint(1, 2), rng.random()
            )
        texts.append(tokens)
    return list(zip(rng.sample(range(n_docs), n_docs), map(" ".join, texts)))


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(frequencies, "BUCKET_FINGERPRINTS", 5000)
    rows = [
        *make_near_duplicates(250, seed=1),
        *make_edge_case_documents(),
        (300, "a b c d e f g h"),
        (301, "A\tb  c\nd e f g"),
        (302, "b c d e f g"),
        (303, "two words"),
        (304, " TWO\vwords "),
        (305, "two words two"),
        (306, "É"),
        (307, "é"),
    ]
    assert row_counts(near_copy_groups(documents(spark, rows))) == brute_force(rows)


def test_matches_brute_force_when_all_shingles_are_frequent(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)]
    rows = [
        (n, " ".join(rng.sample(vocabulary, rng.randint(3, 22)))) for n in range(250)
    ]
    result_df = near_copy_groups(
        documents(spark, rows), SimilarityRule(0.58, shingle_words=1)
    )
    assert row_counts(result_df) == brute_force(rows, percent=58, width=1)


@pytest.fixture
def verified(monkeypatch):
    """Record the number of candidate pairs passed to each verification call."""
    pair_counts = []
    original_verify = jaccard._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    return pair_counts


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, verified):
    rows = [
        (doc_id, f"{make_text(80, 'hot')} edit{doc_id % 500}") for doc_id in range(1000)
    ]
    near_misses = [
        (n, f"{make_text(80, 'hot')} {make_text(26, n)}") for n in range(1000, 1300)
    ]
    docs = documents(spark, rows + near_misses)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.schema.simpleString() == docs.schema.simpleString()
    assert row_counts(deduped_df, "doc_id", "key") == {
        (n, "key"): 1 for n in (0, *range(1000, 1300))
    }
    assert sum(verified) < 1000


def test_long_text_quoting_a_group_is_not_chosen_as_its_representative(spark, verified):
    rows = [(n, f"{make_text(80, n < 100)} edit{n}") for n in range(300)]
    rows.append((-1, f"{make_text(80, True)} {make_text(80, False)}"))
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert set(row_counts(deduped_df, "doc_id")) == {(-1,), (0,), (100,)}
    assert sum(verified) < 600


def test_empty_input_returns_no_rows(spark):
    assert near_copy_groups(documents(spark, [])).count() == 0


def test_prefix_extends_over_rare_shingles_but_not_frequent_ones():
    rare_counts = np.ones(100)
    assert (
        optimal_match_count(rare_counts, shortest=25, size=100) == jaccard.MAX_MATCHES
    )
    assert (
        optimal_match_count(
            np.append(rare_counts[:27], [10_000] * 73), shortest=25, size=100
        )
        == 3
    )
    assert optimal_match_count(rare_counts[:1], shortest=1, size=1) == 1


def test_connected_components_on_graph_exceeding_task_edge_limit(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_LINKS", 120)
    nodes = random.Random(4).sample(range(-200, 400), 500)
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((nodes[300], leaf) for leaf in nodes[301:480]),
    ]
    edges += zip(nodes[480::2], nodes[481::2])
    result_df = connected_components(
        create_small_dataframe(spark, edges, "key long, other long")
    )
    assert row_counts(result_df) == Counter(min_reachable_labels(nodes, edges).items())


def test_small_graph_is_partitioned_across_tasks(spark, monkeypatch):
    original_resolve = components._resolve

    def resolve_with_limit(batches):
        batches = list(batches)
        if sum(map(len, batches)) > 200:
            raise ValueError("one task got most of the links")
        return original_resolve(batches)

    monkeypatch.setattr(components, "_resolve", resolve_with_limit)
    edges = [(leaf, 200) for leaf in range(400)]
    result_df = connected_components(
        create_small_dataframe(spark, edges, "key long, other long")
    )
    assert row_counts(result_df) == {(node, 0): 1 for node in range(400)}


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityRule(threshold=75)
