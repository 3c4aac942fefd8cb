"""Check the predefined queries on the shared tables against SQL or brute-force references."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_same_table, run_sql
from tests.llm import test_jaccard, test_lines, test_secret_scan, test_substrings
from tests.llm.texts import row_counts
from tillcast.llm import queries, queries_sql
from tillcast.llm.quality import QualityClassifier
from tillcast.llm.secret_scan import BASE_RULES
from tillcast.llm.tokens import TOKEN


@pytest.fixture(scope="module")
def rows(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    return sorted(zip(*table.to_pydict().values()))


def token_ids(rows, tokenizer_file, end_id):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    for doc_id, text in rows:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        yield doc_id, np.array([*ids, end_id], TOKEN)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS_SQL),
        (queries.benchmark_leaks, queries_sql.BENCHMARK_LEAKS_SQL),
    ],
    ids=["nearest vectors", "benchmark leaks"],
)
def test_matches_reference_sql(spark, data_dir, query, sql):
    expected = run_sql(sql, data_dir)
    assert len(expected)
    assert_same_table(query(spark, data_dir), expected)


def test_secret_spans(spark, data_dir, rows):
    expected = []
    for doc_id, spans in test_secret_scan.brute_force(rows, BASE_RULES):
        spans_str = ",".join(":".join(map(str, span)) for span in spans)
        counts = [spans_str.count(rule.kind) for rule in BASE_RULES]
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans_str.encode()).hexdigest(), spans_str)
        )
    assert row_counts(queries.secret_spans(spark, data_dir)) == Counter(expected)


def test_quality_scores_excludes_held_out_labels_from_training(
    spark, data_dir, rows, monkeypatch
):
    train_ids = set()
    original_fit = QualityClassifier.fit

    def fit_spy(docs, labels):
        train_ids.update(row["doc_id"] for row in labels.collect())
        return original_fit(docs, labels)

    monkeypatch.setattr(QualityClassifier, "fit", fit_spy)
    scores = queries.quality_scores(spark, data_dir).collect()
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert len(scores) == len(rows)
    assert {row["doc_id"] for row in scores if row["held_out"]} == held_out_ids
    assert train_ids and not train_ids & held_out_ids
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in scores)


def test_near_duplicate_components(spark, data_dir, rows):
    assert row_counts(
        queries.near_duplicate_components(spark, data_dir)
    ) == test_jaccard.brute_force(rows)


def test_repeated_substrings(spark, data_dir, rows):
    assert row_counts(queries.repeated_substrings(spark, data_dir)) == Counter(
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, deduped, spans in test_substrings.brute_force(rows, 100)
    )


def test_repeated_lines(spark, data_dir, rows):
    assert row_counts(queries.repeated_lines(spark, data_dir)) == Counter(
        (doc_id, len(removed), ",".join(map(str, removed)), deduped_text)
        for doc_id, deduped_text, removed in test_lines.brute_force(rows, 3)
    )


def test_balanced_shards(spark, data_dir, rows):
    shards_df = queries.balanced_shards(spark, data_dir)
    assert row_counts(
        shards_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in rows
    )
    sizes = [size for _, size in shards_df.groupBy("shard").sum("size").collect()]
    assert len(sizes) == 16 and max(sizes) <= 1.02 * min(sizes)


def test_packed_sequences(spark, data_dir, rows):
    expected = []
    for doc_id, ids in token_ids(rows, "byte_bpe_50k.json", end_id=0):
        starts = sorted({0, *range(len(ids) % 2048, len(ids), 2048)})
        for i, piece in enumerate(np.split(ids, starts[1:])):
            expected.append((doc_id, i, starts[i], len(piece), zlib.crc32(piece)))
    packed_rows = queries.packed_sequences(spark, data_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == expected
    n_tokens = sum(row["length"] for row in packed_rows)
    assert len({row["sequence_id"] for row in packed_rows}) <= n_tokens // 2048 + 2


def test_stored_token_ids(spark, data_dir, rows):
    expected, start = [], 0
    for doc_id, ids in token_ids(rows, "word_bpe_49k.json", end_id=1):
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert row_counts(queries.stored_token_ids(spark, data_dir)) == Counter(expected)
