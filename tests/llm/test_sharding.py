import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    row_counts,
    documents,
    normalize_and_sort,
    make_edge_case_documents,
    make_text,
)
from tillcast.llm import sharding
from tillcast.llm.sharding import assign_shards, pack_vectors, write_shards


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_pack_vectors_selects_shard_by_fit_and_capacity_alignment():
    free_capacity = np.array([[1.0, 0.1], [0.6, 0.9], [0.4, 5.0]])
    assert pack_vectors(np.array([[0.5, 0.5]]), free_capacity).tolist() == [1]
    assert pack_vectors(np.array([[0.5, 0.1]]), free_capacity).tolist() == [0]
    assert pack_vectors(np.array([[2.0, 2.0]]), free_capacity).tolist() == [0]


def test_balances_bytes_tokens_and_rows_despite_hot_key(spark, monkeypatch):
    monkeypatch.setattr(sharding, "LANE_GROUPS", 700)
    rng = random.Random(1)
    texts = [make_text(int(rng.lognormvariate(3, 1)), n % 1800) for n in range(1000)]
    texts += [f"{n % 800} " + "x" * (n % 800) for n in range(1000)] + [
        "hot text"
    ] * 1000
    sharded_df = assign_shards(documents(spark, enumerate(texts)), 4)
    assignments = sharded_df.select(
        "shard", "slot", "size", "n_tokens", "document.text"
    ).toPandas()
    loads = (
        assignments.assign(n_rows=1)
        .groupby("shard")[["size", "n_tokens", "n_rows"]]
        .sum()
    )
    assert len(assignments) == len(texts)
    assert (loads / loads.mean()).to_numpy() == pytest.approx(np.ones((4, 3)), abs=0.03)
    assert loads["size"].max() <= 1.002 * loads["size"].mean()
    shards_per_text = assignments.groupby("text")["shard"].nunique()
    assert list(shards_per_text[shards_per_text > 1].index) == ["hot text"]
    assert_contiguous_slots(assignments)


def test_assigns_and_writes_all_edge_case_rows(spark, tmp_path):
    docs = documents(spark, make_edge_case_documents())
    write_shards(assign_shards(docs, 16), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    sizes = [
        (doc_id, len(text.encode()) + 1)
        for doc_id, text in normalize_and_sort(make_edge_case_documents())
    ]
    assert row_counts(written_df, "doc_id", "size") == Counter(sizes)
    assert row_counts(written_df, "document.*") == row_counts(docs)
    assert_contiguous_slots(written_df.select("shard", "slot").toPandas())


def test_supports_custom_group_and_token_count_columns(spark):
    docs = documents(spark, [(n, make_text(10, n)) for n in range(200)]).withColumns(
        {
            "site": F.nullif(F.col("doc_id") % 40, F.lit(0)),
            "counted": F.expr("nullif(doc_id, 7)"),
        }
    )
    sharded_df = assign_shards(docs, 4, group_by="site", tokens="counted")
    totals_df = sharded_df.agg(
        F.count_distinct(F.struct("document.site", "shard")), F.sum("n_tokens")
    )
    assert tuple(totals_df.first()) == (40, sum(range(200)) - 7)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 16).count() == 0
