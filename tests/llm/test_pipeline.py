import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.test_quality import example, junk
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    row_counts,
    documents,
    make_edge_case_documents,
    make_paragraphs,
    make_text,
)
from tillcast.sources.scratch import stage

BENCHMARK_ITEM = make_text(30, "item")
INJECTED_DOCUMENTS = {
    1000: junk(3000),
    1001: make_paragraphs(6, "shared"),
    1002: make_paragraphs(6, "shared"),
    1003: make_paragraphs(6, "own") + "\n" + make_paragraphs(3, "shared"),
    1004: make_text(120, "near"),
    1005: make_text(120, "near") + " kalo",
    1006: f"{make_text(100, 'leak')} {BENCHMARK_ITEM}",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    examples = list(map(example, range(600)))
    examples += [(doc_id, make_paragraphs(6, doc_id), 1) for doc_id in range(600, 800)]
    ids, texts = zip(
        *(example[:2] for example in examples),
        *INJECTED_DOCUMENTS.items(),
        *make_edge_case_documents(),
    )
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": pa.nulls(len(ids), pa.string()),
            "n_chars": pa.nulls(len(ids), pa.int64()),
            **{name: [name] * len(ids) for name in CONFLICTING_COLUMNS},
        },
        "labels": {
            "doc_id": ids[: len(examples)],
            "quality": [label for *_, label in examples],
        },
        "benchmark": {"item_id": [1], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_its_injected_documents(spark, folder, monkeypatch):
    stage_inputs = []

    def record_inputs(stage_fn):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(docs.collect())
            return stage_fn(spark, docs, sf_dir)

        return wrapper

    stages = [
        (name, record_inputs(stage_fn)) for name, stage_fn in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_df = corpus_pipeline.run(spark, folder)

    ids = [{row["doc_id"] for row in rows} for rows in stage_inputs]
    dropped_ids = [
        (before - after) & set(INJECTED_DOCUMENTS)
        for before, after in zip(ids, ids[1:])
    ]
    assert dropped_ids == [{1000}, {1002}, {1005}, {1006}]
    assert {doc_id for doc_id in range(800) if doc_id % 4 or doc_id >= 600} <= ids[-1]
    assert len({tuple(rows[0].asDict()) for rows in stage_inputs}) == 1
    [deduped_row] = (row for row in stage_inputs[-1] if row["doc_id"] == 1003)
    assert (deduped_row["text"], deduped_row["key"]) == (
        make_paragraphs(6, "own"),
        "key",
    )
    assert deduped_row["n_chars"] == len(deduped_row["text"])
    assert set(row_counts(packed_df, "doc_id")) == {(doc_id,) for doc_id in ids[-1]}
    assert packed_df.where("octet_length(ids) != 4 * length").isEmpty()


def test_deduplicate_lines_removes_single_repeated_paragraph(spark, folder):
    paragraph = make_text(60, "paragraph")
    docs = documents(spark, [(1, paragraph), (2, paragraph), (3, f"own\n{paragraph}")])
    deduped_df = corpus_pipeline.deduplicate_lines(spark, docs, folder)
    assert row_counts(deduped_df, "doc_id", "text") == {
        (1, paragraph): 1,
        (3, "own"): 1,
    }


def test_every_stage_handles_empty_input(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage_fn in corpus_pipeline.STAGES:
        docs = stage(stage_fn(spark, docs, folder), name)
        assert docs.count() == 0
