import numpy as np
import pytest

from tests.llm.texts import (
    row_counts,
    documents,
    make_edge_case_documents,
    make_text,
    words,
)
from tillcast.llm.quality import QualityClassifier, _compression_features
from tillcast.sources.tables import create_small_dataframe


def junk(number):
    """Generate synthetic low-quality text: a navigation menu, symbol noise or a repeated word."""
    tokens = words(60 + number % 90, number)
    return (
        " | ".join(tokens),
        "### $$$ ".join(tokens),
        " ".join(tokens[:1] * len(tokens)),
    )[number % 3]


def example(number):
    is_clean = number % 4 > 0
    return (
        number,
        make_text(60 + number % 90, number) if is_clean else junk(number),
        int(is_clean),
    )


def make_labels_df(spark, labels):
    return create_small_dataframe(spark, labels, "doc_id long, quality int")


@pytest.fixture(scope="module")
def classifier(spark):
    examples = list(map(example, range(600)))
    rows = [(doc_id, text) for doc_id, text, _ in examples] + make_edge_case_documents()
    labels = [(doc_id, label) for doc_id, _, label in examples]
    labels += [
        (None, 1),
        (-1, 0),
        (-2, None),
        (-3, 7),
        (-5, 1),
        (-5, 1),
        (-6, 0),
        (-6, 1),
    ]
    return QualityClassifier.fit(documents(spark, rows), make_labels_df(spark, labels))


def test_scores_of_unseen_texts_are_accurate_and_calibrated(spark, classifier):
    examples = list(map(example, range(1000, 1400)))
    scored_df = classifier.score(
        documents(spark, [example[:2] for example in examples])
    )
    scores = np.array([row["score"] for row in scored_df.orderBy("doc_id").collect()])
    labels = np.array([example[2] for example in examples])
    assert np.mean((scores >= 0.7) == labels) >= 0.98
    assert np.mean((scores - labels) ** 2) <= 0.02


def test_scores_every_edge_case_row_based_only_on_text(spark, classifier):
    scored_rows = classifier.score(
        documents(spark, make_edge_case_documents())
    ).collect()
    assert len(scored_rows) == len(make_edge_case_documents())
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    texts = [row["document"]["text"] or "" for row in scored_rows]
    assert len({(text, row["score"]) for text, row in zip(texts, scored_rows)}) == len(
        set(texts)
    )
    assert {row["score"] for text, row in zip(texts, scored_rows) if not text} == {0}


def test_repetition_feature_is_not_inflated_for_short_text():
    texts = [text.encode() for text in (make_text(1, 0), make_text(100, 0), junk(2))]
    short, long, repetitive = _compression_features(texts, [(b"", b"")])[:, -1]
    assert short < long < repetitive


def test_repetition_feature_is_not_inflated_for_long_text():
    texts = [make_text(n_words, 0).encode() for n_words in (2_000, 100_000)]
    medium, long = _compression_features(texts, [(b"", b"")])[:, -1]
    assert long == pytest.approx(medium, abs=0.03)


def test_long_document_is_scored_on_its_full_text(spark, classifier):
    mostly_junk = " ".join([make_text(500, "start"), *map(junk, range(3000, 3300))])
    docs = documents(spark, [(1, make_text(100_000, "long")), (2, mostly_junk)])
    assert row_counts(classifier.keep(docs), "doc_id") == {(1,): 1}


def test_filtering_preserves_input_columns(spark, classifier):
    docs = documents(spark, [(1, make_text(100, "new")), (2, junk(2001))])
    assert row_counts(classifier.keep(docs)) == row_counts(docs.where("doc_id = 1"))
    assert classifier.keep(documents(spark, [])).count() == 0


@pytest.mark.parametrize("bound", [{"max_examples": 20}, {"max_bytes": 20_000}])
def test_training_sample_respects_limits_without_truncating_texts(
    spark, monkeypatch, bound
):
    monkeypatch.setattr(QualityClassifier, "from_examples", lambda texts, labels: texts)
    rows = [(doc_id, f"{doc_id:1000}") for doc_id in range(100)]
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(100)])
    sample = QualityClassifier.fit(documents(spark, rows), labels_df, **bound)
    assert list(map(len, sample)) == [1000] * 20


@pytest.mark.parametrize(("labels", "lean"), [([], 0), ([(1, 1)], 1), ([(1, 0)], -1)])
def test_score_is_biased_toward_observed_class_when_a_class_is_missing(
    spark, labels, lean
):
    docs = documents(spark, [(1, make_text(50, 1))])
    score = (
        QualityClassifier.fit(docs, make_labels_df(spark, labels))
        .score(docs)
        .first()["score"]
    )
    assert np.sign(score - 0.5) == lean
