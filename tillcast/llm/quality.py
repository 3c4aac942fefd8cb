"""Classify text quality by comparing compressed sizes under two zstandard dictionaries.

Labelled examples are split into stratified folds. For each fold, one dictionary is trained on the
good examples of the other folds and one on the bad. Differences in compressed size are calibrated
on out-of-fold examples, and averaged over all dictionary pairs at scoring time.

The whole text is compressed in independent blocks. Otherwise a long text would soon act as its own
dictionary: the two sizes would converge, and it would look repetitive purely due to its length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tillcast.execution import make_task_function
from tillcast.llm.corpus import required_partitions, wrap_documents
from tillcast.llm.ragged import Ragged
from tillcast.sources.scratch import scratch_scope, stage

QUALITY_THRESHOLD = 0.7
COMPRESSION_LEVEL = 3
N_FOLDS = 3
DICTIONARY_BYTES = 110 << 10
BLOCK_BYTES = 1024

_MIN_DICTIONARY_BYTES = 4096
# Smoothing prior: treat each text as having this many extra neutral bytes that compress by half,
# so that a one-byte difference has little effect on a very short text.
_PRIOR_BYTES = 64
# Per-byte savings above this value are scaled logarithmically.
_SIGNIFICANT_SAVING = 0.01
_RIDGE = 0.01

DictionaryPair = tuple[bytes, bytes]


@dataclass(frozen=True)
class QualityClassifier:
    """A classifier made of (bad, good) dictionary pairs and logistic calibration weights."""

    dictionaries: tuple[DictionaryPair, ...]
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 12_000,
        max_bytes: int = 32 << 20,
    ) -> "QualityClassifier":
        """Train on at most ``max_examples`` untruncated texts totalling at most ``max_bytes``.

        ``labels`` has ``doc_id`` and ``quality``: 1 for good, 0 for bad. Other values, null ids
        and ids with conflicting labels are ignored. Examples are sampled by hash and deduplicated.
        With no examples, texts score 0.5; with only one class, scores are biased towards it.
        """
        sample = _sample_examples(docs, labels, max_examples, max_bytes)
        texts = [bytes(example["text"]) for example in sample]
        return cls.from_examples(
            texts, np.array([example["label"] for example in sample])
        )

    @classmethod
    def from_examples(
        cls, texts: Sequence[bytes], labels: np.ndarray
    ) -> "QualityClassifier":
        folds = np.empty(len(texts), int)
        folds[np.argsort(labels, kind="stable")] = np.arange(len(texts)) % N_FOLDS

        def select_texts(mask: np.ndarray) -> list[bytes]:
            return list(compress(texts, mask))

        dictionaries = []
        features = np.empty((len(texts), 3))
        for fold in range(N_FOLDS):
            texts_by_class = [
                select_texts((folds != fold) & (labels == label)) for label in (0, 1)
            ]
            # Use equal sizes so a larger vocabulary alone does not favour the majority class.
            dict_size = min(
                DICTIONARY_BYTES,
                *(sum(map(len, samples)) // 4 for samples in texts_by_class),
            )
            dictionaries.append(
                tuple(
                    _train_dictionary(samples, dict_size) for samples in texts_by_class
                )
            )
            features[folds == fold] = _compression_features(
                select_texts(folds == fold), dictionaries[-1:]
            )
        return cls(
            tuple(dictionaries), tuple(_fit_logistic_regression(features, labels))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and the original row as ``document`` for each input row.

        The score is the probability that the text is good. It is computed from the full text and
        depends on nothing else. Null and empty texts score 0.
        """
        score_fn = make_task_function(
            _score_texts, dictionaries=self.dictionaries, weights=self.weights
        )
        score_udf = F.arrow_udf(score_fn, "double")
        return wrap_documents(docs).select(
            "doc_id", score_udf("text").alias("score"), "document"
        )

    def keep(self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD) -> DataFrame:
        """Return the documents that score at least ``threshold``, with their columns unchanged."""
        return self.score(docs).where(F.col("score") >= threshold).select("document.*")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> list[Row]:
    """Collect the distinct labelled texts with the lowest hashes, up to the row and byte limits."""
    labels_by_doc = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
    consistent_labels = labels_by_doc.agg(F.avg("quality").alias("label")).where(
        F.col("label").isin(0, 1)
    )
    matched_labels = consistent_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    labelled_docs = wrap_documents(docs).join(F.broadcast(sampled_labels), "doc_id")
    examples = labelled_docs.select(
        F.xxhash64("text", "label").alias("draw"),
        F.octet_length("text").alias("size"),
        F.col("text").cast("binary").alias("text"),
        "label",
    )
    with scratch_scope():
        examples = stage(
            examples.where(F.col("size") <= max_bytes // N_FOLDS).distinct(), "examples"
        )
        candidates = examples.select("draw", "size").orderBy("draw").limit(max_examples)
        running_totals = candidates.withColumn(
            "so_far", F.sum("size").over(Window.orderBy("draw"))
        )
        hash_cutoff = (
            running_totals.where(F.col("so_far") <= max_bytes)
            .agg(F.max("draw"))
            .first()[0]
        )
        return sorted(examples.where(F.col("draw") <= F.lit(hash_cutoff)).collect())


def _score_texts(
    texts: pa.Array, dictionaries: Sequence[DictionaryPair], weights: Sequence[float]
) -> pa.Array:
    text_bytes = Ragged.of_column(texts)
    scores = _sigmoid(
        _compression_features(list(text_bytes.rows()), dictionaries) @ weights
    )
    return pa.array(np.where(text_bytes.lengths > 0, scores, 0.0))


def _split_into_blocks(text: bytes) -> list[bytes]:
    """Split a text into the fewest near-equal blocks of at most ``BLOCK_BYTES`` each."""
    block_size = required_partitions(
        len(text), required_partitions(len(text), BLOCK_BYTES)
    )
    return [
        text[start : start + block_size] for start in range(0, len(text), block_size)
    ]


def _train_dictionary(texts: Sequence[bytes], dict_size: int) -> bytes:
    """Train a dictionary, falling back to raw text when there is too little training data."""
    if dict_size < _MIN_DICTIONARY_BYTES:
        return b"".join(texts)[: 4 * dict_size]
    samples = [block for text in texts for block in _split_into_blocks(text)]
    return zstandard.train_dictionary(
        dict_size, samples, k=200, d=8, level=COMPRESSION_LEVEL
    ).as_bytes()


def _compressed_sizes(
    text_blocks: Sequence[list[bytes]], dictionary: bytes
) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL, dict_data=zstd_dict, write_dict_id=False
    )
    return np.array(
        [sum(map(len, map(compressor.compress, blocks))) for blocks in text_blocks],
        float,
    )


def _compression_features(
    texts: Sequence[bytes], dictionaries: Sequence[DictionaryPair]
) -> np.ndarray:
    """Compute features per text: intercept, per-byte saving of good over bad, and redundancy.

    A highly repetitive text compresses to almost nothing under any dictionary, so its saving is
    uninformative. Its compressed size without a dictionary lets the calibration detect that case.
    """
    lengths = np.array([len(text) for text in texts], float) + _PRIOR_BYTES
    text_blocks = [_split_into_blocks(text) for text in texts]
    savings = [
        _compressed_sizes(text_blocks, bad_dict)
        - _compressed_sizes(text_blocks, good_dict)
        for bad_dict, good_dict in dictionaries
    ]
    scaled_saving = np.arcsinh(np.mean(savings, axis=0) / lengths / _SIGNIFICANT_SAVING)
    redundancy = np.log(
        lengths / (_compressed_sizes(text_blocks, b"") + _PRIOR_BYTES / 2)
    )
    return np.column_stack([np.ones(len(texts)), scaled_saving, redundancy])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method with a line search."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + _RIDGE * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + _RIDGE * weights
        hessian = features.T * (probs * (1 - probs)) @ features + _RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights = min((weights - step / 2**halvings for halvings in range(6)), key=loss)
    return weights
