"""Squared errors of a tree model for permutation feature importance."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.execution import make_task_function
from tillcast.models.recipes import ENCODED_FEATURE_ORDER
from tillcast.models.trees import Ensemble, as_matrix

UNPERMUTED = "unscrambled"

_VARIANTS = (*ENCODED_FEATURE_ORDER, UNPERMUTED)


def compute_permutation_squared_errors(
    paired_df: DataFrame, ensemble: Ensemble
) -> DataFrame:
    """Return sums of squared errors on the sales scale, one row per batch of ``paired_df``.

    Input rows hold ``actual`` sales and two encoded feature arrays. Each feature's output column
    is scored with that feature from ``donated`` and the rest from ``own``. The ``UNPERMUTED``
    baseline takes all features from ``own``.
    """
    schema = ", ".join(f"{name} double" for name in _VARIANTS)
    score_fn = make_task_function(_score_batches, ensemble=ensemble)
    return paired_df.select("actual", "own", "donated").mapInArrow(score_fn, schema)


def _score_batches(
    batches: Iterator[pa.RecordBatch], ensemble: Ensemble
) -> Iterator[pa.RecordBatch]:
    split_features = np.unique(ensemble.input[ensemble.left != ensemble.right])
    for batch in filter(len, batches):
        original = as_matrix(batch["own"])
        shuffled = as_matrix(batch["donated"])
        predictions = np.tile(ensemble.predict(original), (len(_VARIANTS), 1))
        # A prediction can only change if a feature used in a split gets a different value.
        for feature_index in split_features:
            changed_rows = np.flatnonzero(
                original[:, feature_index] != shuffled[:, feature_index]
            )
            permuted = original[changed_rows]
            permuted[:, feature_index] = shuffled[changed_rows, feature_index]
            predictions[feature_index, changed_rows] = ensemble.predict(permuted)
        squared_errors = (batch["actual"].to_numpy() - predictions**2) ** 2
        yield pa.record_batch(
            list(squared_errors.sum(axis=1, keepdims=True)), names=list(_VARIANTS)
        )
