import numpy as np
import pytest

from tests.comparison import values
from tillcast.models.forecaster import ENCODED, with_encoded_features
from tillcast.models.learners import ROOT_PREDICTION_COL
from tillcast.models.recipes import ENCODED_FEATURE_ORDER
from tillcast.models.scrambling import UNPERMUTED, compute_permutation_squared_errors
from tillcast.plans.holdout import HOLDOUT
from tillcast.sources.tables import create_small_dataframe


def test_permutation_squared_errors_are_summed_into_one_row_per_batch(spark, run):
    holdout_df = with_encoded_features(
        run.split.rows(HOLDOUT), run.model.encoder
    ).where("row_id % 25 = 0")
    vectors = [features for (features,) in values(holdout_df, ENCODED)]
    pairs = [(3000.0, *pair) for pair in zip(vectors, reversed(vectors), strict=True)]
    paired_df = create_small_dataframe(
        spark, pairs, "actual double, own array<double>, donated array<double>"
    )
    (result,) = compute_permutation_squared_errors(
        paired_df.coalesce(1), run.ensemble
    ).collect()

    names = (*ENCODED_FEATURE_ORDER, UNPERMUTED)
    permuted_rows = [
        (i, original[:i] + permuted[i : i + 1] + original[i + 1 :])
        for i in range(len(names))
        for _, original, permuted in pairs
    ]
    variants = create_small_dataframe(
        spark, permuted_rows, f"variant int, {ENCODED} array<double>"
    )
    scored = np.array(
        values(run.model.predict_encoded(variants), "variant", ROOT_PREDICTION_COL)
    )
    squared_errors = (3000 - scored[:, 1].reshape(len(names), -1) ** 2) ** 2
    assert [result[name] for name in names] == pytest.approx(
        squared_errors.sum(axis=1), rel=1e-9
    )
    assert len(set(result)) > 2
