"""Tests for saved-run behavior specific to large datasets."""

import math

import numpy as np
from pyspark.sql import functions as F

from tests.comparison import assert_same_table, get_physical_plan, values
from tillcast.models import forecaster
from tillcast.operators.splits import validation_fold
from tillcast.plans.holdout import HOLDOUT, TRAIN
from tillcast.plans.training import load_run
from tillcast.queries import inputs


def test_large_split_is_sorted_by_fold_within_files(spark, data_dir, run, monkeypatch):
    monkeypatch.setattr(forecaster, "MLLIB_ROWS", 0)
    split = inputs.create_split(spark, data_dir)
    assert_same_table(split.rows(), run.split.rows())
    fold = F.coalesce(validation_fold(split.training.expanding_folds(3)), F.lit(0))
    folds_pdf = (
        split.rows(TRAIN).select("_metadata.file_path", fold.alias("fold")).toPandas()
    )
    assert folds_pdf.groupby("file_path")["fold"].is_monotonic_increasing.all()


def test_large_run_predictions_match_mllib_without_vector_udf(spark, run, monkeypatch):
    def inject_values(name, replacements, period):
        return F.when(
            F.col("row_id") % period >= len(replacements), F.col(name)
        ).otherwise(F.get(F.lit(replacements), F.col("row_id") % period))

    missing = [None, math.nan, math.inf, -math.inf]
    overrides = {
        c: inject_values(c, missing, 11) for c in ("rolling_7", "lag1", "promo_open")
    }
    overrides |= {
        c: inject_values(c, [None, "new"], 7) for c in ("state_holiday", "store_type")
    }
    overrides["is_open"] = inject_values("is_open", [None], 13)
    holdout_df = run.split.rows(HOLDOUT).withColumns(overrides)
    expected = run.model.predict(holdout_df, "root")
    monkeypatch.setattr(forecaster, "MLLIB_ROWS", 0)
    actual = load_run(spark, run.root, run.name).model.predict(holdout_df, "root")
    assert "UDF" not in get_physical_plan(actual)
    assert actual.dtypes == expected.dtypes
    np.testing.assert_allclose(
        *(values(df, "row_id", "root") for df in (actual, expected)), 1e-11
    )
