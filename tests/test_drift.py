"""Tests for feature drift between uploaded data and training data."""

import math

from tests.sample_data import make_df
from tillcast.cli import main
from tillcast.plans.drift import compute_input_drift
from tillcast.schemas import SCORING_FILE


def drift(spark, train_rows, upload_rows):
    dfs = (make_df(spark, SCORING_FILE, rows) for rows in (train_rows, upload_rows))
    return {
        name: tuple(metrics) for name, *metrics in compute_input_drift(*dfs).collect()
    }


def test_missing_values_only_affect_missing_rates(spark):
    train_rows = [{"lag1": value, "promo": 1} for value in (0.0, 2.0, 2.0, 4.0, None)]
    upload_rows = [
        {"lag1": value, "lag7": 5.0}
        for value in (-1.0, -0.0, 4.0, 9.0, math.nan, math.inf, -math.inf, None)
    ]
    metrics = drift(spark, train_rows, upload_rows)
    assert len(metrics) == 20
    assert metrics["lag1"] == (0.2, 0.5, 0.0, 4.0, 2, 0.25)
    assert metrics["lag7"] == (1.0, 0.0, None, None, 0, None)
    assert metrics["promo"] == (0.0, 1.0, 1.0, 1.0, 0, None)


def test_drift_command_compares_uploads_with_saved_run(run, data_dir, capsys):
    assert (
        main(["drift", "--runs", run.root, "--rows", f"{data_dir}/upload_rows.parquet"])
        == 0
    )
    assert "rolling_7" in capsys.readouterr().out
