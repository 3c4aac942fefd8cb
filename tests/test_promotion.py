"""Tests for model retraining and promotion."""

import json
import math
from unittest.mock import patch

import pytest

from tests.comparison import values
from tests.sample_data import day, make_df, make_timestamp, report, write_tables
from tillcast.cli import main
from tillcast.plans import promotion
from tillcast.plans.training import list_runs, load_run
from tillcast.queries.common_sql import CLEANED_CTE
from tillcast.queries.corrections_sql import MERGE_DAY_UPDATES_SQL
from tillcast.schemas import DAY_UPDATES, STORE_DAYS, STORES
from tillcast.settings import Settings
from tillcast.sources.commits import CommitLog

STUMP_SETTINGS = Settings(parameters={"trees": 1, "max_depth": 1})


def make_corrected_tables(corrected_sales):
    """Build tables with ten days of sales at 900 and updates from a day-to-sales mapping."""
    return {
        "store_days": [report(n, 1, n, 900) for n in range(1, 11)],
        "day_updates": [
            {**report(n, 1, n, sales), "update_id": n, "updated_at": make_timestamp(99)}
            for n, sales in corrected_sales.items()
        ],
        "stores": [{"store": 1}],
    }


def run_promotion(spark, root, corrected_sales):
    tables = make_corrected_tables(corrected_sales)
    dfs = [
        make_df(spark, spec, tables[spec.name])
        for spec in (STORE_DAYS, DAY_UPDATES, STORES)
    ]
    return values(promotion.retrain_and_promote(*dfs, str(root), STUMP_SETTINGS))


def test_better_model_is_promoted_only_when_job_succeeds(spark, tmp_path):
    corrected_sales = dict.fromkeys(range(1, 16), 1600)
    with patch.object(promotion, "write_table", side_effect=OSError), pytest.raises(
        OSError
    ):
        run_promotion(spark, tmp_path, corrected_sales)
    (current,) = list_runs(spark, tmp_path)
    assert current.split.training.last == day(8)

    assert run_promotion(spark, tmp_path, corrected_sales) == [
        ("current", 8, day(8), 3, 700.0, 0.0, False),
        ("retrained", 12, day(12), 3, 0.0, 0.0, True),
    ]
    serving = load_run(spark, tmp_path)
    predictions_df = serving.model.predict(serving.split.rows())
    assert values(predictions_df, "root_prediction") == [(40.0,)] * 15
    assert load_run(spark, tmp_path, current.name).parameters == serving.parameters
    metadata = CommitLog(spark, f"{tmp_path}/comparisons").find().details
    assert metadata == {
        "current": current.name,
        "retrained": serving.name,
        "winner": "retrained",
    }


def test_current_model_is_retained_on_tie_or_without_unseen_dates(spark, tmp_path):
    rmse = pytest.approx(math.sqrt(700**2 / 2))
    assert run_promotion(spark, tmp_path, {10: 1600}) == [
        ("current", 8, day(8), 2, rmse, rmse, True),
        ("retrained", 8, day(8), 2, rmse, rmse, False),
    ]
    assert run_promotion(spark, tmp_path, {9: None, 10: None}) == [
        ("current", 8, day(8), 0, None, None, True),
        ("retrained", 6, day(6), 0, None, None, False),
    ]
    assert len(list_runs(spark, tmp_path)) == 1
    assert len(list_runs(spark, f"{tmp_path}/candidates")) == 2


def test_retrain_command_reruns_hyperparameter_search_of_serving_model(spark, tmp_path):
    write_tables(tmp_path, make_corrected_tables(dict.fromkeys(range(1, 16), 1600)))
    search = {"method": "grid", "folds": 1, "space": {"trees": [1], "max_depth": [1]}}
    (tmp_path / "settings.json").write_text(json.dumps({"search": search}))
    command = (
        "--settings ~/settings.json retrain --runs ~/runs --history ~/store_days.parquet "
        "--updates ~/day_updates.parquet --stores ~/stores.parquet"
    )
    assert main(command.replace("~", str(tmp_path)).split()) == 0
    serving = load_run(spark, f"{tmp_path}/runs")
    assert (serving.split.training.last, serving.search_scores().count()) == (
        day(12),
        1,
    )
