"""Tests for scoring and forecasting. All CSV inputs, including malformed ones, are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_table, values
from tests.options import SMALL_MODEL_SETTINGS, TWO_TREE_SETTINGS
from tests.sample_data import make_df
from tillcast.operators.cleaning import clean
from tillcast.queries import inputs, streams
from tillcast.queries import scoring as queries
from tillcast.schemas import (
    CSV_FILES,
    CSV_HEADERS,
    FUTURE_DAYS,
    LAG_INPUTS,
    SCORING_FILE,
    UPLOAD_ROWS,
    UPLOADS,
)
from tillcast.sources.tables import read_table

OPEN_DAY = {
    "store": 2,
    "is_open": 1,
    "promo": 1,
    "store_type": "new",
    "rolling_7": 8000.0,
}
CLOSED_DAY = {"is_open": 0}


def make_csv_body(columns, *rows):
    lines = [[CSV_HEADERS[name] for name in columns]]
    lines += [[str(row.get(name, "NA")) for name in columns] for row in rows]
    return "\n".join(map(",".join, lines))


def assert_low_sales_on_closed_days(df):
    medians = dict(df.groupBy("is_open").agg(F.median("prediction")).collect())
    assert medians[0] < medians[1] / 5


def test_nan_and_null_features_give_same_prediction(spark, run):
    nan_values = dict.fromkeys(
        [*LAG_INPUTS, "competition_open", "competition_distance"], math.nan
    )
    df = make_df(spark, SCORING_FILE, [{"is_open": 1}, {"is_open": 1, **nan_values}])
    with_nulls, with_nans = (
        row.root_prediction for row in run.model.predict(df).collect()
    )
    assert with_nulls == with_nans


def test_predict_raises_on_missing_columns(spark, run):
    with pytest.raises(ValueError, match="lacks required columns: lag7"):
        run.model.predict(make_df(spark, SCORING_FILE, []).drop("lag7"))


def test_previews_are_generated_for_all_preview_requests(spark, data_dir):
    requests_df = read_table(spark, data_dir, UPLOADS).where("requested = 'preview'")
    input_df = read_table(spark, data_dir, UPLOAD_ROWS).join(requests_df, "upload_id")
    previews_df = queries.preview_upload_predictions(
        spark, data_dir, SMALL_MODEL_SETTINGS
    )
    assert values(previews_df.groupBy("upload_id", "total_predictions").count()) == [
        (upload_id, n, min(n, 20))
        for upload_id, n in values(input_df.groupBy("upload_id").count())
    ]


def test_csv_preview_returns_first_rows_and_records_rejected_files(
    spark, data_dir, tmp_path
):
    scored_df = queries.score_csv_files(spark, data_dir, SMALL_MODEL_SETTINGS)
    row_counts = dict(scored_df.groupBy("file_id").count().collect())
    previews_df = queries.preview_csv_files(
        spark, data_dir, SMALL_MODEL_SETTINGS, str(tmp_path)
    )
    assert previews_df.schema.simpleString() == (
        "struct<file_id:bigint,line_no:int,total_predictions:bigint,root_prediction:double,"
        "prediction_text:string>"
    )
    assert values(previews_df) == [
        (file_id, line_no, row_counts[file_id], root_prediction, f"{prediction:.1f}")
        for file_id, line_no, root_prediction, prediction in values(scored_df)
        if line_no <= 20
    ]
    files_df = read_table(spark, data_dir, CSV_FILES).where("kind = 'scoring'")
    rejected_df = spark.read.parquet(f"{tmp_path}/refused").where("refusal <> ''")
    unscored = [
        (file_id,)
        for (file_id,) in values(files_df, "file_id")
        if file_id not in row_counts
    ]
    assert values(rejected_df, "file_id") == unscored


def test_upload_predictions_are_plausible(spark, data_dir):
    input_df = read_table(spark, data_dir, UPLOAD_ROWS)
    scored_df = queries.predict_with_saved_model(spark, data_dir, TWO_TREE_SETTINGS)
    assert values(scored_df.groupBy("newest_name").count()) == [
        ("autumn", input_df.count())
    ]
    assert not scored_df.where("newest_root <> named_root").isEmpty()
    mean_sales = (
        inputs.cleaned(spark, data_dir)
        .where("is_open = 1")
        .agg(F.avg("sales"))
        .first()[0]
    )
    for predictions_df in (
        scored_df.withColumn("prediction", F.pow("newest_root", 2)),
        scored_df.withColumn("prediction", F.pow("named_root", 2)),
        streams.score_arriving_uploads(spark, data_dir, SMALL_MODEL_SETTINGS),
    ):
        joined_df = predictions_df.join(input_df, ["upload_id", "row_no"])
        assert_low_sales_on_closed_days(joined_df)
        open_days = joined_df.where("is_open = 1").toArrow().to_pandas()
        assert mean_sales / 2 < open_days["prediction"].mean() < 2 * mean_sales
        assert open_days["prediction"].rank().corr(open_days["rolling_7"].rank()) > 0


@pytest.mark.parametrize(
    "query", [queries.forecast_future_days, queries.recursive_model_forecast]
)
def test_every_future_row_has_plausible_forecast(spark, data_dir, query):
    future_df = read_table(spark, data_dir, FUTURE_DAYS)
    forecasts_df = query(spark, data_dir, SMALL_MODEL_SETTINGS)
    keys = ["future_id", "store", "sale_date"]
    assert_same_table(
        forecasts_df.where("prediction >= 0").select(*keys), future_df.select(*keys)
    )
    assert_low_sales_on_closed_days(forecasts_df.join(future_df, keys))
