"""Batch scoring of uploads, files and future days using models trained with ``settings``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.plans import daily, forecasting, scoring
from tillcast.plans.training import load_run, retrain, train
from tillcast.queries import inputs
from tillcast.queries.inputs import DEFAULTS
from tillcast.schemas import DAY_UPDATES, FUTURE_DAYS, UPLOAD_ROWS, UPLOADS
from tillcast.settings import Settings
from tillcast.sources.scratch import new_scratch_path
from tillcast.sources.tables import read_table


def predict_with_saved_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save two models, then score all uploaded rows with the latest and one loaded by name.

    The second model is the first retrained with twice as many trees.
    """
    runs_dir = new_scratch_path(spark, "runs")
    history_df, stores_df = inputs.read_validated_tables(spark, data_dir)
    first_run = train(history_df, stores_df, runs_dir, settings, name="spring")
    retrain(
        first_run,
        {**first_run.parameters, "trees": 2 * first_run.parameters["trees"]},
        "autumn",
    )

    latest_run = load_run(spark, runs_dir)
    named_run = load_run(spark, runs_dir, "spring")
    scored_df = latest_run.model.predict(
        read_table(spark, data_dir, UPLOAD_ROWS), "newest_root"
    )
    return named_run.model.predict(scored_df, "named_root").select(
        "upload_id",
        "row_no",
        F.lit(latest_run.name).alias("newest_name"),
        "newest_root",
        "named_root",
    )


def score_csv_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score delivered files of precomputed features and write each file's predictions as CSV."""
    model = inputs.get_or_train_run(spark, data_dir, settings).model
    lines_df = inputs.read_delivered_lines(spark, data_dir, "scoring")
    return scoring.score_files(model, lines_df, new_scratch_path(spark, "scored-files"))


def preview_csv_files(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    folder: str | None = None,
) -> DataFrame:
    """Return the first 20 predictions and the total row count for each valid file.

    Rejected files and their reasons are written to the ``refused`` table in the new ``folder``.
    """
    model = inputs.get_or_train_run(spark, data_dir, settings).model
    previews = scoring.preview_files(
        model, inputs.read_delivered_lines(spark, data_dir, "scoring")
    )
    return scoring.write_previews(
        previews, folder or new_scratch_path(spark, "file-previews")
    )


def preview_upload_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first 20 predictions and the total row count per upload requesting predictions."""
    upload_rows_df = read_table(spark, data_dir, UPLOAD_ROWS)
    uploads_df = read_table(spark, data_dir, UPLOADS)
    model = inputs.get_or_train_run(spark, data_dir, settings).model
    return scoring.preview_uploads(model, upload_rows_df, uploads_df)


def _read_horizon_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    future_df = read_table(spark, data_dir, FUTURE_DAYS)
    return future_df, inputs.history(spark, data_dir), inputs.stores(spark, data_dir)


def forecast_future_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast every requested future day from the raw tables and export the forecasts."""
    run = inputs.get_or_train_run(spark, data_dir, settings)
    forecasts_df = forecasting.direct_forecast(
        run, *_read_horizon_tables(spark, data_dir)
    )
    return forecasting.export_forecasts(
        forecasts_df, new_scratch_path(spark, "forecasts")
    )


def recursive_model_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast the horizon one date at a time, feeding predictions back as lag features."""
    run = inputs.get_or_train_run(spark, data_dir, settings)
    forecasts_df = forecasting.recursive_forecast(
        run, *_read_horizon_tables(spark, data_dir)
    )
    exported_df = forecasting.export_forecasts(
        forecasts_df, new_scratch_path(spark, "forecasts")
    )
    return exported_df.drop("lag7", "rolling_3", "diff1", "diff7")


def daily_forecast_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    folder: str | None = None,
) -> DataFrame:
    """Ingest delivered files and corrections, then forecast every requested day.

    Tables are stored in ``folder``; rerunning with the same folder ingests only new data.
    """
    future_df, history_df, stores_df = _read_horizon_tables(spark, data_dir)
    return daily.run_daily_forecast(
        daily.DailyTables(spark, folder or new_scratch_path(spark, "daily")),
        inputs.get_or_train_run(spark, data_dir, settings),
        start={"history": history_df, "stores": stores_df, "future": future_df},
        lines={
            kind: inputs.read_delivered_lines(spark, data_dir, kind)
            for kind in daily.DELIVERY_LAYOUTS
        },
        updates=read_table(spark, data_dir, DAY_UPDATES),
    )
