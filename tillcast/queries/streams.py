"""Streaming jobs that process all available files in a data directory and then stop."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.queries.inputs import DEFAULTS, get_or_train_run, stores
from tillcast.schemas import CSV_FILES, STORE_DAYS, UPLOAD_ROWS, UPLOADS, TableSpec
from tillcast.settings import Settings
from tillcast.sources.scratch import new_scratch_path
from tillcast.sources.tables import read_table, stream_files, table_path
from tillcast.sources.versioned import choose_partition_span
from tillcast.streaming.history import (
    CleanHistory,
    DailyTotals,
    LatestReports,
    NextDayInputs,
    open_cleaned_reports,
)
from tillcast.streaming.scoring import FilePredictions, UploadPredictions


def _read_table_stream(
    spark: SparkSession, data_dir: str, layout: TableSpec = STORE_DAYS
) -> DataFrame:
    return stream_files(spark, table_path(data_dir, layout), layout)


def _span(spark: SparkSession, data_dir: str) -> int:
    return choose_partition_span(read_table(spark, data_dir, STORE_DAYS))


def stream_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming reports and append them to the history, quarantining dropped rows."""
    output_dir = new_scratch_path(spark, "clean-history")
    sink = CleanHistory(spark, output_dir, stores(spark, data_dir), DEFAULTS.cleaning)
    sink.follow(_read_table_stream(spark, data_dir)).awaitTermination()
    tables = open_cleaned_reports(spark, output_dir)
    combined_df = tables.read("cleaned").unionByName(tables.read("dropped"))
    return combined_df.select(
        "row_id",
        "store",
        "sale_date",
        "outcome",
        "sales",
        "state_holiday",
        "store_type",
        "assortment",
    )


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update chain-wide daily totals, including late-arriving reports."""
    sink = DailyTotals(
        spark, new_scratch_path(spark, "daily-totals"), _span(spark, data_dir)
    )
    sink.follow(_read_table_stream(spark, data_dir)).awaitTermination()
    return sink.read()


def stream_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming reports, keeping the latest per store and date."""
    sink = LatestReports(
        spark, new_scratch_path(spark, "latest-reports"), _span(spark, data_dir)
    )
    sink.follow(_read_table_stream(spark, data_dir)).awaitTermination()
    return sink.read().drop("received_at")


def stream_next_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each store's next-day lag features, handling out-of-order reports."""
    output_dir = new_scratch_path(spark, "next-day-inputs")
    sink = NextDayInputs(spark, output_dir, DEFAULTS.cleaning, _span(spark, data_dir))
    sink.follow(_read_table_stream(spark, data_dir)).awaitTermination()
    return sink.read().drop("recent")


def score_arriving_uploads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score incoming uploads with the latest saved model, loading it only once."""
    model = get_or_train_run(spark, data_dir, settings).model
    sink = UploadPredictions(spark, new_scratch_path(spark, "upload-predictions"))
    read_uploads = partial(read_table, spark, data_dir, UPLOADS)
    sink.follow(
        _read_table_stream(spark, data_dir, UPLOAD_ROWS), read_uploads, model
    ).awaitTermination()
    return sink.read()


def score_arriving_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score incoming CSV files of precomputed features and export each file's predictions."""
    files_df = _read_table_stream(spark, data_dir, CSV_FILES).where(
        F.col("kind") == "scoring"
    )
    sink = FilePredictions(spark, new_scratch_path(spark, "file-predictions"))
    sink.follow(
        files_df, get_or_train_run(spark, data_dir, settings).model
    ).awaitTermination()
    return sink.read()
