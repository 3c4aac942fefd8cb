"""Shared query inputs: the tables in a data directory and a model trained on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.cleaning import clean
from tillcast.operators.splits import Period
from tillcast.plans.exploration import listed_reports
from tillcast.plans.holdout import Split
from tillcast.plans.training import TrainingRun, load_run, train
from tillcast.schemas import CSV_FILES, FILE_LAYOUTS, STORE_DAYS, STORES
from tillcast.settings import Settings
from tillcast.sources.deliveries import read_lines_from_bodies
from tillcast.sources.files import Folder, digest
from tillcast.sources.scratch import new_scratch_path, get_scratch_dir
from tillcast.sources.tables import read_checked, read_table, table_path

DEFAULTS = Settings()


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORE_DAYS)


def stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORES)


def read_validated_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read history and stores, validating that their files contain every declared column."""
    return (
        read_checked(spark, table_path(data_dir, STORE_DAYS), STORE_DAYS),
        read_checked(spark, table_path(data_dir, STORES), STORES),
    )


def read_delivered_lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the lines of the delivered CSV files of the given kind."""
    files = read_table(spark, data_dir, CSV_FILES).where(F.col("kind") == kind)
    return read_lines_from_bodies(files, FILE_LAYOUTS[kind])


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw history joined with store attributes, excluding unknown stores."""
    return listed_reports(history(spark, data_dir), stores(spark, data_dir))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(history(spark, data_dir), DEFAULTS.cleaning)


def sides(spark: SparkSession, data_dir: str) -> tuple[Period, Period]:
    """Return the training and holdout periods of the cleaned history."""
    return Period.of(cleaned(spark, data_dir)).split(DEFAULTS.holdout_share)


def create_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> Split:
    return Split.write(
        *read_validated_tables(spark, data_dir),
        new_scratch_path(spark, "split"),
        settings,
    )


def get_or_train_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> TrainingRun:
    """Load the latest run for these tables and settings, or train one if none exists.

    Runs are cached per Spark application and input file fingerprint, so changed data is never
    scored by a stale model.
    """
    table_dirs = [
        Folder(spark, table_path(data_dir, layout)) for layout in (STORE_DAYS, STORES)
    ]
    cache_key = digest(
        [settings.to_dict(), *(table_dir.signature() for table_dir in table_dirs)]
    )
    runs_dir = f"{get_scratch_dir(spark)}/runs-{cache_key}"
    try:
        return load_run(spark, runs_dir)
    except FileNotFoundError:
        return train(*read_validated_tables(spark, data_dir), runs_dir, settings)
