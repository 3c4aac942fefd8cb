"""Load and validate the CSV files delivered in the ``csv_files`` table."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.plans import ingest, scoring
from tillcast.queries import inputs
from tillcast.schemas import FUTURE_DAYS, HISTORY_FILE, SCORING_FILE, STORES
from tillcast.sources.deliveries import parse_lines
from tillcast.sources.scratch import new_scratch_path


def load_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales files into typed and quarantine tables and return each line's outcome."""
    lines = inputs.read_delivered_lines(spark, data_dir, "history")
    loads = ingest.load_lines(
        lines, HISTORY_FILE, new_scratch_path(spark, "history-loads")
    )
    return ingest.get_line_outcomes(loads, HISTORY_FILE)


def load_future_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load horizon files into typed and quarantine tables and return each line's outcome."""
    lines = inputs.read_delivered_lines(spark, data_dir, "future")
    loads = ingest.load_lines(
        lines, FUTURE_DAYS, new_scratch_path(spark, "future-loads")
    )
    return ingest.get_line_outcomes(loads, FUTURE_DAYS)


def load_store_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert store files and return the latest row per store with its source file ID."""
    lines = inputs.read_delivered_lines(spark, data_dir, "stores")
    current_stores = ingest.upsert_stores(lines, new_scratch_path(spark, "store-loads"))
    return current_stores.select(*STORES.columns, "file_id")


def validate_scoring_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each scoring file has all model input columns and parses successfully."""
    parsed = parse_lines(
        inputs.read_delivered_lines(spark, data_dir, "scoring"), SCORING_FILE
    )
    return scoring.check_files(parsed).drop("file_name", "refusal")
