"""Read job inputs from Parquet, CSV files, or a table maintained by another job."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.measures import total
from tillcast.plans import corrections, ingest
from tillcast.schemas import FUTURE_DAYS, HISTORY_FILE, STORE_DAYS, STORES, TableSpec
from tillcast.sources.deliveries import read_lines_from_path
from tillcast.sources.files import Folder
from tillcast.sources.scratch import new_scratch_path
from tillcast.sources.tables import read_checked
from tillcast.streaming.history import open_cleaned_reports

log = logging.getLogger(__name__)

_CSV_EXTENSIONS = (".csv", ".csv.gz", ".csv.bz2")


def open_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the sales history at ``path``, with the columns of ``STORE_DAYS``."""
    if root := _resolve_load_root(spark, path, HISTORY_FILE):
        return ingest.loads_to_history(
            ingest.open_ingest_tables(spark, root, HISTORY_FILE)
        )
    history_table = corrections.open_history_table(spark, path)
    if history_table.version:
        history = history_table.read().withColumnRenamed("version_at", "received_at")
        return history.select(*STORE_DAYS.columns)
    cleaned_reports = open_cleaned_reports(spark, path)
    if cleaned_reports.version:
        return cleaned_reports.read("cleaned").select(*STORE_DAYS.columns)
    return read_checked(spark, path, STORE_DAYS)


def open_future(spark: SparkSession, path: str) -> DataFrame:
    """Read the days to forecast at ``path``, keeping the latest record for a redelivered id."""
    if root := _resolve_load_root(spark, path, FUTURE_DAYS):
        return ingest.read_current_rows(spark, root, FUTURE_DAYS).select(
            *FUTURE_DAYS.columns
        )
    return read_checked(spark, path, FUTURE_DAYS)


def open_stores(spark: SparkSession, path: str) -> DataFrame:
    """Read the stores at ``path``, one row per store."""
    if root := _resolve_load_root(spark, path, STORES):
        return ingest.read_current_rows(spark, root, STORES).select(*STORES.columns)
    return read_checked(spark, path, STORES)


def _resolve_load_root(spark: SparkSession, path: str, spec: TableSpec) -> str | None:
    """Return the ingest root for ``path``, if any, first loading CSV files into a scratch path."""
    entries = Folder(spark, path).names()
    if ingest.LOADS in entries or ingest.CURRENT in entries:
        return path
    if not any(name.endswith(_CSV_EXTENSIONS) for name in (path, *entries)):
        return None
    root = new_scratch_path(spark, f"{spec.name}-files")
    files = ingest.load_lines(read_lines_from_path(spark, path, spec), spec, root).read(
        "files"
    )
    bad_lines, missing_cols = files.agg(
        total("bad_lines"), F.max("absent_headers")
    ).first()
    if bad_lines:
        log.warning(
            "%d unreadable lines of %s are quarantined under %s", bad_lines, path, root
        )
    if missing_cols:
        log.warning(
            "some files at %s lack columns such as %s, which are left null",
            path,
            missing_cols,
        )
    return root
