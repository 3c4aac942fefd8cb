"""Data quality checks for the sales history and its derived features."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.features import with_lag_inputs
from tillcast.plans import quality
from tillcast.queries.inputs import DEFAULTS, cleaned, history, stores
from tillcast.settings import SAME_DAY_DIFFERENCES
from tillcast.sources.scratch import new_scratch_path


def history_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and stores that fail each check, and quarantine the failing rows."""
    quarantine_path = new_scratch_path(spark, "failing-rows")
    return quality.run_quality_checks(
        history(spark, data_dir), stores(spark, data_dir), quarantine_path
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-store row counts for each cleaning rule, and sales before and after cleaning."""
    return quality.cleaning_audit(history(spark, data_dir), DEFAULTS.cleaning)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each store's sales data and count the stores sharing each gap."""
    return quality.reporting_gaps(history(spark, data_dir))


def store_ratio_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in sales per customer using per-store z-scores."""
    return quality.ratio_outliers(history(spark, data_dir))


def feature_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check same-day features and their pairwise sums for target leakage."""
    return quality.leakage_audit(
        with_lag_inputs(cleaned(spark, data_dir), SAME_DAY_DIFFERENCES)
    )
