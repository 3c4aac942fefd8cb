"""Profiling and exploratory queries on the raw sales history and stores tables."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.profiling import filter_missing_rows
from tillcast.plans import exploration, overview, sketches
from tillcast.plans.profile_report import write_profile_report
from tillcast.queries.inputs import DEFAULTS, history, reports, stores
from tillcast.schemas import FUTURE_DAYS, STORE_DAYS, STORES, TableSpec
from tillcast.sources.scratch import new_scratch_path
from tillcast.sources.tables import read_table


def _read_tables_by_name(
    spark: SparkSession, data_dir: str, *layouts: TableSpec
) -> dict[str, DataFrame]:
    return {spec.name: read_table(spark, data_dir, spec) for spec in layouts}


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profiling report to a directory and return its summary metrics."""
    output_dir = new_scratch_path(spark, "profile-report")
    return write_profile_report(
        history(spark, data_dir), stores(spark, data_dir), output_dir
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape, data types and missing counts of the history, stores and their join."""
    tables = _read_tables_by_name(spark, data_dir, STORE_DAYS, STORES)
    return overview.column_profiles({**tables, "joined": reports(spark, data_dir)})


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in each input table, excluding first occurrences."""
    return overview.repeated_rows(
        _read_tables_by_name(spark, data_dir, STORE_DAYS, STORES, FUTURE_DAYS)
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each numeric column in the history and stores."""
    return overview.column_summaries(
        _read_tables_by_name(spark, data_dir, STORE_DAYS, STORES)
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether joining the history to the stores table drops any rows or stores."""
    return overview.join_coverage(history(spark, data_dir), stores(spark, data_dir))


def sorted_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history sorted by store and date, with row numbers and a preview."""
    exported_df = overview.export_sorted(
        history(spark, data_dir), new_scratch_path(spark, "sorted-history")
    )
    return exported_df.select(
        "row_id", "sort_position", "store", "sale_date", "sales", "customers"
    )


def stores_without_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores with a missing competition distance."""
    column = "competition_distance"
    return filter_missing_rows(stores(spark, data_dir), column).drop(column)


def holiday_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for both holiday columns to detect inconsistent encodings."""
    return exploration.holiday_value_counts(reports(spark, data_dir))


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chain-wide histograms of sales, log sales, customers and sales per customer."""
    return exploration.measure_histograms(reports(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum measures across all stores by date, flagging dates in the sales decline period."""
    return exploration.daily_totals(reports(spark, data_dir))


def promo_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare promotion intensity during and outside the sales decline period."""
    return exploration.promo_intensity(reports(spark, data_dir))


def missingness_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify sales as present, null or unreported for each store and date."""
    return exploration.missingness_grid(reports(spark, data_dir))


def missingness_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store-by-date matrix of missing sales and return each store's row as a string."""
    output_dir = new_scratch_path(spark, "missingness-matrix")
    return exploration.write_missingness_matrix(reports(spark, data_dir), output_dir)


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sales by week of year, store type and promotion flags."""
    return exploration.seasonal_profile(reports(spark, data_dir))


def closed_day_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether closed stores record any sales."""
    return exploration.closed_day_sales(reports(spark, data_dir))


def sunday_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores that open on Sundays, flagging those that never close."""
    return exploration.sunday_stores(history(spark, data_dir), stores(spark, data_dir))


def store_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-store summary statistics for sales, customers and sales per customer."""
    return exploration.store_summaries(reports(spark, data_dir))


def store_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of customers and sales per customer over each store's own range."""
    return exploration.store_histograms(reports(spark, data_dir))


def extreme_ratio_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with implausibly high sales per customer."""
    return exploration.extreme_ratio_rows(reports(spark, data_dir))


def extreme_ratio_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by their number of rows with implausibly high sales per customer."""
    return exploration.extreme_ratio_stores(
        history(spark, data_dir), stores(spark, data_dir)
    )


def store_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of daily sales by store type."""
    return exploration.store_type_distribution(reports(spark, data_dir))


def store_type_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified random sample with the same number of rows per store type."""
    return exploration.store_type_sample(reports(spark, data_dir), seed=DEFAULTS.seed)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric columns in the joined history and stores."""
    return exploration.correlations(reports(spark, data_dir))


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 rows by customer count."""
    return exploration.busiest_days(reports(spark, data_dir))


def suspect_store_history(
    spark: SparkSession, data_dir: str, store: int | None = None
) -> DataFrame:
    """Return the full history of ``store``, or of the most anomalous stores by default."""
    return exploration.get_store_histories(
        history(spark, data_dir), stores(spark, data_dir), store
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of sales, customers and sales per customer."""
    return sketches.estimate_quantiles(history(spark, data_dir))


def approx_reporting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct store and store-day counts per month, per year and overall."""
    return sketches.estimate_reporting_counts(history(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent sales and customer values to detect suspicious spikes."""
    return sketches.estimate_frequent_values(history(spark, data_dir))
