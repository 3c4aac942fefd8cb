"""Queries that run each preprocessing or profiling step in isolation on the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions import measures
from tillcast.functions.calendar import strictly_between
from tillcast.operators import cleaning, features, profiling, splits
from tillcast.plans.exploration import DECLINE_PERIOD
from tillcast.queries.inputs import DEFAULTS, history, stores
from tillcast.schemas import DAY_UPDATES, FUTURE_DAYS, STORE_ATTRIBUTES
from tillcast.sources.tables import read_table

_RULES = DEFAULTS.cleaning
_KEYS = ("row_id", "store", "sale_date")


def _read_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return history(spark, data_dir).select(*_KEYS, "sales", "customers")


def filter_log_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the history using only the log-sales cleaning rule."""
    bounds = (_RULES.log_sales_at_most, _RULES.log_sales_at_least)
    return cleaning.filter_log_ranges(_read_measures(spark, data_dir), "sales", *bounds)


def filter_upper_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the history using only the upper bound on customer count."""
    df = _read_measures(spark, data_dir)
    return cleaning.filter_upper_bound(df, "customers", _RULES.customers_below)


def replace_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace sales above the outlier threshold without dropping rows."""
    df = _read_measures(spark, data_dir)
    return cleaning.replace_above(df, "sales", _RULES.sales_above, _RULES.replacement)


def cast_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast ``state_holiday`` to the categorical values used by the model."""
    holidays_df = history(spark, data_dir).select("row_id", "state_holiday")
    return cleaning.cast_category(holidays_df, "state_holiday")


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the history to the chain-wide sales decline period."""
    return _read_measures(spark, data_dir).where(
        strictly_between(F.col("sale_date"), *DECLINE_PERIOD)
    )


def anti_join_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude rows in the sales decline period with an anti join on date."""
    return splits.anti_join_on_dates(
        _read_measures(spark, data_dir), filter_period(spark, data_dir)
    )


def semi_join_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose sale date has at least one correction."""
    return splits.semi_join_on_dates(
        _read_measures(spark, data_dir), read_table(spark, data_dir, DAY_UPDATES)
    )


def join_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join store attributes onto the history, leaving them null for unknown stores."""
    joined_df = features.with_store_attributes(
        history(spark, data_dir), stores(spark, data_dir)
    )
    return joined_df.select(*_KEYS, *STORE_ATTRIBUTES)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date parts, plus competition and promotion durations in months."""
    return features.with_durations(join_stores(spark, data_dir)).drop(*STORE_ATTRIBUTES)


def derived_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive sales per customer, log sales, the label and its inverse transform for each row."""
    sales = F.col("sales")
    return history(spark, data_dir).select(
        "row_id",
        measures.sales_per_customer(sales, F.col("customers")).alias("ratio"),
        measures.log_sales(sales).alias("log_sales"),
        measures.to_root_scale(sales).alias("label"),
        measures.to_rounded_sales(measures.to_root_scale(sales)).alias(
            "restored_sales"
        ),
    )


def union_history_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history with the future days, flagging the source of each row."""
    future_df = read_table(spark, data_dir, FUTURE_DAYS)
    return features.union_history_future(
        history(spark, data_dir).drop("received_at"), future_df
    )


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the history."""
    df = history(spark, data_dir)
    return df.select(*profiling.numeric_columns(df))


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct stores in the history."""
    return profiling.distinct_count(history(spark, data_dir), "store")


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows, ordered by store and date."""
    return profiling.get_top_rows(
        _read_measures(spark, data_dir), ["store", *features.REPORT_ORDER], 5
    )
