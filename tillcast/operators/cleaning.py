"""Row-level cleaning rules that work on both batch and streaming DataFrames."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.measures import nan_to_null
from tillcast.settings import CleaningRules

MISSING_HOLIDAY = "nan"

DROPPED_SALES = "dropped_sales"
DROPPED_CUSTOMERS = "dropped_customers"
ZEROED = "zeroed"
KEPT = "kept"


def in_log_ranges(
    value: Column, at_most: float | None, at_least: float | None
) -> Column:
    """Return whether ln(1 + value) is <= ``at_most`` or >= ``at_least``; null for null input.

    The bounds are converted to the original scale to allow Parquet predicate pushdown. A value of
    -1 is treated as negative infinity on the log scale, and anything lower fails the check.
    """
    in_range = F.lit(False)
    if at_most is not None:
        in_range |= value.between(-1, _from_log_scale(at_most))
    if at_least is not None:
        in_range |= value >= _from_log_scale(at_least)
    return in_range


def _from_log_scale(bound: float) -> float:
    """Invert ``log1p``, returning an exact result when ``bound`` is the ``log1p`` of an integer."""
    value = math.expm1(bound)
    rounded = round(value)
    return float(rounded) if rounded > -1 and math.log1p(rounded) == bound else value


def filter_log_ranges(
    df: DataFrame, column: str, at_most: float | None, at_least: float | None
) -> DataFrame:
    """Keep the rows that pass :func:`in_log_ranges`."""
    return df.where(in_log_ranges(_normalize_measure(df, column), at_most, at_least))


def filter_upper_bound(df: DataFrame, column: str, bound: float) -> DataFrame:
    """Keep the rows where ``column`` is non-null and below ``bound``."""
    return df.where(F.col(column) < bound)


def replace_above(
    df: DataFrame, column: str, threshold: float, replacement: float
) -> DataFrame:
    """Replace values above ``threshold`` with ``replacement``, without dropping rows."""
    exceeds_threshold = _normalize_measure(df, column) > threshold
    return df.withColumn(
        column, F.when(exceeds_threshold, replacement).otherwise(F.col(column))
    )


def cast_category(df: DataFrame, column: str) -> DataFrame:
    """Cast a column to string so that 0 and '0' share a category. Nulls get their own category."""
    return df.withColumn(
        column, F.coalesce(F.col(column).cast("string"), F.lit(MISSING_HOLIDAY))
    )


def _normalize_measure(df: DataFrame, column: str) -> Column:
    can_be_nan = dict(df.dtypes)[column] in ("float", "double")
    return nan_to_null(F.col(column)) if can_be_nan else F.col(column)


def clean(df: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Apply the rules in order, skipping any that are disabled or whose column is missing."""
    columns = set(df.columns)
    if rules.filter_sales and "sales" in columns:
        df = filter_log_ranges(
            df, "sales", rules.log_sales_at_most, rules.log_sales_at_least
        )
    if rules.filter_customers and "customers" in columns:
        df = filter_upper_bound(df, "customers", rules.customers_below)
    if rules.replace_sales and "sales" in columns:
        df = replace_above(df, "sales", rules.sales_above, rules.replacement)
    if "state_holiday" in columns:
        df = cast_category(df, "state_holiday")
    return df


def with_cleaning_outcome(
    df: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Add ``outcome``: what :func:`clean` would do to the row, based on the first matching rule."""
    sales = _normalize_measure(df, "sales")
    sales_valid = in_log_ranges(
        sales, rules.log_sales_at_most, rules.log_sales_at_least
    )
    customers_valid = F.col("customers") < rules.customers_below
    outcome = (
        F.when(F.lit(rules.filter_sales) & ~sales_valid.eqNullSafe(True), DROPPED_SALES)
        .when(
            F.lit(rules.filter_customers) & ~customers_valid.eqNullSafe(True),
            DROPPED_CUSTOMERS,
        )
        .when(F.lit(rules.replace_sales) & (sales > rules.sales_above), ZEROED)
        .otherwise(KEPT)
    )
    return df.withColumn("outcome", outcome)
