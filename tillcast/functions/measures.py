"""Arithmetic on sales and customer counts that is safe under ANSI mode."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.when(~F.isnan(value), value)


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    double_value = value.cast("double")
    return F.when(F.abs(double_value) < math.inf, double_value)


def sales_per_customer(sales: Column, customers: Column) -> Column:
    """Divide sales by the customer count.

    Returns 0 if either is null or both are 0, and signed infinity if only ``customers`` is 0.
    """
    has_sales_without_customers = (customers == 0) & (sales != 0)
    return F.when(has_sales_without_customers, F.signum(sales) * math.inf).otherwise(
        F.coalesce(F.try_divide(sales, customers), F.lit(0.0))
    )


def log_sales(sales: Column) -> Column:
    """Return ln(1 + sales), or null for negative sales."""
    return F.when(sales >= 0, F.log1p(sales))


def actual_sales(sales: Column) -> Column:
    """Return the actuals for forecast evaluation, clipping negative sales (net refunds) to 0."""
    return F.when(sales < 0, 0).otherwise(sales).cast("double")


def to_root_scale(sales: Column) -> Column:
    """Compute the training label. The square root reduces right skew and preserves zeros."""
    return F.sqrt(actual_sales(sales))


def from_root_scale(sqrt_sales: Column) -> Column:
    """Convert a prediction from the square-root scale back to sales units."""
    return sqrt_sales * sqrt_sales


def to_rounded_sales(sqrt_sales: Column) -> Column:
    """Convert a prediction to whole sales units, rounding half to even."""
    return F.rint(from_root_scale(sqrt_sales))


def mean_ignoring_nulls(columns: Sequence[Column]) -> Column:
    """Return the row-wise mean of the non-null columns, or null if all are null."""
    row_sum = reduce(
        add, (F.coalesce(column.cast("double"), F.lit(0.0)) for column in columns)
    )
    non_null_count = reduce(add, (column.isNotNull().cast("int") for column in columns))
    return F.try_divide(row_sum, non_null_count)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
