"""Data profiling: row counts, data types, missing values, duplicates and value frequencies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillcast.functions.measures import nan_to_null, total
from tillcast.operators.reshape import stack
from tillcast.operators.sequences import with_row_number
from tillcast.sources.scratch import stage


def numeric_columns(rows: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def _null_if_nan(name: str, data_type: str) -> Column:
    return nan_to_null(F.col(name)) if data_type in ("float", "double") else F.col(name)


def filter_missing_rows(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null or NaN."""
    return rows.where(_null_if_nan(column, dict(rows.dtypes)[column]).isNull())


def column_profile(rows: DataFrame) -> DataFrame:
    """Return one row per column with its type and present and missing counts, in a single scan."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.lit(len(rows.columns)).alias("column_count"),
            F.count(_null_if_nan(name, data_type)).alias("present_count"),
        )
        for name, data_type in rows.dtypes
    ]
    profile = rows.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
    return profile.withColumn(
        "missing_count", F.col("row_count") - F.col("present_count")
    )


def duplicate_counts(rows: DataFrame) -> DataFrame:
    """Return one row with the total, distinct and duplicate row counts. Nulls compare equal."""
    counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    return counts.agg(
        total("_copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        total(F.col("_copies") - 1).alias("duplicate_rows"),
    )


def distinct_count(rows: DataFrame, column: str) -> DataFrame:
    """Return one row with the number of distinct values, counting null as a value."""
    return rows.select(column).distinct().agg(F.count("*").alias("distinct_values"))


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null values as strings, with row counts and frequency ranks."""
    string_cols = {name: F.col(name).cast("string") for name in columns}
    counts = (
        stack(rows, string_cols, "column_name", "category")
        .where(F.col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("row_count"))
    )
    staged = stage(counts, "value-counts").withColumn("_rarity", -F.col("row_count"))
    ranked = with_row_number(
        staged, "frequency_rank", ["column_name"], ["_rarity", "category"]
    )
    return ranked.select(*counts.columns, F.col("frequency_rank").cast("int"))


def get_top_rows(rows: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order``, numbered in ``place``, without a full sort."""
    top_rows = rows.orderBy(*order).limit(n)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order)))
