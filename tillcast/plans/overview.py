"""Profile the raw tables: shape, duplicates, value ranges and join coverage."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.measures import total
from tillcast.operators import profiling
from tillcast.operators.distributions import describe
from tillcast.operators.features import REPORT_ORDER
from tillcast.operators.reshape import stack
from tillcast.operators.sequences import with_row_number
from tillcast.schemas import ROW_ID_COLUMNS
from tillcast.sources.tables import create_small_dataframe, write_table

# These columns hold ingestion metadata rather than business data.
DELIVERY_COLUMNS = (*ROW_ID_COLUMNS, "received_at")
PREVIEW_ROWS = 5


def _union_table_reports(
    tables: Mapping[str, DataFrame],
    name_col: str,
    report_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    reports = (
        report_fn(df).select(F.lit(name).alias(name_col), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, reports)


def column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's size and the data type and missing value count of each column."""
    return _union_table_reports(tables, "dataset", profiling.column_profile)


def repeated_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the duplicate rows in each table, ignoring ingestion metadata."""
    without_metadata = {name: df.drop(*DELIVERY_COLUMNS) for name, df in tables.items()}
    return _union_table_reports(
        without_metadata, "table_name", profiling.duplicate_counts
    )


def column_summaries(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact summary statistics for all tables' numeric and date columns in one pass.

    Dates are converted to days since 1970-01-01 and have a null standard deviation.
    """
    without_metadata = {name: df.drop(*DELIVERY_COLUMNS) for name, df in tables.items()}
    unpivoted = _union_table_reports(
        without_metadata, "table_name", _unpivot_numeric_values
    )
    summaries = describe(unpivoted, ["table_name", "column_name", "is_date"])
    stddev = F.when(~F.col("is_date"), F.col("std_value"))
    return summaries.withColumn("std_value", stddev).drop("is_date")


def _unpivot_numeric_values(rows: DataFrame) -> DataFrame:
    date_cols = [name for name, data_type in rows.dtypes if data_type == "date"]
    value_exprs = {
        name: F.col(name).cast("double") for name in profiling.numeric_columns(rows)
    }
    value_exprs |= {name: F.unix_date(name).cast("double") for name in date_cols}
    # Add a null row per column so an empty table's columns still appear in the report.
    placeholders = create_small_dataframe(
        rows.sparkSession,
        ((name, None) for name in value_exprs),
        "column_name string, value double",
    )
    unpivoted = stack(rows, value_exprs, "column_name").unionByName(
        placeholders.coalesce(1)
    )
    return unpivoted.withColumn("is_date", F.col("column_name").isin(date_cols))


def join_coverage(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Return one row of matched and unmatched counts for the join of history to stores."""
    store_counts = history.groupBy("store").agg(F.count("*").alias("reports"))
    joined = store_counts.join(
        stores.select("store", F.lit(True).alias("listed")), "store", "full"
    )
    in_history = F.col("reports").isNotNull()
    in_stores = F.col("listed").isNotNull()
    return joined.agg(
        total("reports").alias("history_rows"),
        total(F.when(in_stores, F.col("reports"))).alias("matched_rows"),
        F.count_if(in_history).alias("history_stores"),
        F.count_if(in_stores).alias("listed_stores"),
        F.count_if(in_history & in_stores).alias("matched_stores"),
        F.count_if(~in_stores).alias("unknown_stores"),
        F.count_if(~in_history).alias("idle_stores"),
    )


def export_sorted(history: DataFrame, path: str) -> DataFrame:
    """Write the history sorted by store and date, numbered by ``sort_position``, plus a preview.

    Each file under ``history`` holds a contiguous range, so file name order matches sort order.
    """
    numbered = with_row_number(history, "sort_position", [], ["store", *REPORT_ORDER])
    exported = write_table(numbered, f"{path}/history")
    preview = exported.where(F.col("sort_position") <= PREVIEW_ROWS)
    preview.orderBy("sort_position").limit(PREVIEW_ROWS).write.parquet(
        f"{path}/preview"
    )
    return exported
