"""Run the full exploratory analysis as one job that writes a single report directory."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.execution import run_concurrently, fits_broadcast
from tillcast.functions.measures import total
from tillcast.plans import exploration, overview
from tillcast.sources.scratch import stage
from tillcast.sources.tables import write_table


def write_profile_report(history: DataFrame, stores: DataFrame, path: str) -> DataFrame:
    """Write every report table to the new directory ``path`` and return the headline metrics.

    The ``headline`` table is written last, so its presence marks a complete report.
    """
    joined = exploration.listed_reports(history, stores)
    if not fits_broadcast(stores):
        # Materialize the join so its shuffle runs once instead of once per report table.
        joined = stage(joined, "listed-reports")
    inputs = {"store_days": history, "stores": stores}
    builders = {
        "describe_columns": partial(overview.column_summaries, inputs),
        "correlation_matrix": partial(exploration.correlations, joined),
        "missingness_grid": partial(exploration.missingness_grid, joined),
        "measure_histograms": partial(exploration.measure_histograms, joined),
        "extreme_ratio_stores": partial(
            exploration.extreme_ratio_stores, history, stores
        ),
        "holiday_value_counts": partial(exploration.holiday_value_counts, joined),
        "column_profile": partial(
            overview.column_profiles, {**inputs, "joined": joined}
        ),
        "duplicate_counts": partial(overview.repeated_rows, inputs),
        "join_coverage": partial(overview.join_coverage, history, stores),
        "daily_totals": partial(exploration.daily_totals, joined),
        "promo_intensity": partial(exploration.promo_intensity, joined),
        "seasonal_profile": partial(exploration.seasonal_profile, joined),
        "busiest_days": partial(exploration.busiest_days, joined),
    }

    def build_and_write(name: str) -> tuple[str, DataFrame]:
        return name, write_table(builders[name](), f"{path}/{name}")

    report_tables = dict(
        run_concurrently(history.sparkSession, build_and_write, builders)
    )
    return write_table(
        _build_headline_metrics(joined, report_tables), f"{path}/headline"
    )


def _build_headline_metrics(
    joined: DataFrame, report_tables: dict[str, DataFrame]
) -> DataFrame:
    coverage = report_tables["join_coverage"].first()
    missing_day_count = (
        report_tables["missingness_grid"].where(F.col("row_count") == 0).count()
    )
    return joined.agg(
        F.lit(coverage["history_rows"]).cast("bigint").alias("history_rows"),
        F.lit(coverage["listed_stores"]).cast("bigint").alias("store_rows"),
        F.count("*").alias("joined_rows"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.count_if(F.col("sales").isNull()).alias("null_sales_rows"),
        F.count_if(F.col("sales") == 0).alias("zero_sales_rows"),
        total("sales").alias("total_sales"),
        F.count_if(exploration.ratio() > exploration.EXTREME_RATIO_THRESHOLD).alias(
            "extreme_rows"
        ),
        F.lit(missing_day_count).cast("bigint").alias("absent_store_days"),
    )
