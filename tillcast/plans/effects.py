"""Analyze how promotions, competitors, the calendar and store reporting gaps affect sales.

Window functions here run on data already aggregated by store and month, so their partitions stay
small even when the reports are skewed toward one store.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.bitsets import bitset_agg
from tillcast.functions.calendar import months_since_competition_open, iso_weekday
from tillcast.functions.measures import total
from tillcast.operators.features import with_calendar, with_durations
from tillcast.operators.joins import join_aggregates
from tillcast.operators.reshape import stack


def _filter_trading_days(df: DataFrame) -> DataFrame:
    return df.where((F.col("is_open") == 1) & (F.col("sales") > 0))


def like_for_like_sales(history: DataFrame) -> DataFrame:
    """Compute monthly sales for all stores and for steady stores, which report in every month."""
    reports = history.where(F.col("sales").isNotNull())
    month_start = F.trunc("sale_date", "month").alias("month_start")
    month_count = reports.select(month_start).distinct().count()
    store_months = reports.groupBy("store", month_start).agg(
        F.bit_count(bitset_agg(F.dayofmonth("sale_date"))).alias("days"),
        F.sum("sales").alias("sales"),
    )
    is_steady = F.count("*").over(Window.partitionBy("store")) == month_count
    return (
        store_months.withColumn("is_steady", is_steady)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("reporting_stores"),
            F.sum("days").alias("reported_days"),
            F.sum("sales").alias("total_sales"),
            (F.sum("sales") / F.sum("days")).alias("sales_per_reported_day"),
            F.count_if("is_steady").alias("steady_stores"),
            total(F.when(F.col("is_steady"), F.col("sales"))).alias("steady_sales"),
        )
    )


def promo_uplift(cleaned: DataFrame) -> DataFrame:
    """Compare each store's promotion sales with its non-promotion baseline on the same weekdays."""
    is_promo = F.col("promo") == 1
    is_non_promo = F.col("promo") == 0
    weekday_stats = (
        cleaned.where(F.col("is_open") == 1)
        .groupBy("store", iso_weekday(F.col("sale_date")))
        .agg(
            F.count_if(is_promo).alias("promo_rows"),
            F.sum(F.when(is_promo, F.col("sales"))).alias("promo_sales"),
            F.avg(F.when(is_non_promo, F.col("sales"))).alias("usual_sales"),
        )
    )
    comparable = weekday_stats.where(
        (F.col("promo_rows") > 0) & F.col("usual_sales").isNotNull()
    )
    per_store = comparable.groupBy("store").agg(
        F.sum("promo_rows").alias("promo_rows"),
        F.sum("promo_sales").alias("promo_sales"),
        F.sum(F.col("promo_rows") * F.col("usual_sales")).alias("expected_sales"),
    )
    return per_store.withColumn("uplift", F.try_divide("promo_sales", "expected_sales"))


def summarize_promo2_phases(reports: DataFrame) -> DataFrame:
    """Summarize sales by store type and ``promo2`` phase: before, during or never enrolled.

    ``reports`` must include store attributes.
    """
    is_enrolled = F.col("promo2") == 1
    phase = (
        F.when(F.col("promo2") == 0, "never")
        .when(is_enrolled & (F.col("promo_open") < 0), "before")
        .when(is_enrolled & (F.col("promo_open") >= 0), "during")
    )
    return (
        with_durations(_filter_trading_days(reports).where(F.col("customers") > 0))
        .withColumn("phase", phase)
        .groupBy("store_type", "phase")
        .agg(
            F.count_distinct("store").alias("store_count"),
            F.count("*").alias("row_count"),
            F.avg("sales").alias("mean_sales"),
            F.avg(F.col("sales") / F.col("customers")).alias("mean_ratio"),
        )
        .dropna(subset=["store_type", "phase"])
    )


def competitor_opening_effect(
    history: DataFrame, stores: DataFrame, months: int = 12
) -> DataFrame:
    """Compute monthly sales around a competitor's opening, relative to the pre-opening baseline."""
    month_offset = F.col("competition_open")
    store_months = (
        with_calendar(_filter_trading_days(history))
        .groupBy("store", "sale_year", "sale_month")
        .agg(F.sum("sales").alias("sales"), F.count("*").alias("rows"))
        .join(stores, "store")
        .withColumn("competition_open", months_since_competition_open())
        .where(month_offset.between(-months, months))
    )
    store_window = Window.partitionBy("store")
    sales_before = F.sum(F.when(month_offset < 0, F.col("sales"))).over(store_window)
    rows_before = F.sum(F.when(month_offset < 0, F.col("rows"))).over(store_window)
    sales_index = F.col("sales") / F.col("rows") / (sales_before / rows_before)
    return (
        store_months.withColumn("index", sales_index)
        .where(F.col("index").isNotNull())
        .groupBy(month_offset.cast("int").alias("competition_open"))
        .agg(F.count("*").alias("store_count"), F.avg("index").alias("mean_index"))
    )


def calendar_effects(history: DataFrame) -> DataFrame:
    """Compute mean sales by weekday, month and holiday type, normalized by each store's mean."""
    factors = {
        "weekday": iso_weekday(F.col("sale_date")),
        "month": F.month("sale_date"),
        "state_holiday": F.col("state_holiday"),
        "school_holiday": F.col("school_holiday"),
    }
    trading_days = _filter_trading_days(history).select(
        "row_id",
        "store",
        "sales",
        *(value.alias(name) for name, value in factors.items())
    )
    store_means = trading_days.groupBy("store").agg(F.avg("sales").alias("level"))
    factor_totals = (
        join_aggregates(trading_days, store_means, ["store"])
        .groupBy(*factors)
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.col("sales") / F.col("level")).alias("indexes"),
        )
    )
    string_factors = {name: F.col(name).cast("string") for name in factors}
    return (
        stack(
            factor_totals,
            string_factors,
            "factor",
            "category",
            keep=["rows", "indexes"],
        )
        .where(F.col("category").isNotNull())
        .groupBy("factor", "category")
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("indexes") / F.sum("rows")).alias("mean_index"),
        )
    )
