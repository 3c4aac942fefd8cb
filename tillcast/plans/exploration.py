"""Exploratory analysis of the raw history, on which the cleaning rules and features are based.

Most functions take ``reports``, the output of :func:`listed_reports`. Store-level analyses take
``history`` and ``stores`` instead, and join them only after aggregating.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.bitsets import word_index, bitset_agg
from tillcast.functions.calendar import strictly_between
from tillcast.functions.literals import literal_array
from tillcast.functions.measures import (
    finite_or_null,
    log_sales,
    sales_per_customer,
    total,
)
from tillcast.operators.correlation import correlation_matrix
from tillcast.operators.distributions import (
    QUARTILES,
    describe,
    describe_measures,
    histogram,
)
from tillcast.operators.features import REPORT_ORDER, with_calendar
from tillcast.operators.joins import lookup_join
from tillcast.operators.profiling import numeric_columns, get_top_rows, value_counts
from tillcast.operators.reshape import stack
from tillcast.operators.sampling import sample_per_group
from tillcast.operators.sequences import with_running_sums
from tillcast.operators.splits import Period
from tillcast.sources.scratch import stage
from tillcast.sources.tables import create_small_dataframe, write_table

# Chain-wide sales declined between these two dates (both exclusive).
DECLINE_PERIOD = (date(2014, 7, 1), date(2015, 1, 1))
# Sales per customer above this threshold are implausible.
EXTREME_RATIO_THRESHOLD = 20
FINE_BINS = 40
COARSE_BINS = 10
SUNDAY = 7


def listed_reports(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Join reports to their store attributes, dropping reports from unknown stores."""
    return lookup_join(history, stores, ["store"], "inner")


def ratio() -> Column:
    """Return the sales-per-customer expression for a report."""
    return sales_per_customer(F.col("sales"), F.col("customers"))


def holiday_value_counts(reports: DataFrame) -> DataFrame:
    """Return value counts for both holiday columns to reveal inconsistent encodings."""
    return value_counts(reports, ["state_holiday", "school_holiday"])


def measure_histograms(reports: DataFrame) -> DataFrame:
    """Compute a chain-wide histogram per measure, plus a separate one for extreme ratios."""
    measures = {
        "sales": F.col("sales"),
        "log_sales": log_sales(F.col("sales")),
        "customers": F.col("customers"),
        "ratio": ratio(),
        "extreme_ratio": F.when(ratio() > EXTREME_RATIO_THRESHOLD, ratio()),
    }
    bins = F.when(F.col("measure") == "extreme_ratio", COARSE_BINS).otherwise(FINE_BINS)
    return histogram(
        stack(reports, measures, "measure", keep=["row_id"]), ["measure"], bins
    )


def store_histograms(reports: DataFrame) -> DataFrame:
    """Compute histograms of customers and sales per customer, binned over each store's range."""
    measures = {"customers": F.col("customers"), "ratio": ratio()}
    bins = F.when(F.col("measure") == "ratio", COARSE_BINS).otherwise(FINE_BINS)
    values = stack(reports, measures, "measure", keep=["store", "row_id"])
    return histogram(values, ["store", "measure"], bins)


def store_summaries(reports: DataFrame) -> DataFrame:
    """Compute exact summary statistics of sales, customers and their ratio for each store."""
    measures = {
        "sales": F.col("sales"),
        "customers": F.col("customers"),
        "ratio": ratio(),
    }
    return describe_measures(reports, ["store"], "row_id", measures)


def store_type_distribution(reports: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and exact quartiles of daily sales for each store type."""
    sales = _filter_sales_with_store_type(reports).select(
        "store_type", F.col("sales").alias("value")
    )
    return describe(sales, ["store_type"]).select(
        "store_type",
        F.col("value_count").alias("row_count"),
        F.col("min_value").cast("int").alias("min_sales"),
        *QUARTILES,
        F.col("max_value").cast("int").alias("max_sales"),
    )


def store_type_sample(
    reports: DataFrame, sample_size: int = 1000, seed: int = 42
) -> DataFrame:
    """Draw an equal-sized random sample per store type, small enough to plot every point."""
    candidates = _filter_sales_with_store_type(reports).select(
        "row_id", "store_type", "store", "sale_date", "sales"
    )
    sampled = sample_per_group(candidates, ["store_type"], "row_id", sample_size, seed)
    return sampled.select(*candidates.columns, F.col("group_rows").alias("type_rows"))


def _filter_sales_with_store_type(reports: DataFrame) -> DataFrame:
    return reports.where(F.col("sales").isNotNull() & F.col("store_type").isNotNull())


def daily_totals(
    reports: DataFrame, decline: tuple[date, date] = DECLINE_PERIOD
) -> DataFrame:
    """Sum sales, log sales and sales per customer across all stores for each date."""
    return reports.groupBy("sale_date").agg(
        F.count("*").alias("row_count"),
        total("sales").alias("total_sales"),
        total(log_sales(F.col("sales"))).alias("total_log_sales"),
        total(finite_or_null(ratio())).alias("total_ratio"),
        F.count_if(finite_or_null(ratio()).isNull()).alias("infinite_ratios"),
        strictly_between(F.col("sale_date"), *decline).alias("in_decline"),
    )


def promo_intensity(
    reports: DataFrame, decline: tuple[date, date] = DECLINE_PERIOD
) -> DataFrame:
    """Count promotions per 100 reports during and outside the decline. A report can have two."""
    period = F.when(
        strictly_between(F.col("sale_date"), *decline), "declining"
    ).otherwise("stable")
    counts = reports.groupBy(period.alias("period_name")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("promo") == 1).alias("promo_rows"),
        F.count_if(F.col("promo2") == 1).alias("promo2_rows"),
    )
    promo_count = F.col("promo_rows") + F.col("promo2_rows")
    return counts.withColumn("intensity", 100 * promo_count / F.col("row_count"))


def seasonal_profile(reports: DataFrame) -> DataFrame:
    """Compute mean sales and sales per customer by store type, promotion flags and ISO week."""
    group_cols = ["store_type", "promo", "promo2"]
    return (
        with_calendar(reports.dropna(subset=group_cols))
        .groupBy(*group_cols, "week_of_year")
        .agg(
            F.count("*").alias("row_count"),
            F.avg("sales").alias("mean_sales"),
            F.avg(finite_or_null(ratio())).alias("mean_ratio"),
        )
    )


def missingness_grid(reports: DataFrame) -> DataFrame:
    """Build a dense store-date grid with ``sales_missing`` as 0, 1 (all null) or null (no report).

    Each reported day is exploded to fill the gap after it, and a store's first also fills the gap
    before it. The grid is thus generated within partitions and never joined or shuffled.
    """
    dates = Period.of(reports).dates
    calendar = create_small_dataframe(
        reports.sparkSession, enumerate(dates), "day int, sale_date date"
    )
    store_days = (
        reports.groupBy("store", "sale_date")
        .agg(F.count("*").alias("rows"), _all_sales_null())
        .join(F.broadcast(calendar), "sale_date")
    )
    store_window = Window.partitionBy("store").orderBy("day")
    day_ranges = store_days.withColumns(
        {
            "from_day": F.when(F.lag("day").over(store_window).isNull(), 0).otherwise(
                F.col("day")
            ),
            "to_day": F.lead("day", 1, len(dates)).over(store_window) - 1,
        }
    )
    is_reported = F.col("grid_day") == F.col("day")
    return day_ranges.withColumn(
        "grid_day", F.explode(F.sequence("from_day", "to_day"))
    ).select(
        "store",
        F.get(literal_array(dates, "date"), "grid_day").alias("sale_date"),
        F.when(is_reported, F.col("rows")).otherwise(0).alias("row_count"),
        F.when(is_reported, F.col("all_null")).alias("sales_missing"),
    )


def missingness_matrix(reports: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return :func:`missingness_grid` codes for a heat map: a row per store, a column per date.

    Each store's dates are aggregated into bitsets; a pivot would hold a number per store and date.
    """
    calendar = create_small_dataframe(
        reports.sparkSession, enumerate(dates), "day int, sale_date date"
    )
    day = F.col("day")
    days_by_status = {"reported": day, "sold": F.when(F.col("sales").isNotNull(), day)}
    bitset_words = [
        bitset_agg(F.when(word_index(day) == word, days)).alias(f"{status}_{word}")
        for word in range(len(dates) // 64 + 1)
        for status, days in days_by_status.items()
    ]
    code_exprs = [
        f"CASE WHEN bit_get(sold_{i // 64}, {i % 64}) = 1 THEN 0 "
        f"WHEN bit_get(reported_{i // 64}, {i % 64}) = 1 THEN 1 END AS `{sale_date}`"
        for i, sale_date in enumerate(dates)
    ]
    indexed = reports.join(F.broadcast(calendar), "sale_date", "left")
    return indexed.groupBy("store").agg(*bitset_words).selectExpr("store", *code_exprs)


def write_missingness_matrix(reports: DataFrame, path: str) -> DataFrame:
    """Write the missingness matrix for all reported dates and return each store's row as a string.

    ``cells`` has one character per date from ``first_date`` to ``last_date``: the code, or a dot
    where the store has no report.
    """
    dates = Period.of(reports).dates
    matrix = write_table(missingness_matrix(reports, dates), path)
    codes = F.array(*map(str, dates)).cast("array<string>")
    return matrix.select(
        "store",
        F.lit(min(dates, default=None)).cast("date").alias("first_date"),
        F.lit(max(dates, default=None)).cast("date").alias("last_date"),
        F.array_join(codes, "", null_replacement=".").alias("cells"),
    )


def _all_sales_null() -> Column:
    return (F.count("sales") == 0).cast("int").alias("all_null")


def closed_day_sales(reports: DataFrame) -> DataFrame:
    """Return a one-row summary of sales recorded while stores were closed."""
    return reports.where(F.col("is_open") == 0).agg(
        F.count("*").alias("closed_rows"),
        F.count_if(F.col("sales") != 0).alias("rows_with_sales"),
        total("sales").alias("total_sales"),
    )


def correlations(reports: DataFrame) -> DataFrame:
    """Compute pairwise correlations between numeric columns, including derived measures."""
    variables = with_calendar(reports.drop("row_id")).withColumns(
        {
            "ratio": ratio(),
            "log_sales": log_sales(F.col("sales")),
            "sales_missing": F.col("sales").isNull().cast("int"),
        }
    )
    return correlation_matrix(variables, numeric_columns(variables))


def busiest_days(reports: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``count`` reports by number of customers."""
    selected = reports.select(
        "row_id", "store", "sale_date", "store_type", "customers", "sales"
    )
    order_by = [F.desc_nulls_last("customers"), "store", *REPORT_ORDER]
    return get_top_rows(selected, order_by, count).select("place", *selected.columns)


def extreme_ratio_rows(
    reports: DataFrame, threshold: float = EXTREME_RATIO_THRESHOLD
) -> DataFrame:
    """Return the reports whose sales per customer exceed ``threshold``."""
    return reports.select(
        "row_id",
        "store",
        "sale_date",
        "store_type",
        "sales",
        "customers",
        ratio().alias("ratio"),
    ).where(F.col("ratio") > threshold)


def _aggregate_known_stores(
    df: DataFrame, stores: DataFrame, *agg_exprs: Column
) -> DataFrame:
    return df.groupBy("store").agg(*agg_exprs).join(stores, "store", "left_semi")


def sunday_stores(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Return stores that open on Sundays, with their open Sunday count and a never-closed flag."""
    is_open = F.col("is_open")
    open_sunday = F.when(
        (is_open == 1) & (F.col("day_of_week") == SUNDAY), F.col("sale_date")
    )
    return _aggregate_known_stores(
        history,
        stores,
        F.count_distinct(open_sunday).alias("open_sundays"),
        (F.count_if(is_open == 0) == 0).alias("never_closed"),
    ).where(F.col("open_sundays") > 0)


def extreme_ratio_stores(
    history: DataFrame, stores: DataFrame, threshold: float = EXTREME_RATIO_THRESHOLD
) -> DataFrame:
    """Rank stores by their number of extreme-ratio reports; ties share a rank.

    Ranks are computed on the distinct counts to avoid a global sort of the stores.
    """
    store_counts = _aggregate_known_stores(
        history,
        stores,
        F.count_if(ratio() > threshold).alias("extreme_rows"),
        F.count("*").alias("row_count"),
    )
    outliers = stage(store_counts.where(F.col("extreme_rows") > 0), "extreme-stores")
    tie_groups = outliers.groupBy("extreme_rows").agg(
        F.count("*").alias("tied"), (-F.col("extreme_rows")).alias("mildness")
    )
    ranks = with_running_sums(
        tie_groups, {"stores": F.col("tied")}, [], ["mildness"]
    ).select(
        "extreme_rows", (F.col("stores_so_far") - F.col("tied") + 1).alias("store_rank")
    )
    return lookup_join(outliers, ranks, ["extreme_rows"]).select(
        *outliers.columns, "store_rank"
    )


def find_outlier_stores(history: DataFrame, stores: DataFrame) -> dict[str, int]:
    """Find the store with the most customers in a day and the one with the most extreme ratios."""
    store_metrics = _aggregate_known_stores(
        history,
        stores,
        F.max("customers").cast("bigint").alias("most_customers"),
        F.sum(F.when(ratio() > EXTREME_RATIO_THRESHOLD, 1)).alias(
            "most_extreme_ratios"
        ),
    )
    top_stores = store_metrics.agg(
        *(
            F.min(F.when(F.isnotnull(metric), F.struct(-F.col(metric), "store")))[
                "store"
            ].alias(metric)
            for metric in ("most_customers", "most_extreme_ratios")
        )
    ).first()
    return {
        metric: store
        for metric, store in top_stores.asDict().items()
        if store is not None
    }


def get_store_histories(
    history: DataFrame, stores: DataFrame, store: int | None = None
) -> DataFrame:
    """Return all reports for ``store`` (default: the outlier stores), once per selection reason.

    A store that is not in ``stores`` yields no rows.
    """
    if store is None:
        selected = find_outlier_stores(history, stores)
    else:
        selected = (
            {}
            if stores.where(F.col("store") == store).isEmpty()
            else {"requested": store}
        )
    reasons = create_small_dataframe(
        history.sparkSession, selected.items(), "reason string, store bigint"
    )
    reports = history.where(F.col("store").isin(list(selected.values())))
    return reports.join(F.broadcast(reasons), "store").select(
        "reason",
        "row_id",
        "store",
        "sale_date",
        "sales",
        "customers",
        ratio().alias("ratio"),
    )
