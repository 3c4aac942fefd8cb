"""Pre-training data quality checks on the history, and an audit of the impact of cleaning."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.calendar import iso_weekday
from tillcast.functions.measures import total
from tillcast.operators import cleaning
from tillcast.operators.correlation import pearson
from tillcast.operators.features import with_lag_inputs
from tillcast.operators.joins import join_aggregates, lookup_join
from tillcast.operators.reshape import fill_missing_keys, stack
from tillcast.schemas import LAG_INPUTS
from tillcast.settings import CleaningRules, Settings
from tillcast.sources.scratch import stage
from tillcast.sources.tables import write_table

LEAK_TOLERANCE = 0.001


def _failure_conditions() -> dict[str, Column]:
    """Map each check name to the condition under which a row fails it."""
    sales = F.col("sales")
    customers = F.col("customers")
    flags_are_valid = (
        F.col("is_open").isin(0, 1)
        & F.col("promo").isin(0, 1)
        & F.col("school_holiday").isin(0, 1)
    )
    return {
        "null_measure": sales.isNull() | customers.isNull(),
        "negative_measure": (sales < 0) | (customers < 0),
        "closed_with_sales": (F.col("is_open") == 0) & (sales > 0),
        "sales_without_customers": (sales > 0) & (customers == 0),
        "wrong_weekday": ~F.col("day_of_week").eqNullSafe(
            iso_weekday(F.col("sale_date"))
        ),
        "bad_flag": ~flags_are_valid.eqNullSafe(True),
        "unknown_store": F.col("is_listed").isNull(),
        "repeated_day": F.col("row_id") > F.col("first_row_id"),
    }


def failing_rows(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the rows that fail at least one check, with the check names in ``failed_checks``."""
    duplicate_keys = (
        history.groupBy("store", "sale_date")
        .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("reports"))
        .where(F.col("reports") > 1)
        .drop("reports")
    )
    known_stores = stores.select("store", F.lit(True).alias("is_listed"))
    joined = join_aggregates(history, duplicate_keys, ["store", "sale_date"], "left")
    checks = _failure_conditions()
    failed_names = F.concat_ws(
        ",", *(F.when(fails, name) for name, fails in checks.items())
    )
    return (
        lookup_join(joined, known_stores, ["store"])
        .where(F.greatest(*checks.values()))
        .select(*history.columns, F.split(failed_names, ",").alias("failed_checks"))
    )


def run_quality_checks(
    history: DataFrame, stores: DataFrame, failures_path: str
) -> DataFrame:
    """Write the failing rows and return the number of rows and stores that fail each check."""
    failures = write_table(failing_rows(history, stores), failures_path)
    check_names = list(_failure_conditions())
    store_counts = failures.groupBy("store").agg(
        *(
            F.count_if(F.array_contains("failed_checks", name)).alias(name)
            for name in check_names
        )
    )
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            total(name).alias("failing_rows"),
            F.count_if(F.col(name) > 0).alias("failing_stores"),
        )
        for name in check_names
    ]
    return store_counts.agg(F.array(*results).alias("checks")).select(
        F.inline("checks")
    )


def cleaning_audit(
    history: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """For each store, count the rows each rule drops or changes and sum sales before and after."""
    outcome = F.col("outcome")
    cleaned_sales = F.when(outcome == cleaning.KEPT, F.col("sales")).when(
        outcome == cleaning.ZEROED, rules.replacement
    )
    return (
        cleaning.with_cleaning_outcome(history, rules)
        .groupBy("store")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(outcome == cleaning.DROPPED_SALES).alias("dropped_by_sales"),
            F.count_if(outcome == cleaning.DROPPED_CUSTOMERS).alias(
                "dropped_by_customers"
            ),
            F.count_if(outcome == cleaning.ZEROED).alias("zeroed_rows"),
            F.count_if(outcome == cleaning.KEPT).alias("unchanged_rows"),
            total("sales").alias("sales_before"),
            total(cleaned_sales).alias("sales_after"),
        )
    )


def reporting_gaps(history: DataFrame) -> DataFrame:
    """Find the date ranges with no sales data between each store's reported dates.

    ``stores_sharing`` counts stores with an identical gap; a high count suggests a central outage.
    """
    reported = (
        history.where(F.col("sales").isNotNull())
        .select("store", "sale_date")
        .distinct()
    )
    previous_date = F.lag("sale_date").over(
        Window.partitionBy("store").orderBy("sale_date")
    )
    intervals = reported.select(
        "store",
        F.date_add(previous_date, 1).alias("gap_start"),
        F.date_sub("sale_date", 1).alias("gap_end"),
    ).withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1)
    gaps = stage(intervals.where(F.col("gap_days") > 0), "gaps")
    stores_per_gap = gaps.groupBy("gap_start", "gap_end").agg(
        F.count("*").alias("stores_sharing")
    )
    joined = lookup_join(gaps, stores_per_gap, ["gap_start", "gap_end"])
    return joined.select(*gaps.columns, "stores_sharing")


def ratio_outliers(history: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Return the rows whose sales per customer are z-score outliers within their store."""
    ratios = history.where((F.col("sales") > 0) & (F.col("customers") > 0)).select(
        "row_id",
        "store",
        "sale_date",
        F.try_divide("sales", "customers").alias("ratio"),
    )
    store_stats = ratios.groupBy("store").agg(
        F.avg("ratio").alias("store_mean"),
        F.when(F.min("ratio") < F.max("ratio"), F.stddev_samp("ratio")).alias(
            "store_std"
        ),
    )
    z_score = F.try_divide(F.col("ratio") - F.col("store_mean"), "store_std")
    return (
        join_aggregates(ratios, store_stats, ["store"])
        .select(*ratios.columns, "store_mean", "store_std", z_score.alias("z_score"))
        .where(F.abs("z_score") > z_threshold)
    )


def leakage_audit(
    features: DataFrame, input_cols: tuple[str, ...] = LAG_INPUTS
) -> DataFrame:
    """Detect target leakage by checking whether any feature, or sum of two, equals sales."""
    terms = {name: F.col(name) for name in input_cols}
    terms |= {f"{a}+{b}": F.col(a) + F.col(b) for a, b in combinations(input_cols, 2)}
    value, sales = F.col("value"), F.col("sales")
    term_stats = (
        stack(features, terms, "term", keep=["sales"])
        .groupBy("term")
        .agg(
            F.count(value).alias("row_count"),
            F.count_if(F.abs(value - sales) <= LEAK_TOLERANCE).alias("matching_rows"),
            pearson(value, sales).alias("correlation"),
        )
    )
    all_term_stats = fill_missing_keys(term_stats, ["term"], zip(terms))
    has_leakage = (F.col("row_count") > 0) & (
        F.col("matching_rows") == F.col("row_count")
    )
    return all_term_stats.fillna(0, ["row_count", "matching_rows"]).withColumn(
        "leaks", has_leakage
    )


def write_quality_report(
    history: DataFrame, stores: DataFrame, path: str, settings: Settings = Settings()
) -> DataFrame:
    """Write all data quality tables to the new directory ``path`` and return the failure counts."""
    features = with_lag_inputs(
        cleaning.clean(history, settings.cleaning), settings.features
    )
    write_table(cleaning_audit(history, settings.cleaning), f"{path}/cleaning_audit")
    write_table(reporting_gaps(history), f"{path}/reporting_gaps")
    write_table(ratio_outliers(history), f"{path}/ratio_outliers")
    write_table(leakage_audit(features), f"{path}/leakage_audit")
    return write_table(
        run_quality_checks(history, stores, f"{path}/failing_rows"), f"{path}/failures"
    )
