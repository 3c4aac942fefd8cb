"""Approximate profiling with sketches, each using one scan and bounded state per task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillcast.execution import get_shuffle_partitions

PER_MILLES = (1, 10, 250, 500, 750, 990, 999)

# A KLL sketch of this size has a rank error of about 1 in 10,000.
QUANTILE_SKETCH_SIZE = 32_768
# 2**14 registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def _group_by_partition_bucket(history: DataFrame, *keys: Column) -> GroupedData:
    """Group for the first stage of a two-stage aggregation, so no task merges every task's sketch.

    A retried task maps to the same bucket, and the error bounds hold for any grouping.
    """
    bucket = F.spark_partition_id() % get_shuffle_partitions(history.sparkSession)
    return history.withColumn("_task_group", bucket).groupBy("_task_group", *keys)


def estimate_quantiles(
    history: DataFrame, per_milles: Sequence[int] = PER_MILLES
) -> DataFrame:
    """Estimate quantiles of sales, customers and their ratio, for choosing cleaning thresholds."""
    measures = {
        "sales": F.col("sales").cast("double"),
        "customers": F.col("customers").cast("double"),
        "ratio": F.when(F.col("customers") > 0, F.col("sales") / F.col("customers")),
    }
    probabilities = [per_mille / 1000 for per_mille in per_milles]
    partial_sketches = _group_by_partition_bucket(history).agg(
        *(
            F.kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE).alias(name)
            for name, value in measures.items()
        )
    )
    merged = (
        partial_sketches.unpivot([], list(measures), "measure", "sketch")
        .groupBy("measure")
        .agg(F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
    )
    estimates = F.kll_sketch_get_quantile_double("sketch", F.lit(probabilities))
    per_measure = merged.withColumn(
        "estimates", F.when(F.col("value_count") > 0, estimates)
    )
    return per_measure.select(
        "*", F.posexplode("estimates").alias("at", "estimate")
    ).select(
        "measure",
        F.get(F.lit(list(per_milles)), "at").alias("per_mille"),
        "value_count",
        "estimate",
    )


def estimate_reporting_counts(history: DataFrame) -> DataFrame:
    """Estimate distinct store and store-day counts per month, per year and overall.

    Only monthly HLL sketches are built from rows; they are merged for yearly and overall counts.
    """
    store_day_hash = F.xxhash64("store", "sale_date")
    by_month = _group_by_partition_bucket(
        history, F.trunc("sale_date", "month").alias("month")
    )
    monthly_sketches = by_month.agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("store", DISTINCT_SKETCH_BITS).alias("stores"),
        F.hll_sketch_agg(store_day_hash, DISTINCT_SKETCH_BITS).alias("store_days"),
    )
    periods = [
        F.date_format("month", "yyyy-MM"),
        F.date_format("month", "yyyy"),
        F.lit("all"),
    ]
    return (
        monthly_sketches.withColumn("period_name", F.explode(F.array(*periods)))
        .groupBy("period_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("stores")).alias("approx_stores"),
            F.hll_sketch_estimate(F.hll_union_agg("store_days")).alias(
                "approx_store_days"
            ),
        )
    )


def estimate_frequent_values(
    history: DataFrame,
    measures: Sequence[str] = ("sales", "customers"),
    support: float = 0.001,
) -> DataFrame:
    """Find every value that occurs in at least a ``support`` fraction of a measure's non-null rows.

    Values below half that frequency are excluded. The sketch tracks 20 / support values, which
    keeps the frequency error within a fifth of ``support``.
    """
    top_k = F.lit(round(2 / support))
    max_tracked = F.lit(round(20 / support))

    def estimate_top_k(name: str) -> DataFrame:
        partial_sketches = _group_by_partition_bucket(
            history.where(F.col(name).isNotNull())
        ).agg(
            F.count("*").alias("rows"),
            F.call_function("approx_top_k_accumulate", F.col(name), max_tracked).alias(
                "sketch"
            ),
        )
        merged = partial_sketches.groupBy(F.lit(name).alias("measure")).agg(
            F.sum("rows").alias("value_count"),
            F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
                "sketch"
            ),
        )
        estimate = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
        return merged.withColumn("leaders", estimate)

    sketches = map(estimate_top_k, measures)
    top_values = reduce(DataFrame.unionByName, sketches).select(
        "*", F.inline("leaders")
    )
    return top_values.where(
        F.col("count") >= 0.75 * support * F.col("value_count")
    ).select(
        "measure",
        F.col("item").alias("frequent_value"),
        "value_count",
        F.col("count").alias("approx_count"),
    )
