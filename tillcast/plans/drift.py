"""Measure drift between a model's training inputs and the inputs uploaded for scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.measures import finite_or_null
from tillcast.operators.reshape import fill_missing_keys, stack
from tillcast.operators.sequences import with_running_sums
from tillcast.schemas import NUMERIC_INPUTS, require_columns
from tillcast.sources.scratch import stage


def compute_input_drift(training_rows: DataFrame, upload_rows: DataFrame) -> DataFrame:
    """Return missing rates, training range and out-of-range upload row count per numeric input.

    ``ks_distance`` is the exact Kolmogorov-Smirnov distance between the datasets, or null if either
    has no values. Null, NaN and infinite values count as missing. Value counts are computed first
    and then accumulated in blocks, so no task holds all the values of an input.
    """
    datasets = {"train": training_rows, "upload": upload_rows}
    value = F.col("value")
    valid_counts = {
        side: F.when(value.isNotNull(), F.col(side)).otherwise(0) for side in datasets
    }
    counts = stage(_value_counts(datasets), "input-value-counts")
    cumulative_counts = with_running_sums(
        counts, valid_counts, ["input_name"], ["value"]
    )

    def missing_share(side: str) -> Column:
        share = F.try_divide(F.sum(F.col(side) - valid_counts[side]), F.sum(side))
        return share.alias(f"{side}_missing_share")

    def empirical_cdf(side: str) -> Column:
        return F.try_divide(f"{side}_so_far", f"{side}_total")

    train_value = F.when(F.col("train") > 0, value)
    train_cumsum = F.col("train_so_far")
    train_total = F.col("train_total")
    is_outside = (train_total > 0) & (
        (train_cumsum == 0) | (train_cumsum - valid_counts["train"] == train_total)
    )
    drift = cumulative_counts.groupBy("input_name").agg(
        *map(missing_share, datasets),
        F.min(train_value).alias("train_min"),
        F.max(train_value).alias("train_max"),
        F.sum(F.when(is_outside, valid_counts["upload"])).alias("outside_rows"),
        F.max(F.abs(empirical_cdf("train") - empirical_cdf("upload"))).alias(
            "ks_distance"
        ),
    )
    return fill_missing_keys(drift, ["input_name"], zip(NUMERIC_INPUTS)).fillna(
        {"outside_rows": 0}
    )


def _value_counts(datasets: dict[str, DataFrame]) -> DataFrame:
    """Count the occurrences of each input's values, with one count column per dataset."""
    numeric_cols = [finite_or_null(F.col(name)).alias(name) for name in NUMERIC_INPUTS]
    for side, df in datasets.items():
        require_columns(df, NUMERIC_INPUTS, f"the {side} side")
    left, right = (
        df.select(F.lit(side).alias("side"), *numeric_cols)
        for side, df in datasets.items()
    )
    input_cols = {name: F.col(name) for name in NUMERIC_INPUTS}
    values = stack(left.union(right), input_cols, "input_name", keep=["side"])
    return values.groupBy("input_name", "value").agg(
        *(F.count_if(F.col("side") == side).alias(side) for side in datasets)
    )
