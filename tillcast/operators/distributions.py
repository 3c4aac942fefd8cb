"""Exact summaries and histograms of a ``value`` column per group, for groups of any size.

Spark's ``percentile`` holds all the distinct values of a group in one task. Here values are
counted first, cumulative counts are computed per block, and quantiles are derived from those.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.measures import finite_or_null
from tillcast.operators.blocks import BLOCK, Blocks
from tillcast.operators.joins import join_aggregates
from tillcast.operators.sequences import with_running_sums
from tillcast.sources.scratch import stage

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def describe(
    rows: DataFrame, group: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated quantiles per group.

    Null, NaN and infinite ``value`` entries are excluded; a group with only those has a count of 0.
    """
    values = rows.select(*group, finite_or_null(F.col("value")).alias("value"))
    counts = values.groupBy(*group, "value").agg(F.count("value").alias("weight"))
    return describe_counts(stage(counts, "value-counts"), group, quantiles)


def describe_measures(
    rows: DataFrame, group: Sequence[str], key: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Compute :func:`describe` statistics per group and ``measure``, for high-cardinality groups.

    Values seldom repeat, so partial aggregation in the scan would hold a counter for nearly every
    value. Rows are instead partitioned into blocks by group and ``key``, then counted per block.
    """
    measure_cols = [
        finite_or_null(measure).alias(name) for name, measure in measures.items()
    ]
    blocks = Blocks.plan(rows, [*group, key])
    partitioned = blocks.spread(
        blocks.assign(rows).select(BLOCK, *group, *measure_cols)
    )
    structs = [
        F.struct(F.lit(name).alias("measure"), F.col(name).alias("value"))
        for name in measures
    ]
    values = partitioned.select(BLOCK, *group, F.inline(F.array(*structs)))
    counts = (
        values.groupBy(*values.columns)
        .agg(F.count("value").alias("weight"))
        .drop(BLOCK)
    )
    return describe_counts(
        stage(counts, "value-counts"), [*group, "measure"], QUARTILES
    )


def describe_counts(
    counts: DataFrame, group: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute :func:`describe` statistics from staged counts (``weight``) of each ``value``."""
    value, weight = F.col("value"), F.col("weight")
    sum_exprs = {"weight": weight, "mass": weight * value}
    cumulative = with_running_sums(counts, sum_exprs, group, ["value"])
    mean = F.try_divide("mass_total", "weight_total")
    sum_squares = F.when(F.min(value) == F.max(value), 0.0).otherwise(
        F.sum(weight * (value - mean) * (value - mean))
    )
    return cumulative.groupBy(*group).agg(
        F.sum(weight).alias("value_count"),
        F.max(mean).alias("mean_value"),
        F.when(F.sum(weight) > 1, F.sqrt(sum_squares / (F.sum(weight) - 1))).alias(
            "std_value"
        ),
        F.min(value).alias("min_value"),
        *(
            _interpolate_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
        F.max(value).alias("max_value"),
    )


def _interpolate_quantile(quantile: float) -> Column:
    """Linearly interpolate the sorted values at the zero-based position quantile * (n - 1)."""
    position = (F.col("weight_total") - 1) * quantile
    lower = F.min(F.when(F.col("weight_so_far") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("weight_so_far") > F.ceil(position), F.col("value")))
    interpolated = lower + (upper - lower) * F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(interpolated)


def most_frequent(value: Column, weight: Column) -> Column:
    """Aggregate value counts to the non-null value with the highest weight, the smallest on ties.

    Unlike ``mode``, it keeps a single candidate per group instead of every distinct value.
    """
    sort_key = F.struct((-weight).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]


def bin_index(value: Column, low: Column, high: Column, bins: Column | int) -> Column:
    """Return the zero-based index of the value's bin among ``bins`` equal-width bins.

    The last bin includes ``high``. If the range is a single point, everything is in bin 0.
    """
    position = F.floor(F.try_divide(bins * (value - low), high - low))
    return F.least(F.coalesce(position, F.lit(0)), F.lit(bins) - 1).cast("int")


def histogram(
    rows: DataFrame, group: Sequence[str], bins: Column | int = 10
) -> DataFrame:
    """Count ``value`` in equal-width bins over each group's own range, including empty bins.

    ``bins`` may be an expression of the group columns. Null and infinite values are excluded, and
    the range of a constant group is widened by 0.5 on each side.
    """
    low = F.col("_low")
    high = F.col("_high")
    bin_no = F.col("bin_no")
    values = rows.withColumn("value", finite_or_null(F.col("value"))).where(
        F.col("value").isNotNull()
    )
    margin = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = values.groupBy(*group).agg(
        (F.min("value") - margin).alias("_low"),
        (F.max("value") + margin).alias("_high"),
    )
    binned = join_aggregates(values, ranges, group).withColumn(
        "bin_no", bin_index(F.col("value"), low, high, bins)
    )
    bin_counts = (
        binned.groupBy(*group, low, high, bin_no)
        .count()
        .groupBy(*group, low, high)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(bin_no, "count"))).alias(
                "_counts"
            )
        )
    )
    return bin_counts.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins) - 1))
    ).select(
        *group,
        bin_no,
        (low + bin_no * (high - low) / bins).alias("bin_low"),
        (low + (bin_no + 1) * (high - low) / bins).alias("bin_high"),
        F.coalesce(F.try_element_at("_counts", bin_no), F.lit(0)).alias("row_count"),
    )
