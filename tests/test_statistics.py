"""Test exact statistics against hand-computed values and NumPy, and sketches against exact counts."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_table, values
from tests.sample_data import day
from tillcast.operators import sampling
from tillcast.operators.correlation import correlation_matrix, pearson
from tillcast.operators.distributions import describe, histogram
from tillcast.operators.metrics import (
    flag_best_candidate,
    r_squared,
    rounded_error_metrics,
)
from tillcast.operators.profiling import distinct_count, duplicate_counts
from tillcast.plans import sketches
from tillcast.queries import inputs
from tillcast.sources.tables import create_small_dataframe


def make_grouped_df(spark, **groups):
    rows = [
        (name, value) for name, group_values in groups.items() for value in group_values
    ]
    return create_small_dataframe(spark, rows, "name string, value double")


def test_describe_matches_hand_computed_statistics(spark):
    df = make_grouped_df(
        spark, a=[4, 2, None, 1, 3, math.inf], b=[0.1] * 3, c=[5], d=[None, math.nan]
    )
    assert values(describe(df, ["name"])) == [
        ("a", 4, 2.5, pytest.approx(1.290994), 1, 1.75, 2.5, 3.25, 4),
        ("b", 3, pytest.approx(0.1), 0, 0.1, 0.1, 0.1, 0.1, 0.1),
        ("c", 1, 5, None, 5, 5, 5, 5, 5),
        ("d", 0, *[None] * 7),
    ]


def test_histogram_includes_upper_bound_and_keeps_empty_bins(spark):
    df = make_grouped_df(spark, a=[0, 1, 5, 10, None, math.inf], b=[7, 7], c=[None])
    assert values(histogram(df, ["name"], bins=2)) == [
        ("a", 0, 0, 5, 2),
        ("a", 1, 5, 10, 2),
        ("b", 0, 6.5, 7, 0),
        ("b", 1, 7, 7.5, 2),
    ]


def test_duplicate_and_distinct_counts_treat_nulls_as_equal(spark):
    df = create_small_dataframe(spark, [(1, None)] * 3, "a int, b int")
    assert values(duplicate_counts(df)) == [(3, 1, 2)]
    assert values(distinct_count(df, "b")) == [(1,)]


def test_correlations_are_pairwise_and_stable_with_large_offsets(spark, set_option):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.integers(0, 50, (900, 3)).cumsum(axis=1), columns=[*"abc"])
    pdf = pdf.astype(float).mask(rng.random(pdf.shape) < 0.2)
    pdf["constant"] = 0.1
    pdf["constant_with_a"] = np.where(pdf["a"].isna(), rng.random(900), 0.7)
    pdf["empty"] = np.nan
    df = spark.createDataFrame(pdf.assign(a=pdf["a"] + 1e9)).repartition(3)
    expected = pdf.corr()
    non_null = pdf.notna().astype(int)
    result = correlation_matrix(df, list(pdf)).collect()
    assert len(result) == 15
    for a, b, pair_count, correlation in result:
        assert pair_count == non_null[a] @ non_null[b]
        if {a, b} & {"constant", "empty"} or (a, b) == ("constant_with_a", "a"):
            assert correlation is None
        else:
            assert correlation == pytest.approx(expected.loc[a, b], abs=1e-8)


@pytest.mark.parametrize(
    ("actual", "predicted", "expected"),
    [
        ([1, 2, 3, 6], [1, 3, 3, 4], (1.25, 1.12, 9 / 14)),
        ([0.1] * 3, [0.1] * 3, (0, 0, 1)),
        ([2, 2], [2, 4], (2, 1.41, 0)),
    ],
)
def test_regression_metrics(spark, actual, predicted, expected):
    df = create_small_dataframe(
        spark, zip(actual, predicted, strict=True), "y double, guess double"
    )
    columns = F.col("y"), F.col("guess")
    metrics = df.agg(*rounded_error_metrics(*columns), r_squared(*columns)).first()
    assert tuple(metrics) == pytest.approx(expected)


def test_best_candidate_tie_selects_first(spark):
    scores = [(1, 0.25), (1, 0.25), (2, 0.25), (2, 0.75), (3, 0.5), (3, 0.5)]
    flagged_df = flag_best_candidate(
        create_small_dataframe(spark, scores, "candidate int, r2 double"), ["candidate"]
    )
    assert values(flagged_df.where("is_best"), "candidate", "mean_r2") == [(2, 0.5)] * 2


def test_group_samples_are_exact_size_uniform_and_independent_of_partitioning(spark):
    df = spark.range(30_000).select("id", (F.col("id") < 40).alias("rare"))
    sample = sampling.sample_per_group(df, ["rare"], "id", 1000, seed=42)
    sizes = sample.groupBy("rare", "group_rows").agg(
        F.count_distinct("id"), F.count("*")
    )
    assert values(sizes) == [(False, 29_960, 1000, 1000), (True, 40, 40, 40)]
    majority_ids = np.array(values(sample.where("NOT rare"), "id")).ravel()
    assert np.abs(majority_ids / 30_000 - np.arange(1000) / 1000).max() < 0.06
    reordered_df = df.orderBy(F.desc("id")).coalesce(3)
    assert_same_table(
        sampling.sample_per_group(reordered_df, ["rare"], "id", 1000, seed=42), sample
    )
    assert values(
        sampling.sample_per_group(df, ["rare"], "id", 1000, seed=1)
    ) != values(sample)


def test_permuted_column_preserves_values_and_is_uncorrelated(spark):
    paired_df = sampling.with_permuted_column(
        spark.range(9000), "id", "donor", "id", 9000, seed=42
    )
    original, permuted = np.array(values(paired_df)).T
    assert sorted(permuted) == list(original)
    assert abs(np.corrcoef(original, permuted)[0, 1]) < 0.05


@pytest.fixture(params=["odd rows", "more values than a sketch holds"])
def history(request, spark, messy_dir):
    if request.param == "odd rows":
        return inputs.history(spark, messy_dir)
    heavy_tailed = F.floor(F.pow(1e6, F.rand(1))).cast("int")
    return spark.range(0, 300_000, 1, 3).select(
        F.floor(F.rand(2) * 40_000).alias("store"),
        F.date_add(F.lit(day(1)), F.pmod("id", 70).cast("int")).alias("sale_date"),
        heavy_tailed.alias("sales"),
        F.nullif(F.floor(F.rand(3) * F.rand(4) * 3000).cast("int"), F.lit(7)).alias(
            "customers"
        ),
    )


def test_approximate_quantiles_are_within_rank_error_bound(history):
    pdf = history.toArrow().to_pandas()
    pdf["ratio"] = pdf["sales"] / pdf["customers"].where(pdf["customers"] > 0)
    result = sketches.estimate_quantiles(history).collect()
    assert len(result) == 21
    for measure, per_mille, count, estimate in result:
        sorted_values = np.sort(pdf[measure].dropna())
        min_rank = max(math.floor((per_mille - 0.5) / 1000 * count), 1)
        max_rank = min(math.ceil((per_mille + 0.5) / 1000 * count) + 1, count)
        assert count == len(sorted_values)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approximate_distinct_counts_are_within_five_percent(history):
    pdf = (
        history.select("store", F.col("sale_date").cast("string")).toArrow().to_pandas()
    )
    result = sketches.estimate_reporting_counts(history).collect()
    periods = {"all", *pdf["sale_date"].str[:4], *pdf["sale_date"].str[:7]}
    assert sorted(row.period_name for row in result) == sorted(periods)
    for period, row_count, store_count, store_day_count in result:
        period_pdf = pdf[pdf["sale_date"].str.startswith(period.removesuffix("all"))]
        assert row_count == len(period_pdf)
        assert store_count == pytest.approx(period_pdf["store"].nunique(), rel=0.05)
        assert store_day_count == pytest.approx(
            len(period_pdf.drop_duplicates()), rel=0.05
        )


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(history):
    table = history.toArrow()
    result = sketches.estimate_frequent_values(history).collect()
    for measure in ("sales", "customers"):
        exact_counts = Counter(table[measure].drop_null().to_pylist())
        tolerance = exact_counts.total() * 0.0005
        estimates = {
            row.frequent_value: row for row in result if row.measure == measure
        }
        assert {
            value for value, n in exact_counts.items() if n >= 2 * tolerance
        } <= set(estimates)
        for value, row in estimates.items():
            assert row.value_count == exact_counts.total()
            assert (
                exact_counts[value]
                >= tolerance
                >= abs(row.approx_count - exact_counts[value])
            )


def test_pearson_is_null_for_constant_column_across_partitions(spark):
    df = spark.range(0, 147, 1, 3).select(
        "id", (F.signum(F.col("id") + 1) * 403).alias("same")
    )
    result = df.agg(
        pearson(F.col("id"), F.col("same")), pearson(F.col("id"), -F.col("id"))
    )
    assert tuple(result.first()) == (None, pytest.approx(-1))
