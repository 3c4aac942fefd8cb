import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_table, get_physical_plan, values
from tests.sample_data import day, make_df, report
from tillcast.operators.features import with_calendar, with_durations, with_lag_inputs
from tillcast.plans.preparation import horizon_features, training_features
from tillcast.queries import inputs
from tillcast.schemas import FUTURE_DAYS, LAG_INPUTS, MODEL_INPUTS, STORE_DAYS, STORES
from tillcast.settings import SAME_DAY_DIFFERENCES, FeatureSettings
from tillcast.sources.tables import create_small_dataframe

SERIES = [
    (1, 1, 500),
    (1, 2, 600),
    (1, 3, 1000),
    (1, 4, 2000),
    (2, 1, 5000),
    (2, 2, 6000),
]
SERIES += [(2, 4, 7000)]


@pytest.fixture
def history(spark):
    return make_df(
        spark, STORE_DAYS, (report(i, *entry) for i, entry in enumerate(SERIES))
    )


@pytest.mark.parametrize(
    ("settings", "column", "expected"),
    [
        (FeatureSettings(), "lag1", [None, 500, 600, 1000, None, 5000, 6000]),
        (FeatureSettings(), "rolling_3", [None, 500, 550, 700, None, 5000, 5500]),
        (FeatureSettings(), "diff1", [None, None, 100, 400, None, None, 1000]),
        (SAME_DAY_DIFFERENCES, "diff1", [None, 100, 400, 1000, None, 1000, 1000]),
        (
            FeatureSettings(across_stores=True),
            "rolling_3",
            [None, 500, 550, 700, 800, 3000, 5500],
        ),
        (
            FeatureSettings(across_stores=True),
            "lag1",
            [None, 500, 600, 1000, None, 5000, 6000],
        ),
    ],
)
def test_lag_features_match_hand_computed_values(history, settings, column, expected):
    assert values(with_lag_inputs(history, settings), "row_id", column) == list(
        enumerate(expected)
    )


def test_lag_features_support_custom_columns(spark):
    df = create_small_dataframe(
        spark, [("x", 2, 1.5), ("x", 1, 0.5)], "meter string, hour int, kwh double"
    )
    lagged_df = with_lag_inputs(df, measure="kwh", entity="meter", order=["hour"])
    assert values(lagged_df, "hour", "lag1") == [(1, None), (2, 0.5)]


def test_lag_features_become_null_later_in_forecast_horizon(spark):
    history = make_df(
        spark, STORE_DAYS, (report(n, 1, n, 1000 * n) for n in range(1, 9))
    )
    rows = ({**report(0, 1, 8 + step, None), "future_id": step} for step in range(1, 9))
    df = horizon_features(
        make_df(spark, FUTURE_DAYS, rows), history, make_df(spark, STORES, [])
    )
    assert df.columns[2:] == list(MODEL_INPUTS)
    assert values(df, "future_id", *LAG_INPUTS) == [
        (1, 8000, 2000, 7000, 5000, 1000, 7000),
        (2, None, 3000, 7500, 5500, None, None),
        (3, None, 4000, 8000, 6000, None, None),
        (4, None, 5000, None, 6500, None, None),
        (5, None, 6000, None, 7000, None, None),
        (6, None, 7000, None, 7500, None, None),
        (7, None, 8000, None, 8000, None, None),
        (8, None, None, None, None, None, None),
    ]


def test_durations_use_calendar_year_with_iso_week(spark):
    df = create_small_dataframe(
        spark,
        [
            (date(2013, 12, 29), 3, 2014, 10, 2013),
            (date(2013, 12, 30), None, 2014, 10, 2013),
        ],
        "sale_date date, competition_since_month int, competition_since_year int, "
        "promo2_since_week int, promo2_since_year int",
    )
    actual = values(with_durations(df), "sale_date", "competition_open", "promo_open")
    assert [row[1:] for row in actual] == [(-3, 10.5), (None, -2.25)]


def test_with_calendar_parses_date_strings_and_adds_only_missing_columns(spark):
    df = create_small_dataframe(
        spark, [("2013-12-30", 1999)], "sale_date string, sale_year int"
    )
    assert values(with_calendar(df)) == [("2013-12-30", 1999, 12, 1)]


def test_features_do_not_leak_current_or_future_sales(spark, history):
    stores = make_df(spark, STORES, [])
    modified_df = history.withColumn(
        "sales", F.when(F.col("sale_date") >= day(2), 9999).otherwise(F.col("sales"))
    )
    before_df, after_df = (
        training_features(df, stores).where(F.col("sale_date") <= day(2)).drop("sales")
        for df in (history, modified_df)
    )
    assert_same_table(before_df, after_df)


def test_features_are_independent_of_partitioning(spark, messy_dir, as_if_large):
    history, stores = inputs.read_validated_tables(spark, messy_dir)
    shuffled_df = history.repartition(5, "customers")
    assert_same_table(
        training_features(shuffled_df, stores), training_features(history, stores)
    )


def test_features_are_unchanged_after_shuffle_output_loss(
    spark, messy_dir, as_if_large
):
    features_df = training_features(*inputs.read_validated_tables(spark, messy_dir))
    expected = features_df.toArrow()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_table(features_df, expected)


def test_error_lists_missing_columns(spark, history):
    stores = make_df(spark, STORES, [])
    with pytest.raises(
        ValueError, match="the history lacks required columns: sales, promo"
    ):
        training_features(history.drop("sales", "promo"), stores)
    with pytest.raises(
        ValueError, match="the store table lacks required columns: assortment"
    ):
        training_features(history, stores.drop("assortment"))


def test_feature_plan_has_one_shuffle_and_no_python_udfs(spark, data_dir):
    plan = get_physical_plan(
        training_features(*inputs.read_validated_tables(spark, data_dir))
    )
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.count("Exchange") == operators.count("Window") == 1
    assert "Python" not in plan
