"""Tests for joining store attributes to block-partitioned reports, using synthetic tables."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_table, get_physical_plan
from tests.options import paths_of_large_inputs
from tests.sample_data import make_df, report
from tillcast.plans.preparation import training_features
from tillcast.schemas import STORE_DAYS, STORES
from tillcast.settings import FeatureSettings


@pytest.fixture
def tables(spark):
    store_ids = [None, 1, 5, 5, 5, 5, 6, 8, 9]
    reports = [
        report(i, store_ids[i % len(store_ids)], i % 20, 500 + i) for i in range(400)
    ]
    stores = [
        {"store": key, "store_type": f"type {key}"} for key in (None, 0, 5, 6, 6, 9, 70)
    ]
    return make_df(spark, STORE_DAYS, reports), make_df(spark, STORES, stores)


@pytest.mark.parametrize("across_stores", [False, True])
def test_reports_are_shuffled_once_without_broadcast_join(spark, tables, across_stores):
    feature_settings = FeatureSettings(across_stores=across_stores)
    expected = training_features(*tables, features=feature_settings).toArrow()
    with paths_of_large_inputs(spark):
        actual = training_features(*tables, features=feature_settings)
        assert "hashpartitioning" not in get_physical_plan(actual)
        assert_same_table(actual, expected)


def test_join_matches_stores_when_key_types_sort_differently(spark, tables):
    history, stores = tables
    expected = training_features(history, stores).toArrow()
    with paths_of_large_inputs(spark):
        string_key_stores = stores.withColumn("store", F.col("store").cast("string"))
        assert_same_table(training_features(history, string_key_stores), expected)
