import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_table, get_physical_plan
from tillcast.operators.joins import lookup_join


@pytest.fixture
def rows(spark):
    key = F.when(F.col("id") < 4000, 3).when(F.col("id") < 7000, F.pmod("id", 60))
    return spark.range(8000).select(key.alias("key"), "id")


@pytest.fixture
def lookup(spark):
    return spark.range(50).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("twice")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(rows, lookup, as_if_large, how):
    assert_same_table(
        lookup_join(rows, lookup, ["key"], how), rows.join(lookup, "key", how)
    )


def test_skewed_key_is_spread_across_partitions(rows, lookup, as_if_large, set_option):
    set_option("spark.sql.adaptive.enabled", "false")
    joined_df = lookup_join(rows, lookup, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    tasks = (
        joined_df.groupBy("task")
        .agg(F.count("*").alias("rows"), F.max("twice"))
        .collect()
    )
    assert max(task.rows for task in tasks) < 2000


def test_lookup_is_broadcast_only_within_threshold(rows, lookup, set_option):
    assert "SortMergeJoin" not in get_physical_plan(lookup_join(rows, lookup, ["key"]))
    set_option("spark.sql.autoBroadcastJoinThreshold", "100")
    assert "SortMergeJoin" in get_physical_plan(lookup_join(rows, lookup, ["key"]))


def test_rejects_join_type_incompatible_with_salting(rows, lookup):
    with pytest.raises(ValueError, match="full"):
        lookup_join(rows, lookup, ["key"], "full")
