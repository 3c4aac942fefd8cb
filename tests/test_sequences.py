"""Tests that block-wise windows match native windows and split skewed groups across blocks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_same_table, get_physical_plan, values
from tillcast.operators import sequences
from tillcast.operators.blocks import BLOCK, Blocks
from tillcast.sources.tables import create_small_dataframe

GROUPINGS = [["name"], []]


def make_skewed_df(spark, num_rows):
    rng = random.Random(num_rows)
    names = ["hot", "hot", "hot", None, "", "～", "🎉"]
    rows = [
        (
            rng.choice(names),
            rng.choice([None, 1, 1, 1, 2]),
            row_id,
            rng.choice([None, 3, -8, 40]),
        )
        for row_id in rng.sample(range(10 * num_rows), num_rows)
    ]
    return create_small_dataframe(
        spark, rows, "name string, day int, id bigint, amount int"
    )


@pytest.mark.parametrize("group", GROUPINGS)
@pytest.mark.parametrize(("count", "depth"), [(3, 5), (30, 8), (5000, 8)])
def test_lagged_values_match_native_window(spark, as_if_large, group, count, depth):
    df = make_skewed_df(spark, count)
    offsets = range(1, depth + 1)
    result = sequences.with_lagged_values(df, ["amount"], group, ["day", "id"], depth)
    window = Window.partitionBy(*group).orderBy("day", "id")
    assert_same_table(
        result.select(
            "id", *(sequences.earlier("amount", k).alias(f"back{k}") for k in offsets)
        ),
        df.select(
            "id", *(F.lag("amount", k).over(window).alias(f"back{k}") for k in offsets)
        ),
    )


@pytest.mark.parametrize("group", GROUPINGS)
@pytest.mark.parametrize("count", [3, 30, 5000])
def test_running_sums_match_native_window(spark, as_if_large, group, count):
    df = make_skewed_df(spark, count)
    window = Window.partitionBy(*group)
    assert_same_table(
        sequences.with_running_sums(df, {"sum": F.col("amount")}, group, ["day", "id"]),
        df.select(
            "*",
            F.sum("amount").over(window.orderBy("day", "id")).alias("sum_so_far"),
            F.sum("amount").over(window).alias("sum_total"),
        ),
    )


def test_skewed_key_is_split_across_blocks(spark):
    is_hot_key = F.col("id") < 100_000
    df = spark.range(200_000).select(
        F.when(is_hot_key, 500).otherwise(F.pmod(F.hash("id"), 1000)).alias("store"),
        F.when(is_hot_key, 1).otherwise(F.pmod("id", 300)).alias("day"),
        "id",
    )
    blocks = Blocks.plan(df, ["store", "day", "id"], lookback=8)
    assigned_df = blocks.assign_with_lead_ins(df, ["store"])
    block_sizes = [size for _, size in assigned_df.groupBy(BLOCK).count().collect()]
    assert max(block_sizes) < 25_000
    assert 200_000 < sum(block_sizes) < 220_000


def test_latest_values_apply_group_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).select(F.pmod("id", 2).alias("side"), "id")
    latest_df = sequences.collect_latest_values(df, "id", 3, "last", ["side"], ["id"])
    assert values(latest_df) == [(0, [98, 96, 94]), (1, [99, 97, 95])]
    assert "row_number(), 3, Partial" in get_physical_plan(latest_df)


def test_block_size_is_bounded_for_large_tables(spark):
    df = spark.range(20_000_000)
    block_sizes = Blocks.plan(df, ["id"]).assign(df).groupBy(BLOCK).count()
    assert block_sizes.agg(F.max("count")).first()[0] < 1_000_000


def test_block_assignment_uses_first_key_unless_null_or_on_boundary(spark):
    keys = [(store, day) for store in (None, 1, 2, 3, 4) for day in (None, 1, 2)]
    boundary_indices = [2, 6, 8, 13]
    boundaries = [
        dict(zip(("store", "day"), keys[i], strict=True)) for i in boundary_indices
    ]
    blocks = Blocks(
        ("store", "day"), "struct<store:int,day:int>", boundaries, boundaries
    )
    assigned_df = blocks.assign(
        create_small_dataframe(spark, keys, "store int, day int").repartition(2)
    )
    assert values(assigned_df) == [
        (*key, sum(boundary <= i for boundary in boundary_indices))
        for i, key in enumerate(keys)
    ]
    assert "< store#" in get_physical_plan(assigned_df)
