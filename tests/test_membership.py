import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_table
from tillcast.operators import membership
from tillcast.operators.membership import KeySet


@pytest.fixture
def rows(spark):
    return spark.range(20_000).select(
        F.nullif(F.col("id") % 10_000, F.lit(20)).alias("key"), "id"
    )


@pytest.fixture
def listed(rows):
    """Return two copies of every 20th key, including null, narrowed from bigint to int."""
    return rows.where("id % 20 = 0").select(F.col("key").cast("int"))


@pytest.mark.parametrize(("limit", "pages"), [("10m", 1), ("-1", 1), ("-1", 1000)])
def test_key_set_matches_semi_and_anti_joins_regardless_of_filter_saturation(
    rows, listed, set_option, monkeypatch, limit, pages
):
    set_option("spark.sql.autoBroadcastJoinThreshold", limit)
    monkeypatch.setattr(membership, "MAX_PAGES", pages)
    keys = KeySet(listed)
    assert_same_table(keys.inside(rows), rows.join(listed, "key", "left_semi"))
    assert_same_table(keys.outside(rows), rows.join(listed, "key", "left_anti"))


def test_most_unmatched_rows_skip_shuffle(rows, listed, as_if_large):
    unshuffled_df, shuffled_df = KeySet(listed).outside_in_parts(rows)
    assert shuffled_df.count() < 0.02 * unshuffled_df.count()
