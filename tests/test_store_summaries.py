from pyspark.sql import functions as F

from tests.comparison import assert_same_table
from tests.sample_data import make_df, report
from tillcast.operators import distributions
from tillcast.operators.reshape import stack
from tillcast.plans.exploration import ratio, store_summaries
from tillcast.schemas import STORE_DAYS


def test_value_counts_for_skewed_store_are_split_across_partitions(
    spark, as_if_large, monkeypatch
):
    sales = [None if i % 9 == 0 else i % 70 for i in range(600)]
    df = make_df(
        spark, STORE_DAYS, (report(i, i // 500, 1, n) for i, n in enumerate(sales))
    )
    measures = {
        "sales": F.col("sales"),
        "customers": F.col("customers"),
        "ratio": ratio(),
    }
    unpivoted_df = stack(df, measures, "measure", keep=["store"])
    expected = distributions.describe(unpivoted_df, ["store", "measure"])
    partition_sizes = []
    original_stage = distributions.stage

    def spy_on_stage(counts, purpose):
        partition_sizes.extend(
            n for _, n in counts.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_stage(counts, purpose)

    monkeypatch.setattr(distributions, "stage", spy_on_stage)
    assert_same_table(store_summaries(df.coalesce(1)), expected)
    assert max(partition_sizes) < sum(partition_sizes) / 8
