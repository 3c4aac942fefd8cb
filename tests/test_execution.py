import pyarrow as pa

from tillcast.execution import arrow_batch_bytes


def test_arrow_batch_size_limit_applies_only_within_context(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    def count_batches():
        return (
            spark.range(1000, numPartitions=1)
            .mapInArrow(get_batch_sizes, "rows long")
            .count()
        )

    with arrow_batch_bytes(spark, 800):
        assert count_batches() >= 10
    assert count_batches() == 1
