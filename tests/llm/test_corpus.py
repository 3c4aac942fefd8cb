from tillcast.execution import ARROW_BATCH_BYTES
from tillcast.llm.corpus import working_space


def test_working_space_unsets_arrow_batch_limit_on_exit(spark):
    with working_space(spark):
        assert spark.conf.get(ARROW_BATCH_BYTES) == "8m"
    assert spark.conf.get(ARROW_BATCH_BYTES, None) is None
