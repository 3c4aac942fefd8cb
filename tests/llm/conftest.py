import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.options import session_options


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark: SparkSession) -> Iterator[None]:
    with session_options(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def any_tokenizer(request: pytest.FixtureRequest) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture
def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
