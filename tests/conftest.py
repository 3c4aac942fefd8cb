import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from tests.options import SMALL_MODEL_SETTINGS, paths_of_large_inputs, session_options
from tests.sample_data import make_dirty_tables, write_tables
from tillcast.plans.training import TrainingRun
from tillcast.queries import inputs
from tillcast.session import build_session

pytest.register_assert_rewrite("tests.comparison")

# Test queries are too short-lived to benefit from the optimizing JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the smallest shared dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), make_dirty_tables(seed=1))


@pytest.fixture(scope="session")
def run(spark: SparkSession, data_dir: str) -> TrainingRun:
    """Train a small boosted model once, shared by tests that don't need a specific model."""
    return inputs.get_or_train_run(spark, data_dir, SMALL_MODEL_SETTINGS)


@pytest.fixture
def set_option(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark session option for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            session_options(spark, {name: value})
        )


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with paths_of_large_inputs(spark):
        yield
