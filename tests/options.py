"""Settings for fast-training models and temporary config overrides for the test Spark session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from tillcast.operators import blocks, joins
from tillcast.settings import Settings

SMALL_MODEL_SETTINGS = Settings(
    parameters={"trees": 6, "learning_rate": 0.5, "max_depth": 6, "min_leaf_rows": 20}
)
TWO_TREE_SETTINGS = Settings(parameters={"trees": 2, "max_depth": 5})


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    original_options = {name: spark.conf.get(name) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_options.items():
            spark.conf.set(name, value)


@contextmanager
def paths_of_large_inputs(spark: SparkSession) -> Iterator[None]:
    """Force the large-input code paths (many blocks, sliced shuffle joins) on small inputs."""
    with (
        patch.object(blocks, "MIN_BLOCK_ROWS", 4),
        patch.object(joins, "HOT_KEY_SAMPLE_SHARE", 0.5),
        session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ):
        yield
