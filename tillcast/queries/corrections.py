"""Incremental updates to the stored history and its features."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.plans import corrections
from tillcast.queries.inputs import DEFAULTS, history
from tillcast.schemas import DAY_UPDATES
from tillcast.sources.scratch import new_scratch_path, stage
from tillcast.sources.tables import read_table
from tillcast.sources.versioned import choose_partition_span


def merge_day_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history to a table and upsert corrections and late-arriving records into it."""
    originals = corrections.as_originals(history(spark, data_dir))
    table = corrections.open_history_table(
        spark, new_scratch_path(spark, "history"), choose_partition_span(originals)
    )
    table.replace(table.gathered(originals))
    corrections.merge_updates(table, read_table(spark, data_dir, DAY_UPDATES))
    return table.read().drop("version_at")


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history's lag features, apply the latest updates and return the changes."""
    originals = corrections.as_originals(history(spark, data_dir))
    table = corrections.open_features_table(
        spark, new_scratch_path(spark, "lag-features"), choose_partition_span(originals)
    )
    table.replace(
        table.gathered(corrections.lag_features(originals, DEFAULTS.cleaning))
    )
    updates = corrections.winning_updates(
        originals, read_table(spark, data_dir, DAY_UPDATES)
    )
    return corrections.refresh_features(
        table, stage(updates, "winning-updates"), DEFAULTS.cleaning
    )
