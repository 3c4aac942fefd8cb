"""Naive baseline forecasts and their error metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.plans import baselines
from tillcast.queries.inputs import DEFAULTS, cleaned, sides
from tillcast.schemas import FUTURE_DAYS
from tillcast.sources.tables import read_table


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive forecasts on the holdout set as a benchmark for trained models."""
    _, holdout_period = sides(spark, data_dir)
    return baselines.holdout_metrics(cleaned(spark, data_dir), holdout_period)


def baseline_fold_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest naive forecasts on the expanding-window folds and flag the best baseline."""
    train_period, _ = sides(spark, data_dir)
    folds = train_period.expanding_folds(DEFAULTS.search.folds)
    return baselines.fold_selection(cleaned(spark, data_dir), folds)


def recursive_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the horizon with a seven-day rolling mean, using each forecast as the next input."""
    future_days = read_table(spark, data_dir, FUTURE_DAYS)
    return baselines.recursive_mean_forecast(cleaned(spark, data_dir), future_days)
