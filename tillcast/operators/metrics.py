"""Regression metrics as aggregate expressions, and model selection from cross-validation scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mean_squared_error(actual: Column, predicted: Column) -> Column:
    error = actual - predicted
    return F.avg(error * error)


def root_mean_squared_error(actual: Column, predicted: Column) -> Column:
    return F.sqrt(mean_squared_error(actual, predicted))


def r_squared(actual: Column, predicted: Column) -> Column:
    """Compute R-squared. For constant actuals, return 1 if the fit is perfect and 0 otherwise."""
    return r_squared_from_mse(actual, mean_squared_error(actual, predicted))


def r_squared_from_mse(actual: Column, mse: Column) -> Column:
    """Compute :func:`r_squared` from a precomputed mean squared error."""
    has_variance = F.min(actual) < F.max(actual)
    return F.when(has_variance, 1 - mse / F.var_pop(actual)).otherwise(
        (mse == 0).cast("double")
    )


def rounded_error_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return ``mse`` and ``rmse`` rounded to two decimals, both computed from the unrounded MSE."""
    mse = mean_squared_error(actual, predicted)
    return [F.bround(mse, 2).alias("mse"), F.bround(F.sqrt(mse), 2).alias("rmse")]


def flag_best_candidate(scores: DataFrame, candidate_cols: Sequence[str]) -> DataFrame:
    """Add each candidate's ``mean_r2`` over its folds, and ``is_best`` for the highest.

    Ties go to the candidate that sorts first. ``scores`` has one row per candidate and fold, so
    its size depends on the settings rather than the data volume.
    """
    averaged = scores.withColumn(
        "mean_r2", F.avg("r2").over(Window.partitionBy(*candidate_cols))
    )
    rank_window = Window.orderBy(F.desc("mean_r2"), *candidate_cols)
    return averaged.withColumn("is_best", F.dense_rank().over(rank_window) == 1)
