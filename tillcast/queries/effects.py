"""Analyses of sales drivers."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.plans import effects, unreported
from tillcast.queries.inputs import cleaned, history, reports, stores


def like_for_like_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total and like-for-like monthly sales to separate reporting gaps from declines."""
    return effects.like_for_like_sales(history(spark, data_dir))


def estimate_unreported_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales missing due to reporting gaps, using fitted store and date factors."""
    return unreported.estimate_unreported_sales(history(spark, data_dir))


def promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's sales uplift from short-term promotions, controlling for weekday."""
    return effects.promo_uplift(cleaned(spark, data_dir))


def promo2_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales before and during the long-term promotion with non-participating stores."""
    return effects.summarize_promo2_phases(reports(spark, data_dir))


def competitor_opening_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sales change in the year before and after a competitor opens nearby."""
    return effects.competitor_opening_effect(
        history(spark, data_dir), stores(spark, data_dir)
    )


def calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekday, month and holiday effects on sales relative to each store's mean."""
    return effects.calendar_effects(history(spark, data_dir))
