"""Build the model's 24 features from raw history and stores, for training and forecasting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillcast.operators.blocks import Blocks
from tillcast.operators.cleaning import clean
from tillcast.operators.features import (
    SAME_DAY_ORDER,
    build_lag_blocks,
    with_durations,
    with_horizon_lags,
    with_lag_inputs,
    with_store_attributes,
)
from tillcast.schemas import (
    FUTURE_DAYS,
    MODEL_INPUTS,
    REPORT_COLUMNS,
    STORES,
    require_columns,
)
from tillcast.settings import CleaningRules, FeatureSettings

FEATURE_COLUMNS = ("row_id", "sale_date", "sales", *MODEL_INPUTS)

# The customers column is optional: the one cleaning rule that uses it is skipped if it is missing.
_HISTORY_COLUMNS = ("row_id", *(name for name in REPORT_COLUMNS if name != "customers"))


def training_features(
    history: DataFrame,
    stores: DataFrame,
    rules: CleaningRules = CleaningRules(),
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Return the id, date, cleaned sales and model features of each record that passes cleaning.

    Store attributes are joined after the lags are computed and within the same blocks, so the
    records are shuffled once, as narrow rows, even if the store table is too large to broadcast.
    """
    require_columns(history, _HISTORY_COLUMNS, "the history")
    require_columns(stores, STORES.columns, "the store table")
    cleaned_df = clean(history, rules).select(*_HISTORY_COLUMNS)
    blocks = build_lag_blocks(cleaned_df, features)
    lagged_df = with_lag_inputs(cleaned_df, features, blocks=blocks)
    features_df = with_store_inputs(lagged_df, stores, keys_like=history, blocks=blocks)
    return features_df.select(*FEATURE_COLUMNS)


def horizon_features(
    future: DataFrame,
    history: DataFrame,
    stores: DataFrame,
    features: FeatureSettings = FeatureSettings(),
    tiebreakers: Sequence[str] = SAME_DAY_ORDER,
) -> DataFrame:
    """Build features for each forecast day. Lags use ``history`` as is, without cleaning it."""
    require_columns(
        history, (*tiebreakers, "store", "sale_date", "sales"), "the history"
    )
    require_columns(stores, STORES.columns, "the store table")
    lagged_df = with_horizon_lags(
        prepare_future_days(future), history, features, tiebreakers
    )
    features_df = with_store_inputs(lagged_df, stores, keys_like=future)
    return features_df.select("future_id", "sale_date", *MODEL_INPUTS)


def prepare_future_days(future: DataFrame) -> DataFrame:
    """Normalize the forecast days' holiday codes to match cleaned history. No rows are dropped."""
    require_columns(future, FUTURE_DAYS.columns, "the table of days to forecast")
    return clean(future.select(*FUTURE_DAYS.columns))


def with_store_inputs(
    df: DataFrame,
    stores: DataFrame,
    keys_like: DataFrame | None = None,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Add the features that depend only on a row's store and date."""
    attributes = stores.select(*STORES.columns)
    return with_durations(with_store_attributes(df, attributes, keys_like, blocks))
