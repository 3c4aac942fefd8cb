"""Data cleaning, feature engineering, splitting and encoding."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.recipes import Encoder
from tillcast.operators import features
from tillcast.operators.splits import Period
from tillcast.plans import drift, encoding, holdout, preparation
from tillcast.queries import inputs
from tillcast.queries.inputs import DEFAULTS
from tillcast.schemas import FUTURE_DAYS, REPORT_COLUMNS, UPLOAD_ROWS
from tillcast.settings import SAME_DAY_DIFFERENCES
from tillcast.sources.scratch import new_scratch_path, stage
from tillcast.sources.tables import read_table, write_table


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the cleaning rules to the history and write the cleaned table."""
    df = inputs.cleaned(spark, data_dir).select("row_id", *REPORT_COLUMNS)
    return write_table(df, new_scratch_path(spark, "clean-history"))


def _build_descriptive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    history, stores = inputs.read_validated_tables(spark, data_dir)
    return preparation.training_features(
        history, stores, DEFAULTS.cleaning, SAME_DAY_DIFFERENCES
    )


def prepare_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history's feature table, with difference features that use same-day sales."""
    return write_table(
        _build_descriptive_features(spark, data_dir),
        new_scratch_path(spark, "training-features"),
    )


def prepare_horizon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features for the forecast horizon, with lags from the raw history."""
    future_days = read_table(spark, data_dir, FUTURE_DAYS)
    history = inputs.history(spark, data_dir)
    stores = inputs.stores(spark, data_dir)
    df = preparation.horizon_features(
        future_days, history, stores, SAME_DAY_DIFFERENCES
    )
    return write_table(df, new_scratch_path(spark, "horizon-features"))


def cross_store_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rolling means that cross store boundaries with those partitioned by store."""
    series = inputs.cleaned(spark, data_dir).select(
        "row_id", "store", "sale_date", "sales"
    )
    return features.compare_rolling_means(series).drop("sales")


def calendar_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute longer lags and rolling statistics per store and date, using calendar-day offsets."""
    return features.calendar_lag_features(inputs.cleaned(spark, data_dir))


def save_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the prepared history by date, save it under a timestamp and read it back."""
    root = new_scratch_path(spark, "splits")
    name = holdout.save_split(
        *inputs.read_validated_tables(spark, data_dir), root, DEFAULTS
    )
    df = holdout.load_split(spark, root, name).rows()
    feature_columns = ("store_type", "lag1", "diff1", "diff7")
    return df.select(
        "row_id", "store", "sale_date", "split_name", "label", *feature_columns
    )


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training period into expanding-window cross-validation folds and summarize them."""
    train_period, _ = inputs.sides(spark, data_dir)
    folds = train_period.expanding_folds(DEFAULTS.search.folds)
    return holdout.summarize_folds(inputs.cleaned(spark, data_dir), folds)


def fold_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute imputation values for numeric features, separately for each fold."""
    train_period, _ = inputs.sides(spark, data_dir)
    df = _build_descriptive_features(spark, data_dir)
    return encoding.fold_fill_values(df, train_period, DEFAULTS.search.folds)


def _cleaned_with_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = inputs.cleaned(spark, data_dir)
    stores = inputs.stores(spark, data_dir)
    return features.with_store_attributes(cleaned, stores)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each categorical feature's values and codes, including holdout-only values."""
    train_period, _ = inputs.sides(spark, data_dir)
    return encoding.category_vocabulary(
        _cleaned_with_attributes(spark, data_dir), train_period
    )


def unseen_upload_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories in the uploads that are absent from the training data."""
    train_period, _ = inputs.sides(spark, data_dir)
    train_df = train_period.select(_cleaned_with_attributes(spark, data_dir))
    return encoding.find_unseen_categories(
        read_table(spark, data_dir, UPLOAD_ROWS), train_df
    )


def upload_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each numeric feature between the training data and the uploads."""
    train_period, _ = inputs.sides(spark, data_dir)
    # Lags depend only on earlier rows, so the holdout can be filtered out before computing them.
    history = train_period.select(inputs.history(spark, data_dir))
    stores = inputs.stores(spark, data_dir)
    train_df = preparation.training_features(
        history, stores, DEFAULTS.cleaning, DEFAULTS.features
    )
    return drift.compute_input_drift(train_df, read_table(spark, data_dir, UPLOAD_ROWS))


def _encode(spark: SparkSession, data_dir: str, recipe: str) -> DataFrame:
    df = stage(_build_descriptive_features(spark, data_dir), "features")
    path = new_scratch_path(spark, "recipe")
    train_period, _ = Period.of(df).split(DEFAULTS.holdout_share)
    encoded = encoding.write_encoded(df, train_period, recipe, path)
    return encoding.expand_encoded_inputs(encoded, Encoder.load(spark, path))


def encode_default_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply constant imputation (mode for lags), then one-hot and ordinal encoding."""
    return _encode(spark, data_dir, "default")


def encode_statistical_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply median and mode imputation, then one-hot and ordinal encoding."""
    return _encode(spark, data_dir, "statistical")
