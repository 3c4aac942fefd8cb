"""Expose the fitted parameters and output of encoding recipes as tables for inspection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.models.recipes import (
    ENCODED_FEATURE_ORDER,
    RECIPES,
    STRING_FILL_VALUE,
    UNSEEN_CATEGORY_CODE,
    Encoder,
    fit_encoders,
    compute_numeric_fill_values,
    get_recipe,
)
from tillcast.operators.reshape import stack
from tillcast.operators.sequences import with_running_sums
from tillcast.operators.splits import Period
from tillcast.schemas import (
    LAG_INPUTS,
    ONE_HOT_INPUTS,
    ORDINAL_INPUTS,
    PASSTHROUGH_INPUTS,
    TEXT_INPUTS,
)
from tillcast.sources.scratch import stage
from tillcast.sources.tables import write_table

_CATEGORY_KEYS = ["input_name", "category"]


def write_encoded(
    features: DataFrame, training: Period, recipe: str, path: str
) -> DataFrame:
    """Fit an encoder on the training rows, save it under ``path`` and write all rows encoded.

    The table has each row's id, an ``is_train`` flag and its full numeric ``inputs`` as a sparse
    vector. Use ``Encoder.load`` to apply the encoder to other rows. ``features`` is read three
    times, so it should be materialized.
    """
    (encoder,) = fit_encoders(features, get_recipe(recipe), [training])
    encoder.save(features.sparkSession, path)
    inputs = encoder.sparse(F.col("encoded")).alias("inputs")
    encoded = encoder.encode(features, "encoded")
    return write_table(
        encoded.select("row_id", training.holds().alias("is_train"), inputs),
        f"{path}/rows",
    )


def expand_encoded_inputs(encoded: DataFrame, encoder: Encoder) -> DataFrame:
    """Expand the sparse vector into one readable column per imputed or encoded input.

    A one-hot input is rendered as a bit string with one character per category.
    """
    positions = {
        name: i for i, name in enumerate(filter(encoder.width, ENCODED_FEATURE_ORDER))
    }

    def extract_input(name: str) -> Column:
        if name not in positions:
            return F.lit("").alias(f"{name}_bits")
        value = F.col("inputs.values")[positions[name]]
        if name in ONE_HOT_INPUTS:
            bit_position = (
                F.col("inputs.indices")[positions[name]] - encoder.offset(name) + 1
            )
            left_padded = F.lpad(value.cast("int").cast("string"), bit_position, "0")
            return F.rpad(left_padded, encoder.width(name), "0").alias(f"{name}_bits")
        if name in ORDINAL_INPUTS:
            return value.cast("int").alias(f"{name}_code")
        return value.alias(name)

    transformed_inputs = [
        name for name in ENCODED_FEATURE_ORDER if name not in PASSTHROUGH_INPUTS
    ]
    return encoded.select("row_id", "is_train", *map(extract_input, transformed_inputs))


def fold_fill_values(
    features: DataFrame, training: Period, num_folds: int
) -> DataFrame:
    """Compute the median and mode imputation values from each fold's training rows."""
    periods = [fold.fit for fold in training.expanding_folds(num_folds)] or [
        training[:0]
    ] * num_folds
    fill_values = compute_numeric_fill_values(
        features, periods, RECIPES["statistical"].median, LAG_INPUTS
    )
    fold = (F.col("period") + 1).alias("fold")
    return fill_values.select(fold, "input_name", "missing_rows", "fill_value")


def _unpivot_categories(df: DataFrame, id_cols: list[str]) -> DataFrame:
    inputs = {name: F.col(name) for name in TEXT_INPUTS}
    return stack(df, inputs, *_CATEGORY_KEYS, keep=id_cols).where(
        F.col("category").isNotNull()
    )


def _fill_text_inputs(cleaned: DataFrame) -> DataFrame:
    """Fill null text inputs the same way as the default recipe."""
    return cleaned.fillna(STRING_FILL_VALUE, list(ONE_HOT_INPUTS))


def category_vocabulary(cleaned: DataFrame, training: Period) -> DataFrame:
    """Return each category's code and its training and holdout row counts.

    ``cleaned`` must include store attributes. Holdout-only categories get ``UNSEEN_CATEGORY_CODE``.
    """
    counts = (
        _unpivot_categories(_fill_text_inputs(cleaned), ["sale_date"])
        .groupBy(*_CATEGORY_KEYS)
        .agg(
            F.count_if(training.holds()).alias("train_rows"),
            F.count_if(~training.holds()).alias("holdout_rows"),
        )
    )
    is_known = F.col("train_rows") > 0
    indexed = with_running_sums(
        stage(counts, "categories"),
        {"known": is_known.cast("int")},
        ["input_name"],
        ["category"],
    )
    code = (
        F.when(is_known, F.col("known_so_far") - 1)
        .otherwise(UNSEEN_CATEGORY_CODE)
        .cast("int")
    )
    return indexed.select(
        *_CATEGORY_KEYS, code.alias("code"), "train_rows", "holdout_rows"
    )


def find_unseen_categories(
    upload_rows: DataFrame, training_rows: DataFrame
) -> DataFrame:
    """Find uploaded categories absent from the training data, which a model treats as unknown."""
    training_categories = _unpivot_categories(
        _fill_text_inputs(training_rows), []
    ).distinct()
    upload_categories = (
        _unpivot_categories(upload_rows, ["upload_id"])
        .groupBy(*_CATEGORY_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("upload_id").alias("upload_count"),
        )
    )
    return upload_categories.join(training_categories, _CATEGORY_KEYS, "left_anti")
