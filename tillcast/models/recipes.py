"""Imputation and encoding recipes for model features, fitted on training data only."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby, product
from operator import or_

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.execution import UNKNOWN_SIZE, arrow_batch_bytes, run_concurrently
from tillcast.functions.literals import literal_array
from tillcast.functions.measures import finite_or_null, nan_to_null, total
from tillcast.operators.distributions import describe_counts, most_frequent
from tillcast.operators.joins import lookup_join
from tillcast.operators.reshape import fill_missing_keys, stack
from tillcast.operators.sequences import top_n_per_group, with_row_number
from tillcast.operators.splits import Period
from tillcast.operators.tallies import count_numeric_values
from tillcast.schemas import (
    IMPUTED_INPUTS,
    LAG_INPUTS,
    ONE_HOT_INPUTS,
    ORDINAL_INPUTS,
    PASSTHROUGH_INPUTS,
    TEXT_INPUTS,
)
from tillcast.sources.files import Folder
from tillcast.sources.scratch import stage

NUMERIC_FILL_VALUE = 0.0
STRING_FILL_VALUE = "None"
UNSEEN_CATEGORY_CODE = -1

# The order of the features in an encoded row.
ENCODED_FEATURE_ORDER = (
    *IMPUTED_INPUTS,
    *ONE_HOT_INPUTS,
    *ORDINAL_INPUTS,
    *LAG_INPUTS,
    *PASSTHROUGH_INPUTS,
)

# Maximum categories per feature to inline in the query plan; larger vocabularies use a lookup join.
MAX_INLINE_CATEGORIES = 64


@dataclass(frozen=True)
class ImputationRecipe:
    """The features to impute with each strategy: constant, median or mode."""

    constant: tuple[str, ...] = ()
    median: tuple[str, ...] = ()
    mode: tuple[str, ...] = ()


RECIPES = {
    "default": ImputationRecipe(
        constant=(*IMPUTED_INPUTS, *ONE_HOT_INPUTS), mode=LAG_INPUTS
    ),
    "statistical": ImputationRecipe(
        median=IMPUTED_INPUTS, mode=(*TEXT_INPUTS, *LAG_INPUTS)
    ),
}


def get_recipe(name: str) -> ImputationRecipe:
    if name not in RECIPES:
        raise ValueError(f"unknown recipe {name!r}; use one of {list(RECIPES)}")
    return RECIPES[name]


@dataclass(frozen=True)
class Encoder:
    """A fitted imputation and encoding recipe.

    ``sizes`` holds the cardinality of each categorical feature. Small vocabularies are inlined in
    ``categories``; large ones are ``category`` to ``code`` lookup tables in ``vocabularies``.
    """

    fills: Mapping[str, float | str]
    sizes: Mapping[str, int]
    categories: Mapping[str, Sequence[str]]
    vocabularies: Mapping[str, DataFrame] = field(compare=False)

    def width(self, name: str) -> int:
        """Return the number of vector slots a feature occupies."""
        return self.sizes[name] if name in ONE_HOT_INPUTS else 1

    def offset(self, name: str) -> int:
        """Return the index of a feature's first vector slot."""
        return sum(
            map(self.width, ENCODED_FEATURE_ORDER[: ENCODED_FEATURE_ORDER.index(name)])
        )

    def finite_fill(self, name: str, fallback: float) -> float:
        """Return a numeric feature's fill value, or ``fallback`` if it has no finite one."""
        fill_value = fallback if name in TEXT_INPUTS else self.fills.get(name, fallback)
        return fill_value if math.isfinite(fill_value) else fallback

    def coded(self, df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Return ``df`` joined to any vocabularies, and its features in ``ENCODED_FEATURE_ORDER``.

        Categorical features become category codes. Numeric features pass through unimputed.
        """

        def build_feature_column(name: str) -> Column:
            if name in self.vocabularies:
                return F.coalesce(f"_{name}_code", F.lit(UNSEEN_CATEGORY_CODE))
            if name in self.categories:
                category_array = literal_array(self.categories[name], "string")
                position = F.array_position(
                    category_array, _impute_column(name, self.fills)
                )
                return F.coalesce(position - 1, F.lit(UNSEEN_CATEGORY_CODE))
            return F.col(name)

        for name, vocabulary_df in self.vocabularies.items():
            keyed_df = df.withColumn("_category", _impute_column(name, self.fills))
            df = lookup_join(
                keyed_df,
                vocabulary_df.toDF("_category", f"_{name}_code"),
                ["_category"],
            )
        return df, {name: build_feature_column(name) for name in ENCODED_FEATURE_ORDER}

    def encode(
        self, df: DataFrame, output_col: str, fallback: float | None = None
    ) -> DataFrame:
        """Add an array column with one double per feature, in ``ENCODED_FEATURE_ORDER``.

        A categorical feature becomes its index in the sorted categories, or -1 if it is unseen or
        still null after imputation. Passthrough features can remain null. If ``fallback`` is set,
        every value is finite: infinity is also treated as missing, and missing values that the
        recipe does not impute are replaced with ``fallback``.
        """
        joined_df, feature_cols = self.coded(df)

        def encode_feature(name: str) -> Column:
            if name in TEXT_INPUTS:
                return feature_cols[name]
            if fallback is None:
                return _impute_column(name, self.fills)
            return F.coalesce(
                finite_or_null(feature_cols[name]),
                F.lit(self.finite_fill(name, fallback)),
            )

        *leading_cols, last_col = (
            encode_feature(name).cast("double") for name in ENCODED_FEATURE_ORDER
        )
        # The identity lambda keeps encoding out of whole-stage codegen, which would emit a method too
        # large for the JVM to JIT-compile. Wrapped expressions are interpreted, so wrap only one.
        feature_array = F.array(
            *leading_cols, F.transform(F.array(last_col), lambda x: x)[0]
        )
        return joined_df.select(*df.columns, feature_array.alias(output_col))

    def sparse(self, encoded: Column) -> Column:
        """Convert an encoded row to a sparse struct of ``size``, ``indices`` and ``values``.

        A one-hot feature has a single entry: 1 in its category's slot, or 0 if it has no category.
        """
        indices, values = [], []
        for name in filter(self.width, ENCODED_FEATURE_ORDER):
            value = encoded[ENCODED_FEATURE_ORDER.index(name)]
            relative_index = (
                F.greatest(value, F.lit(0)).cast("int") if name in ONE_HOT_INPUTS else 0
            )
            indices.append(F.lit(relative_index + self.offset(name)))
            values.append(
                (value >= 0).cast("double") if name in ONE_HOT_INPUTS else value
            )
        return F.struct(
            F.lit(sum(map(self.width, ENCODED_FEATURE_ORDER))).alias("size"),
            F.array(*indices).alias("indices"),
            F.array(*values).alias("values"),
        )

    def vector(self, encoded: Column) -> Column:
        """Convert a null-free encoded row to an MLlib vector, which is dense only if it is small."""
        if self.vocabularies.keys() & set(ONE_HOT_INPUTS):
            # Parsing is the only built-in way to create a sparse vector (VectorUDT type 0).
            vector_struct = F.struct(
                self.sparse(encoded).withField("type", F.lit(0)).alias("vector")
            )
            return F.from_json(
                F.to_json(vector_struct), StructType().add("vector", VectorUDT())
            )["vector"]

        def one_hot_encode(name: str) -> Column:
            code = encoded[ENCODED_FEATURE_ORDER.index(name)].cast("int")
            width = self.width(name)
            one_hot_rows = [
                [float(i == hot_index) for i in range(width)]
                for hot_index in range(-1, width)
            ]
            return literal_array(one_hot_rows, "array<double>")[code + 1]

        def slice_features(names: Sequence[str]) -> Column:
            return F.slice(
                encoded, ENCODED_FEATURE_ORDER.index(names[0]) + 1, len(names)
            )

        parts = []
        for is_one_hot, names in groupby(
            ENCODED_FEATURE_ORDER, key=ONE_HOT_INPUTS.__contains__
        ):
            parts += (
                map(one_hot_encode, names)
                if is_one_hot
                else [slice_features(list(names))]
            )
        return array_to_vector(F.concat(*parts))

    def save(self, spark: SparkSession, path: str) -> None:
        for name, vocabulary_df in self.vocabularies.items():
            vocabulary_df.write.parquet(f"{path}/vocabularies/{name}")
        metadata = {
            "fills": self.fills,
            "sizes": self.sizes,
            "categories": self.categories,
        }
        Folder(spark, path).write_json("recipe.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        metadata = Folder(spark, path).read_json("recipe.json")
        vocabularies = {
            name: spark.read.parquet(f"{path}/vocabularies/{name}")
            for name in TEXT_INPUTS
            if name not in metadata["categories"]
        }
        return cls(**metadata, vocabularies=vocabularies)


def _impute_column(name: str, fill_values: Mapping[str, float | str]) -> Column:
    """Return a feature column, imputed if it has a fill value. NaN is treated as missing."""
    value = (
        F.col(name) if name in TEXT_INPUTS else nan_to_null(F.col(name).cast("double"))
    )
    return F.coalesce(value, F.lit(fill_values[name])) if name in fill_values else value


def fit_encoders(
    df: DataFrame, recipe: ImputationRecipe, periods: Sequence[Period]
) -> list[Encoder]:
    """Fit one encoder per period on that period's rows only, sharing scans across periods."""
    numeric_mode_cols = [name for name in recipe.mode if name not in TEXT_INPUTS]
    top_categories_df = top_n_per_group(
        count_categories(df, periods),
        MAX_INLINE_CATEGORIES + 1,
        "rank",
        ["period", "input_name"],
        [F.desc("weight"), "value"],
    )
    with arrow_batch_bytes(df.sparkSession, UNKNOWN_SIZE):
        fill_rows, category_rows = run_concurrently(
            df.sparkSession,
            lambda stats_df: stats_df.collect(),
            [
                compute_numeric_fill_values(
                    df, periods, recipe.median, numeric_mode_cols
                ),
                top_categories_df,
            ],
        )
    return [
        _build_encoder(
            period.select(df),
            recipe,
            {
                row.input_name: row.fill_value
                for row in fill_rows
                if row.period == index
            },
            sorted(
                (row for row in category_rows if row.period == index),
                key=lambda row: row.rank,
            ),
        )
        for index, period in enumerate(periods)
    ]


def _build_encoder(
    df: DataFrame,
    recipe: ImputationRecipe,
    numeric_fills: Mapping[str, float],
    top_categories: Sequence[Row],
) -> Encoder:
    fill_values = {
        name: STRING_FILL_VALUE if name in TEXT_INPUTS else NUMERIC_FILL_VALUE
        for name in recipe.constant
    }
    fill_values |= numeric_fills
    sizes, categories, vocabularies = {}, {}, {}
    for name in TEXT_INPUTS:
        values = [row.value for row in top_categories if row.input_name == name]
        if name in recipe.mode:
            fill_values[name] = next(
                (value for value in values if value is not None), STRING_FILL_VALUE
            )
        if len(values) <= MAX_INLINE_CATEGORIES:
            imputed_values = {
                fill_values.get(name) if value is None else value for value in values
            }
            categories[name] = sorted(imputed_values - {None})
            sizes[name] = len(categories[name])
        else:
            vocabularies[name] = _build_vocabulary(
                df.select(_impute_column(name, fill_values).alias("category"))
            )
            sizes[name] = vocabularies[name].count()
    return Encoder(dict(sorted(fill_values.items())), sizes, categories, vocabularies)


def _build_vocabulary(categories_df: DataFrame) -> DataFrame:
    distinct_df = stage(categories_df.dropna().distinct(), "categories")
    numbered_df = with_row_number(distinct_df, "place", [], ["category"])
    return stage(
        numbered_df.select("category", (F.col("place") - 1).alias("code")), "vocabulary"
    )


def compute_numeric_fill_values(
    df: DataFrame,
    periods: Sequence[Period],
    median_cols: Sequence[str],
    mode_cols: Sequence[str],
) -> DataFrame:
    """Compute the missing row count and fill value for each ``period`` index and feature.

    The fill value is the exact median or the mode, or 0 if there are no observed values.
    """
    group_cols = ["period", "input_name"]
    value = F.col("value")
    weight = F.col("weight")
    feature_names = list(dict.fromkeys((*median_cols, *mode_cols)))
    counts_df = count_numeric_values(
        _filter_to_periods(df, periods), feature_names, periods
    )
    if median_cols:
        counts_df = stage(counts_df, "input-counts")
    stats_df = counts_df.groupBy(*group_cols).agg(
        total(F.when(value.isNull(), weight)).alias("missing_rows"),
        most_frequent(value, weight).alias("fill_value"),
    )
    if median_cols:
        median_counts_df = counts_df.where(
            F.col("input_name").isin(*median_cols) & value.isNotNull()
        )
        medians_df = describe_counts(
            median_counts_df, group_cols, {"median": 0.5}
        ).select(*group_cols, "median")
        stats_df = stats_df.join(medians_df, group_cols, "left").select(
            *group_cols,
            "missing_rows",
            F.coalesce("median", "fill_value").alias("fill_value"),
        )
    complete_df = fill_missing_keys(
        stats_df, group_cols, product(range(len(periods)), feature_names)
    )
    return complete_df.fillna({"missing_rows": 0, "fill_value": NUMERIC_FILL_VALUE})


def count_categories(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Count rows as ``weight`` for each ``period`` index, categorical feature and ``value``."""
    weights = F.array(*(F.count_if(period.holds()) for period in periods))
    # Pre-aggregate by category combination, as there are far fewer combinations than rows.
    combinations_df = (
        _filter_to_periods(df, periods)
        .groupBy(*TEXT_INPUTS)
        .agg(weights.alias("weights"))
    )
    per_period_df = combinations_df.select(
        *TEXT_INPUTS, F.posexplode("weights").alias("period", "weight")
    )
    feature_cols = {name: F.col(name) for name in TEXT_INPUTS}
    unpivoted_df = stack(
        per_period_df.where("weight > 0"),
        feature_cols,
        "input_name",
        keep=["period", "weight"],
    )
    return unpivoted_df.groupBy("input_name", "value", "period").agg(
        F.sum("weight").alias("weight")
    )


def _filter_to_periods(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    return df.where(reduce(or_, (period.holds() for period in periods)))
