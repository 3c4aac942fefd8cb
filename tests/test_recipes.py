import math
import re

import pytest
from pyspark.sql import functions as F

from tests.comparison import get_physical_plan, values
from tests.sample_data import day, make_df
from tillcast.models.forecaster import (
    ENCODED,
    MISSING,
    Forecaster,
    training_set,
    with_encoded_features,
)
from tillcast.models.learners import BOOSTED_TREES
from tillcast.models.recipes import (
    ENCODED_FEATURE_ORDER,
    RECIPES,
    Encoder,
    fit_encoders,
)
from tillcast.models.trees import as_matrix, read_ensemble
from tillcast.operators.splits import Period
from tillcast.plans.encoding import write_encoded
from tillcast.schemas import MODEL_INPUTS, PASSTHROUGH_INPUTS, TableSpec

PREPARED = TableSpec("prepared", ("row_id", "sale_date", *MODEL_INPUTS))
COLUMNS = ("competition_distance", "lag1", "promo_interval", "store_type")
DAYS = [
    (1.0, 3.0, "c", "y"),
    (2.0, 3.0, "a", "y"),
    (3.0, 1.0, "🎉", "x"),
    (4.0, 1.0, "～", "x"),
    (math.nan, None, None, None),
    (900.0, 3.0, "unseen", "unseen"),
]


@pytest.fixture(scope="module")
def rows(spark):
    records = [
        {"row_id": i, "sale_date": day(i), "state_holiday": "0", "store": 5}
        | dict(zip(COLUMNS, features, strict=True))
        for i, features in enumerate(DAYS)
    ]
    return make_df(spark, PREPARED, records)


def get_encoded_values(df, encoder, feature):
    start = encoder.offset(feature)
    width = encoder.width(feature)
    vectors = (
        with_encoded_features(df, encoder)
        .orderBy("row_id")
        .select(encoder.vector(F.col(ENCODED)))
    )
    return [
        vector.toArray()[start : start + width].tolist()
        for (vector,) in vectors.collect()
    ]


def test_default_recipe_imputes_and_encodes_features(rows):
    (encoder,) = fit_encoders(rows, RECIPES["default"], [Period.of(rows)[:5]])
    assert encoder.categories["promo_interval"] == ["None", "a", "c", "～", "🎉"]
    assert get_encoded_values(rows, encoder, "competition_distance")[4] == [0]
    assert get_encoded_values(rows, encoder, "lag1")[4] == [1]
    assert get_encoded_values(rows, encoder, "store_type") == [
        [1],
        [1],
        [0],
        [0],
        [-1],
        [-1],
    ]
    assert get_encoded_values(rows, encoder, "promo_interval")[2:] == [
        [0, 0, 0, 0, 1],
        [0, 0, 0, 1, 0],
        [1, 0, 0, 0, 0],
        [0, 0, 0, 0, 0],
    ]


def test_statistical_recipe_fits_each_period_independently(rows):
    period = Period.of(rows)
    encoders = fit_encoders(
        rows, RECIPES["statistical"], [period[:2], period[:5], period]
    )
    fill_values = [[encoder.fills[name] for name in COLUMNS] for encoder in encoders]
    assert fill_values == [[1.5, 3, "a", "y"], [2.5, 1, "a", "x"], [3, 3, "a", "x"]]
    assert [encoders[0].fills[name] for name in ("promo_open", "assortment")] == [
        0,
        "None",
    ]
    assert encoders[0].categories["assortment"] == ["None"]


def test_saved_encoder_reproduces_encoding_and_keeps_passthrough_features(
    spark, rows, tmp_path
):
    expected = write_encoded(rows, Period.of(rows)[:5], "default", str(tmp_path))
    encoder = Encoder.load(spark, str(tmp_path))
    actual = encoder.encode(rows, "encoded").withColumn(
        "inputs", encoder.sparse(F.col("encoded"))
    )
    assert values(actual, "row_id", "inputs") == values(expected, "row_id", "inputs")
    size, indices, vector_values = actual.first().inputs
    assert indices[-10:] == [encoder.offset(name) for name in PASSTHROUGH_INPUTS]
    assert (indices[-1], vector_values[-10:]) == (size - 1, [5] + [None] * 9)


def test_encoded_features_are_finite(spark, rows):
    (encoder,) = fit_encoders(rows, RECIPES["default"], [Period.of(rows)])
    non_finite_df = make_df(
        spark, PREPARED, [{"competition_open": math.nan, "lag7": math.inf}]
    )
    encoded = dict(
        zip(
            ENCODED_FEATURE_ORDER,
            with_encoded_features(non_finite_df, encoder).first()[ENCODED],
            strict=True,
        )
    )
    assert encoded["competition_open"] == encoded["is_open"] == MISSING
    assert encoded["lag7"] == encoder.fills["lag7"]


def test_only_one_feature_is_encoded_in_interpreted_transform(rows):
    (encoder,) = fit_encoders(rows, RECIPES["default"], [Period.of(rows)])
    plan = get_physical_plan(encoder.encode(rows.repartition(2), "encoded"))
    (interpreted_expr,) = re.findall(r"transform\((.*?)lambdafunction", plan)
    assert set(re.findall(r"(\w+)#", interpreted_expr)) == {ENCODED_FEATURE_ORDER[-1]}


def test_encoding_and_training_support_high_cardinality_feature(
    spark, tmp_path, as_if_large
):
    holidays = [f"note {i:05d}" for i in range(20_000)] + ["note 12345"] * 2000
    df = make_df(
        spark,
        PREPARED,
        (
            {"row_id": i, "sale_date": day(1), "state_holiday": h}
            for i, h in enumerate(holidays)
        ),
    ).withColumn("label", (F.col("state_holiday") == "note 12345").cast("double"))
    encoded_df = write_encoded(df, Period.of(df), "default", f"{tmp_path}/recipe")
    encoder = Encoder.load(spark, f"{tmp_path}/recipe")
    indices = F.col("inputs.indices")
    code = indices[ENCODED_FEATURE_ORDER.index("state_holiday")] - encoder.offset(
        "state_holiday"
    )
    assert values(
        encoded_df.select("row_id", code.alias("code"), F.size(indices).alias("n"))
    ) == [(i, int(h[-5:]), len(MODEL_INPUTS)) for i, h in enumerate(holidays)]

    with training_set(df.where("row_id % 200 = 0"), encoder) as train_set:
        stump = train_set.fit(BOOSTED_TREES, {"trees": 1, "max_depth": 1}, seed=1)
    stump.save(spark, f"{tmp_path}/model")
    model = Forecaster.load(spark, f"{tmp_path}/model")
    test_df = make_df(
        spark, PREPARED, ({"state_holiday": h} for h in ("note 12345", "new", None))
    )
    scored = model.predict_encoded(
        with_encoded_features(test_df, model.encoder)
    ).toArrow()
    predictions = scored["root_prediction"].to_pylist()
    assert predictions == [
        h == "note 12345" for h in scored["state_holiday"].to_pylist()
    ]
    trees = read_ensemble(spark, model, f"{tmp_path}/model")
    assert trees.predict(as_matrix(scored[ENCODED])).tolist() == predictions
