"""Tests for training trees on packed rows, the code path used for large training sets."""

from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Estimator
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from tests.comparison import assert_same_table, get_physical_plan, values
from tests.sample_data import day, make_df
from tillcast.models import forecaster, growth, histograms
from tillcast.models.binning import Bins, as_block
from tillcast.models.forecaster import (
    ENCODED,
    Forecaster,
    training_set,
    with_encoded_features,
)
from tillcast.models.learners import BOOSTED_TREES, RANDOM_FOREST, ROOT_PREDICTION_COL
from tillcast.models.nodes import Node
from tillcast.models.recipes import RECIPES, fit_encoders
from tillcast.models.search import run_search
from tillcast.models.trees import as_matrix, read_ensemble
from tillcast.operators.metrics import r_squared
from tillcast.operators.splits import Period
from tillcast.plans.holdout import TRAIN
from tillcast.schemas import MODEL_INPUTS, TableSpec
from tillcast.settings import SearchSettings, Settings

LABELLED = TableSpec("labelled", ("row_id", "sale_date", "label", *MODEL_INPUTS))
NUM_ROWS = 2000


def labelled(spark, holidays):
    """Return a synthetic DataFrame and its fitted encoder. The label depends on a few features."""
    rng = np.random.default_rng(1)

    def make_row(row_id):
        lag = float(rng.integers(40))
        store = int(rng.integers(30))
        holiday = holidays[row_id % len(holidays)]
        is_open = [0, 1, 1, 1, None][rng.integers(5)]
        signal = (
            lag + 30 * (holiday == holidays[-1]) + store % 7 + 9 * (is_open is None)
        )
        features = {
            "lag1": lag,
            "store": store,
            "state_holiday": holiday,
            "is_open": is_open,
        }
        label = 0.0 if is_open == 0 else signal + rng.random()
        return {"row_id": row_id, "sale_date": day(1), "label": label, **features}

    df = make_df(spark, LABELLED, map(make_row, range(NUM_ROWS))).coalesce(2)
    return df, *fit_encoders(df, RECIPES["default"], [Period.of(df)])


@pytest.fixture(scope="module")
def data(spark):
    return labelled(spark, ["0", "a", "b"])


def fit(data, learner, parameters):
    with training_set(*data) as train_set:
        return train_set.fit(learner, parameters, seed=3)


def fit_without_mllib(data, learner, parameters):
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(forecaster, "MLLIB_ROWS", 0)
        patched.delattr(Estimator, "fit")
        return fit(data, learner, parameters)


def collect_predictions(model, df):
    return [
        pred for _, pred in values(model.predict(df), "row_id", ROOT_PREDICTION_COL)
    ]


@pytest.mark.parametrize(
    ("learner", "parameters"),
    [
        (
            BOOSTED_TREES,
            {"trees": 3, "max_depth": 3, "min_leaf_rows": 40, "min_gain": 9.0},
        ),
        (
            RANDOM_FOREST,
            {"trees": 2, "max_depth": 4, "min_leaf_rows": 30, "bootstrap": False},
        ),
        (BOOSTED_TREES, {"trees": 1, "max_depth": 0}),
    ],
)
def test_packed_training_matches_mllib(data, monkeypatch, learner, parameters):
    monkeypatch.setattr(growth, "TREES_PER_RESIDUAL", 1)
    monkeypatch.setattr(growth, "CELLS_PER_JOB", 300)
    packed = fit_without_mllib(data, learner, parameters)
    mllib = fit(data, learner, parameters)
    assert packed.trees.treeWeights == mllib.trees.treeWeights
    assert collect_predictions(packed, data[0]) == pytest.approx(
        collect_predictions(mllib, data[0]), abs=1e-4
    )


def test_packed_forest_samples_rows_and_features_and_can_be_saved(
    spark, data, tmp_path
):
    df, encoder = data
    params = {"trees": 12, "max_depth": 2, "inputs_per_split": "sqrt"}
    model = fit_without_mllib(data, RANDOM_FOREST, params)
    model.save(spark, str(tmp_path))
    assert_same_table(
        Forecaster.load(spark, str(tmp_path)).predict(df), model.predict(df)
    )
    trees = read_ensemble(spark, model, str(tmp_path))
    sample_sizes = trees.training_rows[trees.roots]
    assert len(set(sample_sizes)) > 6
    assert sample_sizes == pytest.approx(NUM_ROWS, rel=0.1)
    assert len(set(trees.input[trees.roots])) > 2
    scored = model.predict_encoded(with_encoded_features(df, encoder)).toArrow()
    np.testing.assert_allclose(
        trees.predict(as_matrix(scored[ENCODED])), scored[ROOT_PREDICTION_COL]
    )


def test_subsampling_is_independent_of_partitioning(spark, data, tmp_path):
    (df, encoder), params = data, {"trees": 2, "max_depth": 1, "subsample": 0.7}
    model = fit_without_mllib(data, BOOSTED_TREES, params)
    repartitioned_model = fit_without_mllib(
        (df.repartition(7, "is_open"), encoder), BOOSTED_TREES, params
    )
    assert collect_predictions(repartitioned_model, df) == collect_predictions(
        model, df
    )
    model.save(spark, str(tmp_path))
    trees = read_ensemble(spark, model, str(tmp_path))
    assert trees.training_rows[trees.roots] == pytest.approx(0.7 * NUM_ROWS, rel=0.07)


def test_categories_beyond_uint8_range_do_not_collide(spark):
    dataset = labelled(
        spark, [f"note {i:03d}" for i in range(300)] + ["note 299"] * 200
    )
    params = {"trees": 1, "max_depth": 2}
    holidays = ("note 299", "note 043", "unseen")
    rows = (
        {"row_id": i, "is_open": 1, "state_holiday": name}
        for i, name in enumerate(holidays)
    )
    test_df = make_df(spark, LABELLED, rows)
    frequent, rare, unseen = actual = collect_predictions(
        fit_without_mllib(dataset, BOOSTED_TREES, params), test_df
    )
    assert actual == pytest.approx(
        collect_predictions(fit(dataset, BOOSTED_TREES, params), test_df), abs=1e-4
    )
    assert frequent > rare == unseen


def test_bins_are_equal_frequency_and_repeated_values_do_not_reduce_bin_count():
    uniform = np.arange(100.0)
    skewed = np.maximum(np.arange(100.0) - 59, 0)
    bins = Bins.learn(
        np.column_stack([uniform, skewed, uniform % 2]), [None] * 3, count=4
    )
    assert [edges.tolist() for edges in bins.edges] == [
        [24.5, 49.5, 74.5],
        [0.5, 1.5, 15.5],
        [0.5],
    ]


@pytest.mark.parametrize(
    ("splits", "is_walked"), [(0, False), (127, False), (400, True)]
)
def test_leaf_assignment_is_correct_and_traverses_only_large_trees(
    spark, splits, is_walked
):
    rng = np.random.default_rng(splits)
    bins = Bins(
        [np.arange(40.0), np.arange(40.0), np.arange(5) - 0.5], [False, False, True]
    )
    binned = np.array([rng.integers(size, size=500) for size in bins.sizes], bins.dtype)
    tree, conditions = [Node(depth=0)], {}
    for _ in range(splits):
        idx = rng.choice([i for i, node in enumerate(tree) if node.left < 0])
        feature = rng.integers(3)
        conditions[idx] = feature, rng.integers(1, bins.sizes[feature] - 1)
        tree[idx].left, tree[idx].cell = (
            len(tree),
            bins.starts[feature] + conditions[idx][1],
        )
        tree += [Node(tree[idx].depth + 1), Node(tree[idx].depth + 1)]

    def find_leaf(row, idx=0):
        while idx in conditions:
            feature, split_bin = conditions[idx]
            idx = tree[idx].left + (
                row[feature] == split_bin
                if bins.one_hot[feature]
                else row[feature] > split_bin
            )
        return idx

    routes = growth._Grower(BOOSTED_TREES.estimator({}, seed=0), bins).routes(tree)
    assert routes.leaves(binned).tolist() == list(map(find_leaf, binned.T))
    assert (routes.steps > 0) == is_walked


def test_grouping_low_cardinality_features_does_not_change_predictions(
    data, monkeypatch
):
    assert histograms.group_features([3, 64, 300, 5, 12, 4], most=256) == [
        [2],
        [1, 5],
        [4, 3, 0],
    ]
    params = {"trees": 4, "max_depth": 3}
    grouped = collect_predictions(
        fit_without_mllib(data, RANDOM_FOREST, params), data[0]
    )
    monkeypatch.setattr(histograms, "JOINT_CELLS", 0)
    assert (
        collect_predictions(fit_without_mllib(data, RANDOM_FOREST, params), data[0])
        == grouped
    )


def test_histogram_task_count_scales_with_row_count(spark):
    blocks = spark.range(1000, numPartitions=1000)
    bins = Bins([np.arange(3.0)], [False])
    for row_count in (10**7, 10**8, 10**9):
        num_tasks = (
            histograms.Targets(blocks, bins, row_count)
            .in_tasks()
            .rdd.getNumPartitions()
        )
        assert row_count / histograms.ROWS_PER_TASK <= num_tasks < 1000


def test_validation_set_is_packed_once_and_score_matches_predictions(
    spark, data, monkeypatch
):
    val_df = labelled(spark, ["unseen", "a", None, "b"])[0].withColumn(
        "lag1", F.col("lag1") * 1.5
    )
    calls, pack = [], forecaster.pack
    monkeypatch.setattr(forecaster, "MLLIB_ROWS", 0)
    monkeypatch.setattr(
        forecaster, "pack", lambda *args: calls.append(args) or pack(*args)
    )
    params = {"trees": 2, "max_depth": 3}
    with training_set(*data, val_df) as train_set:
        for learner in (BOOSTED_TREES, RANDOM_FOREST):
            scored_df = train_set.fit(learner, params, 3).predict(val_df)
            expected = scored_df.agg(
                r_squared(F.col("label"), F.col(ROOT_PREDICTION_COL))
            ).first()[0]
            assert train_set.validation_score(learner, params, 3) == pytest.approx(
                expected, abs=1e-8
            )
    assert len(calls) == 2


@pytest.fixture
def held_at_once(run, monkeypatch):
    """Force packed training and record the number of cached DataFrames each time one is added."""
    counts = []
    cached_dfs = []
    original_cached = forecaster.cached

    @contextmanager
    def track_cached(df):
        cached_dfs.append(df)
        counts.append(len(cached_dfs))
        with original_cached(df):
            yield df
        cached_dfs.pop()

    monkeypatch.setattr(forecaster, "MLLIB_ROWS", 0)
    monkeypatch.setattr(forecaster, "cached", track_cached)
    return counts


def test_large_search_caches_one_fold_at_a_time(run, held_at_once, tmp_path):
    search = SearchSettings(method="grid", space={"trees": [1], "max_depth": [0, 1]})
    train_df = run.split.rows(TRAIN)
    train_period = run.split.training
    result = run_search(train_df, train_period, Settings(search=search), str(tmp_path))
    assert held_at_once == [1, 2] * 3
    assert max(result.scores[0]) <= 0 < min(result.scores[1])


def test_histograms_are_exact_and_compute_residuals_only_for_aggregated_rows(
    spark, monkeypatch
):
    bins = Bins([np.arange(3.0), np.arange(2.0)], [False, False])
    binned = np.array([np.arange(60) % 4, np.arange(60) % 3], bins.dtype)
    labels = np.arange(60.0)
    keys = np.arange(60, dtype=np.uint32)
    grower = growth._Grower(BOOSTED_TREES.estimator({}, seed=0), bins)
    stump = grower.routes([Node(0, left=1), Node(1, 1.0, 5.0), Node(1, 1.0, 9.0)])
    sampler = histograms.RowSampler(np.full(2**16, 2, np.uint8), np.uint32(1))
    call_sizes, residuals = [], histograms._residuals
    monkeypatch.setattr(
        histograms,
        "_residuals",
        lambda *args: call_sizes.append(len(args[1])) or residuals(*args),
    )
    blocks = [as_block(binned, labels, keys)]
    (batch,) = histograms._compute_partial_histograms(
        blocks, bins, [stump], 2.0, [(stump, sampler, [1])]
    )
    counts, totals = np.frombuffer(batch["sums"][0].as_py()).reshape(2, -1).tolist()
    assert counts == [30, 0, 0, 0, 10, 10, 10]
    assert totals == [1380, 0, 0, 0, 380, 460, 540]
    assert call_sizes == [15]


def test_forest_without_sampling_computes_histograms_for_one_tree(data, monkeypatch):
    requests = []
    original = histograms.Targets.histograms
    monkeypatch.setattr(
        histograms.Targets,
        "histograms",
        lambda *args: requests.append(args[1]) or original(*args),
    )
    params = {"trees": 5, "max_depth": 2, "bootstrap": False}
    assert len(fit_without_mllib(data, RANDOM_FOREST, params).trees.trees) == 5
    assert list(map(len, requests)) == [1, 1]
    fit_without_mllib(data, RANDOM_FOREST, params | {"inputs_per_split": "0.8"})
    assert len(requests[2]) == 5


@pytest.mark.parametrize("bin_count", [8, 300])
def test_packing_from_scalar_columns_matches_encoded_features(
    data, monkeypatch, bin_count
):
    monkeypatch.setattr(forecaster, "MLLIB_ROWS", 0)
    special = F.get(F.lit([np.nan, np.inf, -np.inf, None, 0.5]), F.col("row_id") % 7)
    df = data[0].withColumns(
        {"lag1": special, "competition_open": F.coalesce(special, "label")}
    )
    with training_set(df, data[1]) as train_set:
        packed = train_set._packed(bin_count)
        assert "lambdafunction" not in get_physical_plan(packed.blocks)
        ((binned, labels, _),) = packed.bins.unpack(
            packed.blocks.toArrow().to_batches()
        )
    encoded = with_encoded_features(df, data[1]).toArrow()
    expected = map(np.searchsorted, packed.bins.edges, as_matrix(encoded[ENCODED]).T)
    np.testing.assert_array_equal(binned, list(expected))
    np.testing.assert_array_equal(labels, encoded["label"])


def test_small_histograms_skip_shuffle_without_changing_predictions(data, monkeypatch):
    params = {"trees": 2, "max_depth": 2}
    monkeypatch.setattr(histograms, "SUMS_PER_PART", 50)
    with monkeypatch.context() as patched:
        patched.setattr(GroupedData, "applyInArrow", None)
        unshuffled = collect_predictions(
            fit_without_mllib(data, BOOSTED_TREES, params), data[0]
        )
    monkeypatch.setattr(histograms, "UNSHUFFLED_SUMS", 0)
    assert (
        collect_predictions(fit_without_mllib(data, BOOSTED_TREES, params), data[0])
        == unshuffled
    )


def test_cached_partitions_are_scanned_without_coalesce(data, monkeypatch):
    df, encoder = data
    plans, map_in_arrow = [], type(df).mapInArrow

    def record_plan(blocks, *args):
        plans.append(get_physical_plan(blocks).partition("InMemoryRelation")[0])
        return map_in_arrow(blocks, *args)

    monkeypatch.setattr(forecaster, "MLLIB_ROWS", 0)
    with training_set(df.repartition(40), encoder, df) as train_set:
        packed, _ = train_set._both_packed(64)
        assert packed.blocks.rdd.getNumPartitions() == 16
        monkeypatch.setattr(type(df), "mapInArrow", record_plan)
        assert (
            train_set.validation_score(BOOSTED_TREES, {"trees": 1, "max_depth": 1}, 3)
            > 0
        )
    assert len(plans) == 2
    assert all("InMemoryTableScan" in plan and "Coalesce" not in plan for plan in plans)


def test_boosting_combines_bins_only_for_aggregated_rows_and_skips_sampling(
    spark, monkeypatch
):
    bins = Bins([np.arange(3.0), np.arange(2.0)], [False, False])
    binned = np.array([np.arange(60) % 4, np.arange(60) % 3], bins.dtype)
    grower = growth._Grower(BOOSTED_TREES.estimator({}, seed=0), bins)
    stump = grower.routes([Node(0, left=1), Node(1, 1.0, 5.0), Node(1, 1.0, 9.0)])
    sampler = histograms.RowSampler(np.ones(2**16, np.uint8), np.uint32(1))
    shapes, combine = [], histograms._combination
    monkeypatch.setattr(
        histograms,
        "_combination",
        lambda *args: shapes.append(args[0].shape) or combine(*args),
    )
    monkeypatch.delattr(histograms.RowSampler, "of")
    blocks = [as_block(binned, np.arange(60.0), np.arange(60, dtype=np.uint32))]
    (batch,) = histograms._compute_partial_histograms(
        blocks, bins, [stump], 2.0, [(stump, sampler, [1])]
    )
    counts, totals = np.frombuffer(batch["sums"][0].as_py()).reshape(2, -1).tolist()
    assert counts == [15, 0, 0, 0, 5, 5, 5]
    assert totals == [690, 0, 0, 0, 190, 230, 270]
    assert shapes == [(2, 15)]


@pytest.mark.parametrize("binary", [pa.binary(), pa.large_binary()])
def test_unpack_supports_sliced_binary_and_large_binary_batches(binary):
    bins = Bins([np.arange(9.0)], [False])
    arrays = [
        np.arange(9, dtype=dtype) for dtype in (bins.dtype, np.float64, np.uint32)
    ]
    columns = [
        pa.array([x.tobytes() for x in np.split(arr, [2, 5])], binary) for arr in arrays
    ]
    (chunk,) = bins.unpack(
        [pa.record_batch(columns, names=["bins", "labels", "keys"])[1:]]
    )
    assert [arr.ravel().tolist() for arr in chunk] == [list(range(2, 9))] * 3
