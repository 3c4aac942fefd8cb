"""Boosted tree and random forest learners that map this package's parameters to MLlib's."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)

Parameters = Mapping[str, Any]
TreeEstimator = GBTRegressor | RandomForestRegressor
TreeModel = GBTRegressionModel | RandomForestRegressionModel

FEATURES_COL = "_features"
ROOT_PREDICTION_COL = "root_prediction"

# The maximum depth that MLlib supports, used when max_depth is None.
MAX_TREE_DEPTH = 30

_PARAMETER_VALIDATORS: Mapping[str, Callable[[Any], bool]] = {
    "trees": lambda count: count >= 1,
    "learning_rate": lambda rate: 0 < rate <= 1,
    "max_depth": lambda depth: depth is None or 0 <= depth <= MAX_TREE_DEPTH,
    "min_leaf_rows": lambda count: count >= 1,
    "subsample": lambda fraction: 0 < fraction <= 1,
    "min_gain": lambda gain: gain >= 0,
    "bins": lambda count: count >= 2,
}


@dataclass(frozen=True)
class Learner:
    """A model type. ``parameters`` maps each supported parameter to its Spark type and default."""

    name: str
    parameters: Mapping[str, tuple[str, Any]]
    build: Callable[..., TreeEstimator]
    model_class: type[TreeModel]

    def complete(self, overrides: Parameters) -> dict[str, Any]:
        """Merge ``overrides`` with defaults. Raise ``ValueError`` for unknown or invalid ones."""
        unknown = sorted(set(overrides) - set(self.parameters))
        if unknown:
            raise ValueError(
                f"{self.name} cannot honour {unknown}; it has {list(self.parameters)}"
            )
        for name, value in overrides.items():
            if name in _PARAMETER_VALIDATORS and not _PARAMETER_VALIDATORS[name](value):
                raise ValueError(f"{self.name} cannot honour {name}={value!r}")
        return {
            name: overrides.get(name, default)
            for name, (_, default) in self.parameters.items()
        }

    def estimator(self, overrides: Parameters, seed: int) -> TreeEstimator:
        params = self.complete(overrides)
        depth = params.pop("max_depth")
        return self.build(
            featuresCol=FEATURES_COL,
            predictionCol=ROOT_PREDICTION_COL,
            seed=seed,
            maxDepth=MAX_TREE_DEPTH if depth is None else depth,
            maxBins=params.pop("bins"),
            minInstancesPerNode=params.pop("min_leaf_rows"),
            **params,
        )


def _build_boosted_trees(
    trees: int, learning_rate: float, subsample: float, min_gain: float, **shared: Any
) -> GBTRegressor:
    """Build a GBT regressor. ``min_gain`` is the minimum per-row variance reduction for a split.

    The first tree is the initial fit and has full weight; the learning rate applies to the rest.
    """
    return GBTRegressor(
        lossType="squared",
        maxIter=trees,
        # MLlib fits each tree after the first to twice the residual.
        stepSize=learning_rate / 2,
        subsamplingRate=subsample,
        minInfoGain=min_gain,
        **shared,
    )


def _build_random_forest(
    trees: int, inputs_per_split: str | float, bootstrap: bool, **shared: Any
) -> RandomForestRegressor:
    return RandomForestRegressor(
        numTrees=trees,
        featureSubsetStrategy=str(inputs_per_split),
        bootstrap=bootstrap,
        **shared,
    )


BOOSTED_TREES = Learner(
    "boosted_trees",
    {
        "trees": ("int", 100),
        "learning_rate": ("double", 0.3),
        "max_depth": ("int", 6),
        "min_leaf_rows": ("int", 1),
        "subsample": ("double", 1.0),
        "min_gain": ("double", 0.0),
        "bins": ("int", 64),
    },
    _build_boosted_trees,
    GBTRegressionModel,
)

# The defaults match the lightweight demo forest.
RANDOM_FOREST = Learner(
    "random_forest",
    {
        "trees": ("int", 50),
        "max_depth": ("int", 6),
        "min_leaf_rows": ("int", 5),
        "inputs_per_split": ("string", "all"),
        "bootstrap": ("boolean", True),
        "bins": ("int", 64),
    },
    _build_random_forest,
    RandomForestRegressionModel,
)

LEARNERS = {learner.name: learner for learner in (BOOSTED_TREES, RANDOM_FOREST)}
