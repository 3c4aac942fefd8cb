"""A fitted encoder and tree model, which together predict the square root of sales."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass
from threading import Lock

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.execution import UNKNOWN_SIZE, arrow_batch_bytes, cached
from tillcast.functions.measures import finite_or_null
from tillcast.models.binning import EDGE_SAMPLE_ROWS, Bins, pack
from tillcast.models.growth import fit_packed, grow_packed_trees
from tillcast.models.histograms import Targets
from tillcast.models.learners import (
    BOOSTED_TREES,
    FEATURES_COL,
    LEARNERS,
    ROOT_PREDICTION_COL,
    Learner,
    Parameters,
    TreeModel,
)
from tillcast.models.recipes import ENCODED_FEATURE_ORDER, Encoder
from tillcast.operators.metrics import r_squared, r_squared_from_mse
from tillcast.schemas import MODEL_INPUTS, ONE_HOT_INPUTS, require_columns
from tillcast.sources.files import Folder
from tillcast.sources.scratch import get_scratch_dir

ENCODED = "_encoded"

# MLlib trees require finite values. Unimputed missing values use this sentinel, which is below any
# real value so that a single split can isolate it. 0 is unsuitable: it is a valid duration or flag.
MISSING = -1e30

# MLlib stores several objects per training row, hundreds of bytes in total. Once they spill to
# disk, it reads them back one by one for every level of every tree.
MLLIB_ROWS = 1_000_000


def exceeds_mllib_limit(row_count: int) -> bool:
    """Return whether a training set of this size should be packed instead of fitted by MLlib."""
    return row_count > MLLIB_ROWS


def with_encoded_features(rows: DataFrame, encoder: Encoder) -> DataFrame:
    """Add the ``ENCODED`` column, which holds one finite value per feature."""
    require_columns(rows, MODEL_INPUTS, "the model's input")
    return encoder.encode(rows, ENCODED, MISSING)


def to_labelled_vectors(rows: DataFrame, encoder: Encoder) -> DataFrame:
    """Convert prepared rows to the label and feature vector columns that MLlib expects."""
    vector = encoder.vector(F.col(ENCODED))
    return with_encoded_features(rows, encoder).select(
        "label", vector.alias(FEATURES_COL)
    )


class TrainingSet:
    """Encoded training data and its encoder, reusable across fits.

    MLlib fits datasets of up to ``MLLIB_ROWS`` rows. Larger ones are packed, and trees are grown on
    all rows with the same algorithm. In that case ``validation`` is packed once with the same bins
    and shared across fits: every split is on a bin edge, so a row's bins determine its leaves.
    """

    def __init__(
        self,
        rows: DataFrame,
        encoder: Encoder,
        validation: DataFrame | None,
        cache_stack: ExitStack,
    ) -> None:
        self.encoder = encoder
        self.validation = validation
        self.vectors = to_labelled_vectors(rows, encoder)
        self._rows = rows
        self._row_count = rows.count()
        self._caches = cache_stack
        self._is_large = exceeds_mllib_limit(self._row_count)
        self._packed_by_bins: dict[int, Targets] = {}
        self._validation_by_bins: dict[int, Targets] = {}
        self._packing = Lock()
        if not self._is_large:
            cache_stack.enter_context(cached(self.vectors))

    def fit(self, learner: Learner, parameters: Parameters, seed: int) -> "Forecaster":
        # Ensure a checkpoint directory is set so MLlib truncates the lineage of long boosting runs.
        get_scratch_dir(self.vectors.sparkSession)
        estimator = learner.estimator(parameters, seed)
        if self._is_large:
            model = fit_packed(estimator, self._packed(estimator.getMaxBins()))
        else:
            # Materialize the cache: MLlib's initial one-row read would fill it a partition at a time.
            self.vectors.count()
            model = estimator.fit(self.vectors)
        return Forecaster(learner, learner.complete(parameters), self.encoder, model)

    def validation_score(
        self, learner: Learner, parameters: Parameters, seed: int
    ) -> float:
        """Fit a model and return its validation R2 on the square-root scale."""
        label = F.col("label")
        if not self._is_large:
            predictions_df = self.fit(learner, parameters, seed).predict(
                self.validation
            )
            return predictions_df.agg(
                r_squared(label, F.col(ROOT_PREDICTION_COL))
            ).first()[0]
        estimator = learner.estimator(parameters, seed)
        train, validation = self._both_packed(estimator.getMaxBins())
        mse = validation.mean_squared_error(list(grow_packed_trees(estimator, train)))
        return self.validation.agg(r_squared_from_mse(label, F.lit(mse))).first()[0]

    def boosting_errors(
        self, parameters: Parameters, seed: int
    ) -> Iterator[list[float]]:
        """Lazily yield the RMSE on the packed training and validation sets after each tree."""
        estimator = BOOSTED_TREES.estimator(parameters, seed)
        datasets = self._both_packed(estimator.getMaxBins())
        ensemble = []
        with closing(grow_packed_trees(estimator, datasets[0])) as trees:
            for tree in trees:
                ensemble.append(tree)
                yield [
                    dataset.mean_squared_error(ensemble) ** 0.5 for dataset in datasets
                ]

    def _packed(self, bin_count: int) -> Targets:
        with self._packing:
            if bin_count not in self._packed_by_bins:
                bins = self._learn_bins(bin_count)
                self._packed_by_bins[bin_count] = self._pack(
                    self._rows, self._row_count, bins
                )
            return self._packed_by_bins[bin_count]

    def _both_packed(self, bin_count: int) -> tuple[Targets, Targets]:
        train = self._packed(bin_count)
        df = self.validation
        with self._packing:
            if bin_count not in self._validation_by_bins:
                self._validation_by_bins[bin_count] = self._pack(
                    df, df.count(), train.bins
                )
            return train, self._validation_by_bins[bin_count]

    def _pack(self, rows: DataFrame, row_count: int, bins: Bins) -> Targets:
        coded_df, features = self.encoder.coded(rows)
        fill_values = [self.encoder.finite_fill(name, MISSING) for name in features]
        packed_df = pack(coded_df, list(features.values()), fill_values, bins)
        blocks_df = Targets(packed_df, bins, row_count).in_tasks()
        with arrow_batch_bytes(rows.sparkSession, UNKNOWN_SIZE):
            self._caches.enter_context(cached(blocks_df)).count()
        return Targets(blocks_df, bins, row_count)

    def _learn_bins(self, count: int) -> Bins:
        sample_df = self._rows.sample(
            min(EDGE_SAMPLE_ROWS / self._row_count, 1.0), seed=0
        )
        encoded = (
            with_encoded_features(sample_df, self.encoder)
            .select(ENCODED)
            .toArrow()[ENCODED]
        )
        sample = np.asarray(encoded.combine_chunks().flatten()).reshape(
            -1, len(ENCODED_FEATURE_ORDER)
        )
        cardinalities = {name: self.encoder.sizes[name] for name in ONE_HOT_INPUTS}
        return Bins.learn(
            sample, list(map(cardinalities.get, ENCODED_FEATURE_ORDER)), count
        )


@contextmanager
def training_set(
    rows: DataFrame, encoder: Encoder, validation: DataFrame | None = None
) -> Iterator[TrainingSet]:
    """Encode ``rows`` once and cache the result for all fits within the context."""
    with ExitStack() as cache_stack:
        yield TrainingSet(rows, encoder, validation, cache_stack)


def encoded_column_name(name: str) -> str:
    """Return the column name from which a tree expression reads a feature's finite value."""
    return f"{ENCODED}_{name}"


@dataclass(frozen=True)
class TreeExpression:
    """A tree ensemble compiled to a SQL ``expression`` over the ``inputs`` it splits on."""

    inputs: Sequence[str]
    expression: str

    def apply(self, rows: DataFrame, encoder: Encoder, output_col: str) -> DataFrame:
        require_columns(rows, MODEL_INPUTS, "the model's input")
        coded_df, raw_features = encoder.coded(rows)
        imputed_features = {
            encoded_column_name(name): F.coalesce(
                finite_or_null(raw_features[name]),
                F.lit(encoder.finite_fill(name, MISSING)),
            )
            for name in self.inputs
        }
        # The lambda excludes the trees from whole-stage code generation, which cannot split them
        # into methods small enough for the JVM to compile.
        prediction = F.expr(
            f"{self.expression} + transform(array(0D), zero -> zero)[0]"
        )
        return coded_df.withColumns(imputed_features).select(
            *rows.columns, prediction.alias(output_col)
        )


@dataclass(frozen=True)
class Forecaster:
    """A global model for all stores. If ``formula`` is set, prediction skips vector assembly."""

    learner: Learner
    parameters: Parameters
    encoder: Encoder
    trees: TreeModel
    formula: TreeExpression | None = None

    def predict(
        self, rows: DataFrame, output_col: str = ROOT_PREDICTION_COL
    ) -> DataFrame:
        """Add a prediction column from the 24 input features. Rows with missing values are kept."""
        if self.formula:
            return self.formula.apply(rows, self.encoder, output_col)
        return self.predict_encoded(
            with_encoded_features(rows, self.encoder), output_col
        ).drop(ENCODED)

    def predict_encoded(
        self, rows: DataFrame, output_col: str = ROOT_PREDICTION_COL
    ) -> DataFrame:
        """Add a prediction column to rows that already have the ``ENCODED`` column."""
        vector = self.encoder.vector(F.col(ENCODED))
        scored_df = self.trees.transform(rows.withColumn(FEATURES_COL, vector))
        return scored_df.drop(FEATURES_COL).withColumnRenamed(
            ROOT_PREDICTION_COL, output_col
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.trees.write().session(spark).save(f"{path}/trees")
        self.encoder.save(spark, path)
        metadata = {"learner": self.learner.name, "parameters": self.parameters}
        Folder(spark, path).write_json("model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forecaster":
        metadata = Folder(spark, path).read_json("model.json")
        learner = LEARNERS[metadata["learner"]]
        model = learner.model_class.read().session(spark).load(f"{path}/trees")
        return cls(learner, metadata["parameters"], Encoder.load(spark, path), model)
