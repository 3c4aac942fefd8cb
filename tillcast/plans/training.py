"""The training job and the saved runs from which all other jobs load their model."""

import logging
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.forecaster import Forecaster, exceeds_mllib_limit, training_set
from tillcast.models.learners import LEARNERS, Learner, Parameters
from tillcast.models.recipes import fit_encoders, get_recipe
from tillcast.models.search import list_candidates, run_search
from tillcast.models.trees import Ensemble, read_ensemble
from tillcast.plans.holdout import TRAIN, Split, get_or_create_split
from tillcast.settings import Settings
from tillcast.sources.commits import Commit, CommitLog

log = logging.getLogger(__name__)

# Larger models are too slow to plan and compile as a SQL expression, so they are scored with MLlib.
MAX_FORMULA_TREES = 32
MAX_FORMULA_NODES = 1500


@dataclass(frozen=True)
class TrainingRun:
    """A completed training run: a model and the split and settings used to train it."""

    spark: SparkSession
    commit: Commit

    @property
    def name(self) -> str:
        return self.commit.name

    @property
    def path(self) -> str:
        return self.commit.path

    @property
    def root(self) -> str:
        return self.path.rsplit("/", 1)[0]

    @property
    def learner(self) -> str:
        return self.commit.details["learner"]

    @property
    def parameters(self) -> Parameters:
        return self.commit.details["parameters"]

    @property
    def best_score(self) -> float | None:
        """The best mean validation R2, or ``None`` if there was no hyperparameter search."""
        return self.commit.details["best_score"]

    @property
    def train_rows(self) -> int:
        """The number of training rows, or 0 if the run did not record it."""
        return self.commit.details.get("train_rows", 0)

    @property
    def settings(self) -> Settings:
        return self.split.settings

    @cached_property
    def split(self) -> Split:
        return Split.read(self.spark, f"{self.root}/{self.commit.details['split']}")

    @cached_property
    def model(self) -> Forecaster:
        """The saved model, with its formula if the row count justifies the compilation cost."""
        path = f"{self.path}/model"
        model = Forecaster.load(self.spark, path)
        num_trees = len(model.trees.treeWeights)
        num_nodes = model.trees.totalNumNodes
        if (
            num_trees > MAX_FORMULA_TREES
            or num_nodes > MAX_FORMULA_NODES
            or not exceeds_mllib_limit(self.train_rows)
        ):
            return model
        return replace(model, formula=read_ensemble(self.spark, model, path).formula())

    @cached_property
    def ensemble(self) -> Ensemble:
        return read_ensemble(self.spark, self.model, f"{self.path}/model")

    def search_scores(self) -> DataFrame:
        """Return each candidate's score per fold, raising ``ValueError`` if there was no search."""
        if self.best_score is None:
            raise ValueError(f"run {self.name!r} was trained without a search")
        return self.spark.read.parquet(f"{self.path}/search_scores")


def load_run(spark: SparkSession, root: str, name: str | None = None) -> TrainingRun:
    """Load the named or latest run, raising ``FileNotFoundError`` if there is none."""
    return TrainingRun(spark, CommitLog(spark, root, "model").find(name))


def list_runs(spark: SparkSession, root: str) -> list[TrainingRun]:
    """List the completed runs under ``root``, newest first."""
    return [
        TrainingRun(spark, commit)
        for commit in CommitLog(spark, root, "model").newest_first()
    ]


def train(
    history: DataFrame,
    stores: DataFrame,
    root: str,
    settings: Settings = Settings(),
    parameters: Parameters | None = None,
    name: str | None = None,
) -> TrainingRun:
    """Prepare and split the data, tune, refit on all training rows and save under ``root``.

    The hyperparameter search is skipped if ``parameters`` is given here or in the settings.
    ``name`` defaults to a timestamp, and the run cannot be loaded until it is fully written.
    When restarted, an interrupted search resumes on the split it already saved.
    """
    parameters = settings.parameters if parameters is None else parameters
    # Fail fast on invalid settings, before any data is read.
    get_recipe(settings.recipe)
    if parameters is None:
        list_candidates(settings.search, settings.seed)
    else:
        LEARNERS[settings.search.learner].complete(parameters)
    model_log = CommitLog(history.sparkSession, root, "model")
    draft_path = model_log.draft()
    if parameters is None:
        split = get_or_create_split(
            history, stores, f"{model_log.root.path}/splits", settings
        )
    else:
        split = Split.write(history, stores, f"{draft_path}/split", settings)
    return _finish_run(model_log, draft_path, split, parameters, name)


def retrain(
    run: TrainingRun, parameters: Parameters | None = None, name: str | None = None
) -> TrainingRun:
    """Train a new run under the same root as ``run``, reusing its saved split."""
    model_log = CommitLog(run.spark, run.root, "model")
    return _finish_run(model_log, model_log.draft(), run.split, parameters, name)


def _finish_run(
    model_log: CommitLog,
    draft_path: str,
    split: Split,
    parameters: Parameters | None,
    name: str | None,
) -> TrainingRun:
    best_score = None
    if parameters is None:
        checkpoint_path = f"{model_log.root.path}/_finished_fits"
        result = run_search(
            split.rows(TRAIN), split.training, split.settings, checkpoint_path
        )
        result.table(split.spark).write.parquet(f"{draft_path}/search_scores")
        parameters = result.best_parameters
        best_score = result.best_score
        log.info("best mean R2 %.4f with %s", best_score, parameters)
    model = fit_model(split, LEARNERS[split.settings.search.learner], parameters)
    model.save(split.spark, f"{draft_path}/model")
    details = {
        "split": split.path.removeprefix(f"{model_log.root.path}/"),
        "learner": model.learner.name,
        "parameters": model.parameters,
        "best_score": best_score,
        "train_rows": split.training.row_count,
    }
    run = TrainingRun(split.spark, model_log.publish(draft_path, details, name))
    log.info("saved run %s at %s", run.name, run.path)
    return run


def fit_model(split: Split, learner: Learner, parameters: Parameters) -> Forecaster:
    """Fit the recipe's feature encoder and one model on all of the split's training rows."""
    train_df = split.rows(TRAIN)
    (encoder,) = fit_encoders(
        train_df, get_recipe(split.settings.recipe), [split.training]
    )
    with training_set(train_df, encoder) as vectors:
        return vectors.fit(learner, parameters, split.settings.seed)
