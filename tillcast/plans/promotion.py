"""Retrain on the corrected history and promote the new model only if it performs better.

The production model is the latest run in a directory, which every scoring job loads. Retrained runs
are saved in its ``candidates`` subdirectory and promoted by publishing them to the parent's log.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.measures import actual_sales, from_root_scale
from tillcast.operators.metrics import root_mean_squared_error
from tillcast.plans.baselines import weekly_naive_forecast
from tillcast.plans.corrections import corrected_history
from tillcast.plans.holdout import HOLDOUT
from tillcast.plans.training import TrainingRun, load_run, train
from tillcast.settings import Settings
from tillcast.sources.commits import CommitLog
from tillcast.sources.scratch import scratch_scope, stage
from tillcast.sources.tables import create_small_dataframe, write_table

log = logging.getLogger(__name__)

CURRENT = "current"
RETRAINED = "retrained"
CANDIDATES = "candidates"
COMPARISONS = "comparisons"

_COMPARISON_SCHEMA = (
    "model_role string, train_rows bigint, last_train_date date, judged_rows bigint, "
    "rmse double, naive_rmse double, in_service boolean"
)


def retrain_and_promote(
    history: DataFrame,
    updates: DataFrame,
    stores: DataFrame,
    root: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train a challenger, promote it if it beats production and return the saved comparison.

    If ``root`` has no production model, one is first trained on the uncorrected history with
    ``settings``. The challenger uses the production model's settings, and either repeats its
    hyperparameter search or reuses its fixed parameters. Both runs are retained.

    Promotion is the last step, so an interrupted job leaves the production model unchanged. It
    raises ``FileExistsError`` if another model was published in the meantime.
    """
    spark = history.sparkSession
    try:
        current = load_run(spark, root)
    except FileNotFoundError:
        current = train(history, stores, root, settings)
    parameters = current.parameters if current.best_score is None else None
    model_log = CommitLog(spark, root, "model")
    with scratch_scope():
        corrected = stage(corrected_history(history, updates), "corrected-history")
        candidates_path = (model_log.root / CANDIDATES).path
        retrained = train(
            corrected, stores, candidates_path, current.settings, parameters
        )

    winner, comparison = compare_models(current, retrained)
    comparison_log = CommitLog(spark, (model_log.root / COMPARISONS).path, "comparison")
    draft_path = comparison_log.draft()
    saved_comparison = write_table(comparison, draft_path)
    comparison_log.publish(
        draft_path, {CURRENT: current.name, RETRAINED: retrained.name, "winner": winner}
    )
    if winner == RETRAINED:
        details = retrained.commit.details
        model_log.publish(
            retrained.path, details, retrained.name, after=current.commit.number
        )
    log.info("the %s model is in service", winner)
    return saved_comparison


def compare_models(
    current: TrainingRun, retrained: TrainingRun
) -> tuple[str, DataFrame]:
    """Return the better model's role and one row per model with its RMSE in sales units.

    Both models are scored in one pass on the retrained run's holdout rows dated after both
    training periods. The current model wins on a tie or if there are no such rows.
    """
    runs = {CURRENT: current, RETRAINED: retrained}
    last_train_date = max(run.split.training.last for run in runs.values())
    eval_df = retrained.split.rows(HOLDOUT).where(F.col("sale_date") > last_train_date)
    for role, run in runs.items():
        eval_df = run.model.predict(eval_df, role)
    actual = actual_sales(F.col("sales"))
    metrics = eval_df.agg(
        F.count("*").alias("judged"),
        root_mean_squared_error(actual, weekly_naive_forecast()).alias("naive"),
        *(
            root_mean_squared_error(actual, from_root_scale(F.col(name))).alias(name)
            for name in runs
        ),
    ).first()
    winner = (
        RETRAINED
        if metrics.judged and metrics[RETRAINED] < metrics[CURRENT]
        else CURRENT
    )
    comparison_rows = (
        (role, run.split.training.row_count, run.split.training.last)
        + (metrics.judged, metrics[role], metrics.naive, role == winner)
        for role, run in runs.items()
    )
    return winner, create_small_dataframe(
        current.spark, comparison_rows, _COMPARISON_SCHEMA
    )
