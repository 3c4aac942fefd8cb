"""Subcommand handlers. Docstrings are used as CLI help, and returned DataFrames are displayed."""

import json
import logging
from argparse import Namespace
from dataclasses import replace
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.locations import open_future, open_history, open_stores
from tillcast.models.learners import Parameters
from tillcast.operators import cleaning
from tillcast.plans import (
    corrections,
    encoding,
    evaluation,
    experiments,
    exploration,
    forecasting,
    holdout,
    ingest,
    preparation,
    promotion,
    quality,
    scoring,
    training,
)
from tillcast.plans.daily import DELIVERY_LAYOUTS, DailyTables, run_daily_forecast
from tillcast.plans.drift import compute_input_drift
from tillcast.plans.profile_report import write_profile_report
from tillcast.queries.catalog import find_query
from tillcast.schemas import (
    DAY_UPDATES,
    FILE_LAYOUTS,
    SCORING_FILE,
    STORE_DAYS,
    UPLOAD_ROWS,
    UPLOADS,
)
from tillcast.settings import Settings
from tillcast.sources import deliveries, tables
from tillcast.sources.files import Folder
from tillcast.sources.tables import read_checked, create_small_dataframe, write_table
from tillcast.streaming.history import (
    CleanHistory,
    DailyTotals,
    LatestReports,
    NextDayInputs,
    ReportSink,
)
from tillcast.streaming.scoring import FilePredictions, UploadPredictions

log = logging.getLogger(__name__)


def _read_input_tables(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, DataFrame]:
    return open_history(spark, options.history), open_stores(spark, options.stores)


def _load_run(spark: SparkSession, options: Namespace) -> training.TrainingRun:
    return training.load_run(spark, options.runs, options.name)


def _split(spark: SparkSession, options: Namespace) -> holdout.Split:
    return holdout.load_split(spark, options.splits, options.name)


def _get_model_parameters(settings: Settings, options: Namespace) -> Parameters:
    return options.parameters or settings.parameters or {}


def _run_stream(spark: SparkSession, sink: ReportSink, options: Namespace) -> None:
    reports = tables.stream_files(spark, options.arriving, STORE_DAYS)
    sink.follow(reports, options.every).awaitTermination()


def _listed(spark: SparkSession, saved_runs: list[training.TrainingRun]) -> DataFrame:
    return create_small_dataframe(
        spark,
        (
            (run.name, run.learner, run.best_score, json.dumps(run.parameters))
            for run in saved_runs
        ),
        "name string, learner string, best_score double, parameters string",
    )


def load(spark: SparkSession, settings: Settings, options: Namespace) -> DataFrame:
    """Incrementally load new CSV files into a table and quarantine malformed lines."""
    layout = FILE_LAYOUTS[options.kind]
    lines = deliveries.read_lines_from_path(spark, options.files, layout)
    if options.kind == "stores":
        return ingest.upsert_stores(lines, options.table)
    return ingest.load_lines(lines, layout, options.table).read("files")


def profile(spark: SparkSession, settings: Settings, options: Namespace) -> DataFrame:
    """Write all data profiling tables and show the summary statistics."""
    return write_profile_report(*_read_input_tables(spark, options), options.out)


def check(spark: SparkSession, settings: Settings, options: Namespace) -> DataFrame:
    """Write invalid rows, gaps, outliers and the impact of cleaning, and show failure counts."""
    return quality.write_quality_report(
        *_read_input_tables(spark, options), options.out, settings
    )


def store_history(
    spark: SparkSession, settings: Settings, options: Namespace
) -> DataFrame:
    """Show the sales history of one store, or of the most anomalous stores."""
    histories = exploration.get_store_histories(
        *_read_input_tables(spark, options), options.store
    )
    return write_table(histories, options.out) if options.out else histories


def missingness(
    spark: SparkSession, settings: Settings, options: Namespace
) -> DataFrame:
    """Write the sales missingness matrix, with one row per store and one column per date."""
    reports = exploration.listed_reports(*_read_input_tables(spark, options))
    return exploration.write_missingness_matrix(reports, options.out)


def clean(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Write the history with the cleaning rules applied."""
    history = open_history(spark, options.history)
    write_table(cleaning.clean(history, settings.cleaning), options.out)


def prepare(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Write model features for the history or for the forecast horizon."""
    history, stores = _read_input_tables(spark, options)
    if options.future:
        future = open_future(spark, options.future)
        cleaned_history = cleaning.clean(history, settings.cleaning)
        features = preparation.horizon_features(
            future, cleaned_history, stores, settings.features
        )
    else:
        features = preparation.training_features(
            history, stores, settings.cleaning, settings.features
        )
    write_table(features, options.out)


def split(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Build features from the history and save them as a train/holdout split."""
    name = holdout.save_split(
        *_read_input_tables(spark, options), options.splits, settings, options.name
    )
    log.info("saved split %s", name)


def encode(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Fit a saved split's preprocessing recipe and write it with every row's encoded features."""
    dataset = _split(spark, options)
    encoding.write_encoded(
        dataset.rows(), dataset.training, dataset.settings.recipe, options.out
    )


def train(spark: SparkSession, settings: Settings, options: Namespace) -> DataFrame:
    """Build features, split, tune on date-based folds, refit the best model and save the run."""
    if options.trial:
        settings = replace(settings, search=settings.search.trial())
    history, stores = _read_input_tables(spark, options)
    run = training.train(
        history, stores, options.runs, settings, options.parameters, options.name
    )
    return _listed(spark, [run])


def retrain(spark: SparkSession, settings: Settings, options: Namespace) -> DataFrame:
    """Retrain on the corrected history and promote the new model only if it performs better."""
    history, stores = _read_input_tables(spark, options)
    updates = read_checked(spark, options.updates, DAY_UPDATES)
    return promotion.retrain_and_promote(
        history, updates, stores, options.runs, settings
    )


def runs(spark: SparkSession, settings: Settings, options: Namespace) -> DataFrame:
    """List completed training runs, newest first."""
    return _listed(spark, training.list_runs(spark, options.runs))


def search_scores(
    spark: SparkSession, settings: Settings, options: Namespace
) -> DataFrame:
    """Show per-fold scores from a run's hyperparameter search, best candidate first."""
    return (
        _load_run(spark, options)
        .search_scores()
        .orderBy(F.desc("mean_r2"), "candidate", "fold")
    )


def demo_forest(
    spark: SparkSession, settings: Settings, options: Namespace
) -> DataFrame:
    """Fit a small random forest on a saved split and show its error on the square-root scale."""
    return experiments.demo_forest_errors(_split(spark, options))


def boosting_curve(
    spark: SparkSession, settings: Settings, options: Namespace
) -> DataFrame:
    """Show the error on a saved split after each boosting iteration, until early stopping."""
    return experiments.boosting_curve(
        _split(spark, options), _get_model_parameters(settings, options)
    )


def blend(spark: SparkSession, settings: Settings, options: Namespace) -> DataFrame:
    """Write holdout predictions from a blend of boosted trees and a small random forest."""
    dataset = _split(spark, options)
    boosting_params = _get_model_parameters(settings, options)
    return write_table(
        experiments.blended_forecast(dataset, boosting_params, forest={}), options.out
    )


def ablate(spark: SparkSession, settings: Settings, options: Namespace) -> DataFrame:
    """Cross-validate one model with each cleaning rule disabled in turn."""
    params = _get_model_parameters(settings, options)
    return experiments.cleaning_ablation(
        *_read_input_tables(spark, options), options.out, settings, params
    )


def evaluate(spark: SparkSession, settings: Settings, options: Namespace) -> DataFrame:
    """Evaluate a saved model on its run's holdout set and save the metrics with the run."""
    run = _load_run(spark, options)
    if options.out:
        evaluation.write_diagnostics(run, options.out)
    return evaluation.evaluate(run)


def backtest(spark: SparkSession, settings: Settings, options: Namespace) -> DataFrame:
    """Backtest a run on its holdout period and show the error by forecast horizon in weeks."""
    errors = forecasting.horizon_backtest(
        _load_run(spark, options), open_stores(spark, options.stores)
    )
    return errors.orderBy("weeks_ahead")


def explain(spark: SparkSession, settings: Settings, options: Namespace) -> DataFrame:
    """Write a saved model's Shapley values per holdout row and rank features by importance."""
    run = _load_run(spark, options)
    write_table(evaluation.attributions(run), f"{options.out}/attributions")
    importances = write_table(
        evaluation.permutation_importance(run), f"{options.out}/importance"
    )
    return importances.orderBy("importance_rank")


def score(spark: SparkSession, settings: Settings, options: Namespace) -> DataFrame:
    """Score CSV files of precomputed features, write the predictions as CSV and preview them."""
    model = _load_run(spark, options).model
    lines = deliveries.read_lines_from_path(spark, options.files, SCORING_FILE)
    return scoring.score_files(model, lines, options.out).orderBy("file_id", "line_no")


def preview(spark: SparkSession, settings: Settings, options: Namespace) -> DataFrame:
    """Show the first predictions and their total for CSV files of precomputed features."""
    lines = deliveries.read_lines_from_path(spark, options.files, SCORING_FILE)
    previews = scoring.preview_files(_load_run(spark, options).model, lines)
    if options.out:
        previews = write_table(previews, options.out)
    return previews.orderBy(F.isnull("refusal"), "file_name", "line_no")


def drift(spark: SparkSession, settings: Settings, options: Namespace) -> DataFrame:
    """Show numeric feature drift between uploads and a model's training data, largest first."""
    train_df = _load_run(spark, options).split.rows(holdout.TRAIN)
    drift_df = compute_input_drift(
        train_df, read_checked(spark, options.rows, UPLOAD_ROWS)
    )
    return drift_df.orderBy(F.desc("ks_distance"))


def forecast(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Forecast future days using a saved model and its training settings."""
    method = (
        forecasting.recursive_forecast
        if options.recursive
        else forecasting.direct_forecast
    )
    run = _load_run(spark, options)
    future = open_future(spark, options.future)
    forecasting.export_forecasts(
        method(run, future, *_read_input_tables(spark, options)), options.out
    )


def daily(spark: SparkSession, settings: Settings, options: Namespace) -> DataFrame:
    """Ingest incoming files and corrections, then forecast and export every requested day."""
    run = _load_run(spark, options)
    inbox = Folder(spark, options.inbox)
    if not DELIVERY_LAYOUTS.keys() & set(inbox.names()):
        raise ValueError(
            f"{inbox.path} has none of the folders {list(DELIVERY_LAYOUTS)}"
        )
    readers = {"history": open_history, "stores": open_stores, "future": open_future}
    paths = {kind: getattr(options, kind) for kind in readers}
    initial_tables = {
        kind: readers[kind](spark, path) for kind, path in paths.items() if path
    }
    lines = {
        kind: deliveries.read_lines_from_path(spark, (inbox / kind).path, layout)
        for kind, layout in DELIVERY_LAYOUTS.items()
        if (inbox / kind).names()
    }
    updates = (
        read_checked(spark, options.updates, DAY_UPDATES) if options.updates else None
    )
    return run_daily_forecast(
        DailyTables(spark, options.table), run, initial_tables, lines, updates
    )


def merge(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Upsert corrections into the history table and optionally refresh its lag features."""
    history = corrections.open_history_table(spark, options.table, options.span)
    if not history.version:
        if not options.history:
            raise ValueError(
                f"{options.table} holds no history yet; name one with --history"
            )
        initial_records = corrections.as_originals(open_history(spark, options.history))
        history.replace(history.gathered(initial_records))
    corrections.merge_updates(
        history, read_checked(spark, options.updates, DAY_UPDATES)
    )
    if options.features:
        features = corrections.open_features_table(
            spark, options.features, options.span
        )
        corrections.sync_features(features, history, settings.cleaning)


def stream_clean(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Stream cleaned reports into a history table and quarantine rejected ones."""
    stores = open_stores(spark, options.stores)
    _run_stream(
        spark, CleanHistory(spark, options.table, stores, settings.cleaning), options
    )


def stream_totals(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Incrementally update daily totals across all stores."""
    _run_stream(spark, DailyTotals(spark, options.table, options.span), options)


def stream_latest(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Maintain the latest report for each store and day."""
    _run_stream(spark, LatestReports(spark, options.table, options.span), options)


def stream_next_day(
    spark: SparkSession, settings: Settings, options: Namespace
) -> None:
    """Incrementally update the lag features for each store's next forecast."""
    _run_stream(
        spark,
        NextDayInputs(spark, options.table, settings.cleaning, options.span),
        options,
    )


def stream_uploads(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Score parsed uploads as they arrive."""
    stream = tables.stream_files(spark, options.arriving, UPLOAD_ROWS)
    read_uploads = partial(read_checked, spark, options.uploads, UPLOADS)
    sink = UploadPredictions(spark, options.table)
    sink.follow(
        stream, read_uploads, _load_run(spark, options).model, options.every
    ).awaitTermination()


def stream_files(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Score CSV files of precomputed features as they arrive."""
    file_paths = deliveries.stream_file_paths(spark, options.arriving)
    sink = FilePredictions(spark, options.table)
    sink.follow(
        file_paths, _load_run(spark, options).model, options.every
    ).awaitTermination()


def query(spark: SparkSession, settings: Settings, options: Namespace) -> DataFrame:
    """Run a predefined query on a data folder."""
    query_fn = find_query(options.name)
    optional_args = {"settings": settings, "folder": options.folder}
    kwargs = {
        name: value for name, value in optional_args.items() if getattr(options, name)
    }
    if unsupported_args := sorted(
        kwargs.keys() - signature(query_fn).parameters.keys()
    ):
        raise ValueError(f"{options.name} takes no {' or '.join(unsupported_args)}")
    result_df = query_fn(spark, options.data, **kwargs)
    return write_table(result_df, options.out) if options.out else result_df
