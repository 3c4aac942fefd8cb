"""Command-line interface with one subcommand per job. List them: ``python -m tillcast --help``."""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillcast import commands
from tillcast.plans.daily import DELIVERY_LAYOUTS
from tillcast.schemas import FILE_LAYOUTS
from tillcast.session import build_session, local_options
from tillcast.settings import Settings

Command = Callable[[SparkSession, Settings, Namespace], DataFrame | None]
AddJob = Callable[..., ArgumentParser]

MAX_DISPLAY_ROWS = 25

NEW_NAME_HELP = "save under this name, not a timestamp"
SPLIT_NAME_HELP = "use this split, not the newest"
RUN_NAME_HELP = "use this run, not the newest"

PATH_HELP = {
    "history": "the sales history: Parquet, CSV, or a table that another job keeps",
    "stores": "the stores: Parquet, CSV, or a table kept by 'load'",
    "future": "the days to forecast: Parquet, CSV, or a table kept by 'load'",
    "updates": "corrections and late additions, as Parquet",
    "uploads": "the scoring requests, as Parquet",
    "rows": "the uploaded lines of ready-made inputs, as Parquet",
    "inbox": "delivered CSV files, in the subfolders history, stores and future",
    "files": "a CSV file, or a folder of them",
    "arriving": "the folder in which new files arrive",
    "table": "the folder of the table that this job keeps",
    "splits": "the folder of saved splits",
    "runs": "the folder of saved training runs",
    "data": "a folder with the input tables as <name>.parquet",
    "out": "a new folder for the output",
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillcast", description="Profile and forecast daily store sales."
    )
    parser.add_argument(
        "--settings",
        metavar="FILE",
        help="a JSON file that overrides defaults; saved splits and runs keep their own settings",
    )
    parser.add_argument(
        "--local", metavar="CORES", type=int, help="run on this machine alone"
    )
    add_job = partial(
        _add_job, parser.add_subparsers(required=True, metavar="JOB").add_parser
    )
    _add_data_jobs(add_job)
    _add_training_jobs(add_job)
    _add_model_jobs(add_job)
    _add_maintenance_jobs(add_job)
    query = add_job(commands.query, "data")
    query.add_argument("name", help="the README lists the queries")
    query.add_argument("--out", metavar="PATH", help="write the result here as Parquet")
    query.add_argument(
        "--folder", metavar="PATH", help="where a query saves and resumes its work"
    )
    return parser


def _add_job(
    add_parser: AddJob, command: Command, *paths: str, name_help: str | None = None
) -> ArgumentParser:
    """Register a subcommand named after ``command``, with a required option for each path."""
    name = command.__name__.replace("_", "-")
    subparser = add_parser(name, help=command.__doc__, description=command.__doc__)
    subparser.set_defaults(command=command)
    for path in paths:
        subparser.add_argument(
            f"--{path}", required=True, metavar="PATH", help=PATH_HELP[path]
        )
    if name_help:
        subparser.add_argument("--name", help=name_help)
    if "arriving" in paths:
        subparser.add_argument(
            "--every", help="keep polling, such as every '30 seconds'"
        )
    return subparser


def _add_data_jobs(add_job: AddJob) -> None:
    load = add_job(commands.load, "files", "table")
    load.add_argument(
        "kind", choices=[kind for kind in FILE_LAYOUTS if kind != "scoring"]
    )
    add_job(commands.profile, "history", "stores", "out")
    add_job(commands.check, "history", "stores", "out")
    store_history = add_job(commands.store_history, "history", "stores")
    store_history.add_argument(
        "--store", type=int, help="this store, not the most suspect ones"
    )
    store_history.add_argument(
        "--out", metavar="PATH", help="write the result here as Parquet"
    )
    add_job(commands.missingness, "history", "stores", "out")
    add_job(commands.clean, "history", "out")
    prepare = add_job(commands.prepare, "history", "stores", "out")
    prepare.add_argument(
        "--future", metavar="PATH", help="prepare these days, not the history"
    )
    add_job(commands.split, "history", "stores", "splits", name_help=NEW_NAME_HELP)
    add_job(commands.encode, "splits", "out", name_help=SPLIT_NAME_HELP)


def _add_training_jobs(add_job: AddJob) -> None:
    train = add_job(
        commands.train, "history", "stores", "runs", name_help=NEW_NAME_HELP
    )
    mode = train.add_mutually_exclusive_group()
    mode.add_argument(
        "--trial", action="store_true", help="search few and small models"
    )
    mode.add_argument(
        "--parameters", type=json.loads, metavar="JSON", help="fit these; no search"
    )
    add_job(commands.retrain, "history", "updates", "stores", "runs")
    add_job(commands.runs, "runs")
    add_job(commands.search_scores, "runs", name_help=RUN_NAME_HELP)
    add_job(commands.demo_forest, "splits", name_help=SPLIT_NAME_HELP)
    for experiment_parser in (
        add_job(commands.boosting_curve, "splits", name_help=SPLIT_NAME_HELP),
        add_job(commands.blend, "splits", "out", name_help=SPLIT_NAME_HELP),
        add_job(commands.ablate, "history", "stores", "out"),
    ):
        experiment_parser.add_argument(
            "--parameters",
            type=json.loads,
            default={},
            metavar="JSON",
            help="those of the model",
        )


def _add_model_jobs(add_job: AddJob) -> None:
    evaluate = add_job(commands.evaluate, "runs", name_help=RUN_NAME_HELP)
    evaluate.add_argument(
        "--out", metavar="PATH", help="also write error diagnostics here"
    )
    add_job(commands.backtest, "runs", "stores", name_help=RUN_NAME_HELP)
    add_job(commands.explain, "runs", "out", name_help=RUN_NAME_HELP)
    add_job(commands.score, "runs", "files", "out", name_help=RUN_NAME_HELP)
    preview = add_job(commands.preview, "runs", "files", name_help=RUN_NAME_HELP)
    preview.add_argument(
        "--out", metavar="PATH", help="write all previews and refusals here"
    )
    add_job(commands.drift, "runs", "rows", name_help=RUN_NAME_HELP)
    forecast = add_job(
        commands.forecast,
        "runs",
        "future",
        "history",
        "stores",
        "out",
        name_help=RUN_NAME_HELP,
    )
    forecast.add_argument(
        "--recursive", action="store_true", help="feed predictions back as lags"
    )


def _add_maintenance_jobs(add_job: AddJob) -> None:
    daily = add_job(commands.daily, "runs", "inbox", "table", name_help=RUN_NAME_HELP)
    daily.add_argument("--updates", metavar="PATH", help=PATH_HELP["updates"])
    for kind in DELIVERY_LAYOUTS:
        daily.add_argument(
            f"--{kind}", metavar="PATH", help=f"on the first run, {PATH_HELP[kind]}"
        )
    merge = add_job(commands.merge, "table", "updates")
    merge.add_argument(
        "--history", metavar="PATH", help="what the table starts from, if it is new"
    )
    merge.add_argument(
        "--features", metavar="PATH", help="also keep lag features in this folder"
    )
    add_job(commands.stream_clean, "arriving", "stores", "table")
    for partitioned_job_parser in (
        merge,
        add_job(commands.stream_totals, "arriving", "table"),
        add_job(commands.stream_latest, "arriving", "table"),
        add_job(commands.stream_next_day, "arriving", "table"),
    ):
        partitioned_job_parser.add_argument(
            "--span",
            type=int,
            default=1,
            help="days or store buckets per partition of a new table",
        )
    add_job(
        commands.stream_uploads,
        "runs",
        "arriving",
        "uploads",
        "table",
        name_help=RUN_NAME_HELP,
    )
    add_job(commands.stream_files, "runs", "arriving", "table", name_help=RUN_NAME_HELP)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job, show the first rows of its result and return the exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    try:
        settings = (
            Settings.from_file(options.settings) if options.settings else Settings()
        )
        spark = build_session(local_options(options.local) if options.local else None)
        result_df = options.command(spark, settings, options)
        if result_df is not None:
            result_df.show(MAX_DISPLAY_ROWS, truncate=60)
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as error:
        print(f"tillcast: {error}", file=sys.stderr)
        return 1
    return 0
