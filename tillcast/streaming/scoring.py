"""Streaming scoring of uploads and CSV files, using a model that is loaded once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillcast.models.forecaster import Forecaster
from tillcast.operators.joins import lookup_join
from tillcast.plans.scoring import (
    FILE_PREDICTIONS_SCHEMA,
    score_files,
    score_requested_uploads,
)
from tillcast.schemas import SCORING_FILE, UPLOAD_ROWS
from tillcast.sources.appended import AppendOnlyTables
from tillcast.sources.commits import CommitLog
from tillcast.sources.deliveries import read_lines_from_batch
from tillcast.sources.tables import read_parquet_dirs
from tillcast.streaming.sinks import is_batch_applied, start

_SCHEMAS = {
    "predictions": "upload_id bigint, row_no int, requested string, "
    "root_prediction double, prediction double",
    "waiting": UPLOAD_ROWS.schema,
}


class UploadPredictions:
    """Append-only predictions for uploads that requested scoring, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root

    def follow(
        self,
        upload_stream: DataFrame,
        read_uploads: Callable[[], DataFrame],
        model: Forecaster,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that scores uploaded rows.

        The requests table keeps growing while the stream runs, so ``read_uploads`` is called for
        each micro-batch. Rows that arrive before their request are stored as pending. Once the
        request is recorded, they are scored in the next micro-batch or when the stream restarts.
        """

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            output = self._output()
            if not is_batch_applied(output.last_batch, batch_id):
                _publish_predictions_and_pending(
                    output,
                    batch_df.unionByName(_read_pending_rows(output)),
                    read_uploads(),
                    model,
                    batch_id,
                )

        output = self._output()
        if output.version:
            pending_df = _read_pending_rows(output)
            uploads_df = read_uploads()
            if not pending_df.join(uploads_df, "upload_id", "left_semi").isEmpty():
                _publish_predictions_and_pending(
                    output, pending_df, uploads_df, model, output.last_batch
                )
        return start(upload_stream, score_batch, self._root, every)

    def waiting(self) -> DataFrame:
        """Return the uploaded rows that have no matching request yet."""
        return _read_pending_rows(self._output())

    def read(self) -> DataFrame:
        return self._output().read("predictions")

    def _output(self) -> AppendOnlyTables:
        return AppendOnlyTables(self._spark, f"{self._root}/output", _SCHEMAS)


def _read_pending_rows(output: AppendOnlyTables) -> DataFrame:
    """Read pending rows from the latest version only, since each batch writes the full set."""
    return output.read("waiting", after_version=output.version - 1)


def _publish_predictions_and_pending(
    output: AppendOnlyTables,
    rows_df: DataFrame,
    uploads_df: DataFrame,
    model: Forecaster,
    batch_id: int,
) -> None:
    """Atomically publish the requested predictions and the rows with no matching request."""
    tables = {
        "predictions": score_requested_uploads(model, rows_df, uploads_df),
        "waiting": lookup_join(
            rows_df, uploads_df.select("upload_id"), ["upload_id"], "left_anti"
        ),
    }
    output.append(tables, batch_id)


class FilePredictions:
    """The scoring job's output for each micro-batch of CSV files, published under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root
        self._batches = CommitLog(spark, f"{root}/output", "batch")

    def follow(
        self, file_stream: DataFrame, model: Forecaster, every: str | None = None
    ) -> StreamingQuery:
        """Score a stream of file paths or contents. A rejected file does not block other files."""

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            latest_commit = next(self._batches.newest_first(), None)
            if not is_batch_applied(
                latest_commit.details["batch"] if latest_commit else None, batch_id
            ):
                staging_path = self._batches.draft()
                score_files(
                    model, read_lines_from_batch(batch_df, SCORING_FILE), staging_path
                )
                self._batches.publish(staging_path, {"batch": batch_id})

        return start(file_stream, score_batch, self._root, every)

    def read(self) -> DataFrame:
        table_paths = [f"{batch_path}/table" for batch_path in self._batches.paths()]
        return read_parquet_dirs(self._spark, table_paths, FILE_PREDICTIONS_SCHEMA)
