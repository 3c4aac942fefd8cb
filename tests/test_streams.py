"""Tests that streaming output matches batch output across micro-batches, crashes and restarts."""

import os
import time
from contextlib import contextmanager
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_same_table, run_sql, values
from tests.options import SMALL_MODEL_SETTINGS
from tests.sample_data import to_arrow_table, day, make_df, report
from tests.test_scoring import OPEN_DAY, make_csv_body
from tillcast.queries import inputs, scoring, streams, streams_sql
from tillcast.schemas import MODEL_INPUTS, STORE_DAYS, UPLOAD_ROWS, UPLOADS
from tillcast.sources.commits import CommitLog
from tillcast.sources.deliveries import stream_file_paths
from tillcast.sources.files import Folder
from tillcast.sources.scratch import get_scratch_dir
from tillcast.sources.tables import read_table, stream_files, table_path
from tillcast.streaming.history import (
    CleanHistory,
    DailyTotals,
    LatestReports,
    NextDayInputs,
    open_cleaned_reports,
)
from tillcast.streaming.scoring import FilePredictions, UploadPredictions


class FileStreamSource:
    """Stream a table from a directory as three files with decreasing modification times."""

    def __init__(self, spark, data_dir, table_spec, folder):
        self.rows = pq.read_table(table_path(data_dir, table_spec))
        self.folder = folder / "inbox"
        self.folder.mkdir()
        self.stream = stream_files(
            spark, str(self.folder), table_spec, files_per_batch=1
        )

    def deliver(self, *part_ids):
        rows_per_file = len(self.rows) // 3 + 1
        for part_id in part_ids:
            path = self.folder / f"{part_id}.parquet"
            pq.write_table(
                self.rows.slice(part_id * rows_per_file, rows_per_file), path
            )
            os.utime(path, (0, time.time() - part_id * 30 * 86_400))


@contextmanager
def crash_after_first_commit(monkeypatch):
    """Simulate a worst-case crash: after a batch is committed but before it is checkpointed."""
    original_publish = CommitLog.publish

    def publish_and_crash(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("the machine was lost")

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="was lost"
    ):
        patcher.setattr(CommitLog, "publish", publish_and_crash)
        yield


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (DailyTotals, streams_sql.STREAM_DAILY_TOTALS_SQL),
        (LatestReports, streams_sql.STREAM_LATEST_REPORTS_SQL),
        (NextDayInputs, streams_sql.STREAM_NEXT_DAY_FEATURES_SQL),
    ],
    ids=["daily totals", "latest reports", "next-day inputs"],
)
def test_reports_are_processed_exactly_once(
    spark, messy_dir, tmp_path, monkeypatch, kind, sql
):
    source = FileStreamSource(spark, messy_dir, STORE_DAYS, tmp_path)
    sink = kind(spark, f"{tmp_path}/table", span=30)
    source.deliver(0)
    sink.follow(source.stream).awaitTermination()
    source.deliver(1, 2)
    with crash_after_first_commit(monkeypatch):
        sink.follow(source.stream).awaitTermination()
    sink.follow(source.stream).awaitTermination()
    expected = run_sql(sql, messy_dir)
    assert_same_table(sink.read().select(*expected.column_names), expected)


@pytest.mark.parametrize("kind", [LatestReports, NextDayInputs])
def test_one_late_report_rewrites_one_partition(spark, tmp_path, kind):
    sink = kind(spark, str(tmp_path))
    sink.add_batch(
        make_df(spark, STORE_DAYS, (report(i, i, i, 500) for i in range(8))), 0
    )
    files_before = set(sink.read().inputFiles())
    sink.add_batch(make_df(spark, STORE_DAYS, [report(9, 3, 3, 600)]), 1)
    assert (len(files_before), len(files_before & set(sink.read().inputFiles()))) == (
        8,
        7,
    )


def test_cleaned_and_dropped_reports_are_each_written_once(
    spark, messy_dir, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, messy_dir, STORE_DAYS, tmp_path)
    sink = CleanHistory(spark, f"{tmp_path}/tables", inputs.stores(spark, messy_dir))
    source.deliver(0, 1)
    with crash_after_first_commit(monkeypatch):
        sink.follow(source.stream).awaitTermination()
    source.deliver(2)
    sink.follow(source.stream).awaitTermination()
    tables = open_cleaned_reports(spark, f"{tmp_path}/tables")
    for name, operator in (("cleaned", "NOT LIKE"), ("dropped", "LIKE")):
        sql = f"FROM ({streams_sql.STREAM_CLEAN_HISTORY_SQL}) WHERE outcome {operator} 'dropped%'"
        expected = run_sql(sql, messy_dir)
        assert_same_table(tables.read(name).select(*expected.column_names), expected)


def test_polling_stream_ingests_new_files_while_running(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    sink = DailyTotals(spark, f"{tmp_path}/table")
    query = sink.follow(
        stream_files(spark, f"{tmp_path}/inbox", STORE_DAYS), every="1 second"
    )
    try:
        pq.write_table(
            to_arrow_table(STORE_DAYS, [report(1, 1, 1, 500)]), tmp_path / "draft"
        )
        (tmp_path / "draft").rename(tmp_path / "inbox" / "night.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(sink.read()) == [(day(1), 1, 1, 500, 100, 0)]


def test_stream_raises_on_missing_checkpoint(spark, messy_dir, tmp_path):
    sink = LatestReports(spark, str(tmp_path))
    batch_df = make_df(spark, STORE_DAYS, [report(1, 1, 1, 5)])
    sink.add_batch(batch_df, 4)
    with pytest.raises(RuntimeError, match="checkpoint was lost"):
        sink.add_batch(batch_df, 0)
    with pytest.raises(ValueError, match="no checkpoint"):
        sink.follow(stream_files(spark, table_path(messy_dir, STORE_DAYS), STORE_DAYS))


def test_streaming_file_scoring_matches_batch(spark, data_dir):
    expected = scoring.score_csv_files(spark, data_dir, SMALL_MODEL_SETTINGS)
    assert not expected.isEmpty()
    assert_same_table(
        streams.score_arriving_files(spark, data_dir, SMALL_MODEL_SETTINGS), expected
    )


@pytest.mark.parametrize(
    "restart", [False, True], ids=["with the next batch", "at a restart"]
)
def test_rows_arriving_before_request_are_scored_once(
    spark, run, messy_dir, tmp_path, restart
):
    source = FileStreamSource(spark, messy_dir, UPLOAD_ROWS, tmp_path)
    sink = UploadPredictions(spark, f"{tmp_path}/predictions")
    uploads_df = read_table(spark, messy_dir, UPLOADS)
    incomplete_snapshots = [uploads_df.where("upload_id > 0")] * (1 if restart else 2)
    read_uploads = partial(next, iter(incomplete_snapshots), uploads_df)

    def ingest_and_count(*part_ids):
        source.deliver(*part_ids)
        sink.follow(source.stream, read_uploads, run.model).awaitTermination()
        return [
            df.where("upload_id = 0").count() for df in (sink.waiting(), sink.read())
        ]

    assert ingest_and_count(0) == [25, 0]
    assert ingest_and_count(*([] if restart else [1])) == ingest_and_count() == [0, 25]


def test_streamed_file_is_read_in_splits_and_scratch_is_removed(
    spark, run, tmp_path, set_option
):
    set_option("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "week [1].csv").write_text(
        make_csv_body(MODEL_INPUTS, *[OPEN_DAY] * 40)
    )
    scratch_dir = Folder(spark, get_scratch_dir(spark))
    entries_before = scratch_dir.names()
    sink = FilePredictions(spark, f"{tmp_path}/predictions")
    sink.follow(
        stream_file_paths(spark, f"{tmp_path}/inbox"), run.model
    ).awaitTermination()
    assert values(sink.read(), "line_no") == list(zip(range(1, 41)))
    assert scratch_dir.names() == entries_before
