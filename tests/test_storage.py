from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from tests.comparison import values
from tests.sample_data import day, make_df
from tillcast.schemas import STORES
from tillcast.sources.appended import AppendOnlyTables
from tillcast.sources.commits import CommitLog
from tillcast.sources.files import Folder
from tillcast.sources.scratch import (
    new_scratch_path,
    scratch_scope,
    get_scratch_dir,
    stage,
)
from tillcast.sources.tables import read_checked, create_small_dataframe, write_table
from tillcast.sources.versioned import VersionedTable, partition_by_day

SCHEMA = "sale_date date, sales int"
DECEMBER = day(1)
JANUARY = day(40)
FEBRUARY = day(70)


def with_failing_column(df):
    return df.withColumn("sales", F.raise_error("the job was stopped").cast("int"))


@pytest.fixture
def open_table(spark, tmp_path):
    def reopen():
        return VersionedTable(spark, str(tmp_path), SCHEMA, partition_by_day())

    reopen().replace(
        create_small_dataframe(
            spark, [(DECEMBER, 1), (JANUARY, 2), (FEBRUARY, 3)], SCHEMA
        )
    )
    return reopen


def test_replace_overwrites_only_target_partitions(spark, open_table):
    before = open_table()
    open_table().replace(
        create_small_dataframe(spark, [(JANUARY, 20)], SCHEMA),
        {str(JANUARY), str(FEBRUARY)},
    )
    after = open_table()
    assert values(after.read()) == [(DECEMBER, 1), (JANUARY, 20)]
    assert (
        after.read({str(DECEMBER)}).inputFiles()
        == before.read({str(DECEMBER)}).inputFiles()
    )
    new_files = set(after.read().inputFiles()) - set(before.read().inputFiles())
    assert values(spark.read.parquet(*new_files)) == [(JANUARY, 20)]
    assert before.read().count() == 3


def test_failed_replace_leaves_table_unchanged(open_table):
    table = open_table()
    with pytest.raises(SparkRuntimeException):
        table.replace(with_failing_column(table.read()))
    assert values(open_table().read(), "sales") == [(1,), (2,), (3,)]


def test_replace_rejects_stale_version(open_table):
    stale_writer = open_table()
    first_writer = open_table()
    first_writer.replace(first_writer.read().where("sales > 1"))
    with pytest.raises(FileExistsError):
        stale_writer.replace(stale_writer.read().where("sales < 3"))
    assert values(open_table().read(), "sales") == [(2,), (3,)]


def test_replace_rejects_rows_outside_target_partitions(spark, open_table):
    with pytest.raises(ValueError, match="cannot replace"):
        open_table().replace(
            create_small_dataframe(spark, [(DECEMBER, 9)], SCHEMA), {str(JANUARY)}
        )


def test_multi_table_append_is_atomic(spark, tmp_path):
    def reopen():
        return AppendOnlyTables(spark, str(tmp_path), {"good": SCHEMA, "bad": SCHEMA})

    df = create_small_dataframe(spark, [(DECEMBER, 1)], SCHEMA)
    reopen().append({"good": df, "bad": df})
    with pytest.raises(SparkRuntimeException):
        reopen().append({"good": df, "bad": with_failing_column(df)})
    assert reopen().read("good").count() == reopen().read("bad").count() == 1


def test_exactly_one_concurrent_writer_succeeds(spark, tmp_path, monkeypatch):
    original_write = Folder._write
    barrier = Barrier(6, timeout=60)
    monkeypatch.setattr(
        Folder, "_write", lambda *args: (original_write(*args), barrier.wait())
    )
    folder = Folder(spark, str(tmp_path))
    with ThreadPoolExecutor(6) as pool:
        futures = [
            pool.submit(folder.write_json, "1.json", writer_id)
            for writer_id in range(6)
        ]
    rejected = [isinstance(future.exception(), FileExistsError) for future in futures]
    assert (sum(rejected), folder.read_json("1.json")) == (5, rejected.index(False))
    assert [path.name for path in tmp_path.iterdir()] == ["1.json"]


def test_scratch_scope_deletes_temporary_tables_and_keeps_results(spark):
    with scratch_scope() as stage_result:
        scratch_df = stage(spark.range(3), "scratch")
        result = stage_result(scratch_df, "result")
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in scratch_df.inputFiles()
    )
    assert result.count() == 3


def test_write_table_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").exists()


def test_read_checked_casts_by_name_and_reports_missing_columns(spark, tmp_path):
    stores = make_df(
        spark, STORES, [{"store": 5, "competition_distance": float("nan")}]
    )
    downcast_df = stores.withColumn("store", F.col("store").cast("int"))
    write_table(downcast_df.select(*reversed(stores.columns)), f"{tmp_path}/reordered")
    assert values(read_checked(spark, f"{tmp_path}/reordered", STORES)) == [
        (5, *[None] * 9)
    ]
    write_table(stores.drop("promo2"), f"{tmp_path}/incomplete")
    with pytest.raises(ValueError, match="lacks required columns: promo2"):
        read_checked(spark, f"{tmp_path}/incomplete", STORES)


def mock_cluster_session(conf):
    context = Mock(master="yarn", applicationId="app-1", getCheckpointDir=lambda: None)
    return Mock(sparkContext=context, conf=conf)


def test_scratch_paths_and_checkpoints_use_configured_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    paths = {new_scratch_path(session, "notes") for _ in range(2)}
    assert len(paths) == 2
    assert all(
        path.startswith("hdfs:///shared/tillcast-app-1/notes-") for path in paths
    )
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_cluster_session({}))


def test_commit_log_lists_range_without_reading_entries_individually(
    spark, tmp_path, monkeypatch
):
    log = CommitLog(spark, str(tmp_path))
    assert log.paths() == []
    committed_paths = [
        log.publish(log.draft(), {"batch": batch_id}).path for batch_id in range(12)
    ]
    monkeypatch.delattr(Folder, "read_json")
    assert log.paths() == sorted(committed_paths)
    assert log.paths(after=8, up_to=11) == sorted(committed_paths[8:11])
    assert log.paths(after=12) == []
