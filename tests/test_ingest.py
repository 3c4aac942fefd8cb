"""Tests for CSV ingestion. All test files, including the malformed lines, are synthetic."""

import gzip

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_table, values
from tests.sample_data import day, make_df, make_timestamp, report
from tillcast.locations import open_future, open_history, open_stores
from tillcast.plans import corrections, ingest
from tillcast.schemas import CSV_FILES, DAY_UPDATES, HISTORY_FILE, STORES
from tillcast.sources.deliveries import (
    read_lines_from_bodies,
    read_lines_from_path,
    parse_lines,
)
from tillcast.sources.versioned import VersionedTable

SALES_FILE = (
    '\ufeffSales,Note,"Date",Store\r\n'
    '500.0,"a, ""b""",2014-12-01, 1 \r\n'
    "\r\n"
    "NA,,2014-12-02,1\r\n"
    "5x,,2014-12-03,1\r\n"
    "5,,2014-12-04\r\n"
    "5,,,1"
)


def delivered(spark, table_spec, *files):
    rows = [
        {
            "file_id": file_id,
            "file_name": "a.csv",
            "arrived_at": make_timestamp(arrival),
            "body": body,
        }
        for file_id, arrival, body in files
    ]
    return read_lines_from_bodies(make_df(spark, CSV_FILES, rows), table_spec)


def test_malformed_lines_are_quarantined_with_raw_text_and_reason(spark, tmp_path):
    lines = delivered(spark, HISTORY_FILE, (1, 1, SALES_FILE))
    loads = ingest.load_lines(lines, HISTORY_FILE, str(tmp_path))
    assert values(
        loads.read("rows"), "line_no", "store", "sale_date", "sales", "customers"
    ) == [
        (1, 1, day(1), 500, None),
        (2, 1, day(2), None, None),
    ]
    assert values(loads.read("quarantine"), "line_no", "line", "reason") == [
        (3, "5x,,2014-12-03,1", "Sales is not a valid int"),
        (4, "5,,2014-12-04", "3 fields instead of 4"),
        (5, "5,,,1", "Date is missing"),
    ]


def test_rerun_skips_already_loaded_files(spark, tmp_path):
    def load(*files):
        lines = delivered(spark, HISTORY_FILE, *files)
        return ingest.load_lines(lines, HISTORY_FILE, str(tmp_path))

    first = (1, 1, SALES_FILE)
    empty = (2, 1, None)
    redelivered = (3, 2, SALES_FILE)
    assert load(first, empty).version == load(first, empty).version == 1
    loads = load(first, empty, redelivered)
    assert values(loads.read("rows"), "file_id") == [(1,), (1,), (3,), (3,)]
    file_stats = values(loads.read("files"), "file_id", "data_lines", "bad_lines")
    assert file_stats == [(1, 5, 3), (2, 0, 0), (3, 5, 3)]


def test_row_ids_are_stable_when_files_load_out_of_order(spark, tmp_path):
    def load(store, arrival):
        lines = delivered(
            spark, HISTORY_FILE, (store, arrival, f"Store,Date\n{store},2014-12-01")
        )
        return ingest.loads_to_history(
            ingest.load_lines(lines, HISTORY_FILE, f"{tmp_path}/loaded")
        )

    [(row_id,)] = values(load(store=1, arrival=9), "row_id")
    history_table = corrections.open_history_table(spark, f"{tmp_path}/history")
    history_table.replace(corrections.as_originals(load(store=2, arrival=3)))
    update = {
        **report(row_id, 1, 1, 777),
        "update_id": 1,
        "updated_at": make_timestamp(20),
    }
    corrections.merge_updates(history_table, make_df(spark, DAY_UPDATES, [update]))
    assert values(history_table.read(), "row_id", "store", "sales") == [
        (row_id, 1, 777),
        (row_id + 2**32, 2, None),
    ]


def test_stale_store_file_does_not_overwrite_newer_records(spark, tmp_path):
    newer = (1, 5, "Store,StoreType\n1,x\n1,\n")
    older = (2, 4, "Store,StoreType\n1,a\n2,b\n")
    for file in (newer, older, newer):
        stores_df = ingest.upsert_stores(delivered(spark, STORES, file), str(tmp_path))
    assert values(stores_df, "store", "store_type", "file_id") == [
        (1, None, 1),
        (2, "b", 2),
    ]


def test_upsert_recovers_from_failure_after_load(spark, tmp_path, monkeypatch):
    lines = delivered(spark, STORES, (1, 1, "Store\n8"))
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(VersionedTable, "replace", None)
        ingest.upsert_stores(lines, str(tmp_path))
    assert values(ingest.upsert_stores(lines, str(tmp_path)), "store") == [(8,)]


def test_multi_split_file_read_matches_in_memory_bodies(
    spark, messy_dir, tmp_path, set_option
):
    files = pq.read_table(f"{messy_dir}/csv_files.parquet").to_pylist()
    files = [
        {**file, "file_name": f"{file['file_id']}.csv"}
        for file in files[::4]
        if file["body"]
    ]
    for file in files:
        (tmp_path / file["file_name"]).write_bytes(file["body"].encode())
    set_option("spark.sql.files.maxPartitionBytes", "200")
    from_path_df, from_bodies_df = (
        parse_lines(lines, HISTORY_FILE)
        .where("line_no > 0")
        .drop("file_id", "arrived_at")
        for lines in (
            read_lines_from_path(spark, str(tmp_path), HISTORY_FILE),
            read_lines_from_bodies(make_df(spark, CSV_FILES, files), HISTORY_FILE),
        )
    )
    assert from_bodies_df.agg(F.max("line_no")).first()[0] > 10
    assert_same_table(from_path_df, from_bodies_df)


def test_inputs_can_be_read_from_csv_files(spark, tmp_path):
    (tmp_path / "sales.csv.gz").write_bytes(gzip.compress(SALES_FILE.encode()))
    (tmp_path / "stores.csv").write_text("Store,Promo2\n1,0\n1,1\n")
    (tmp_path / "days.csv").write_text(
        "Id,Store,Date\n4,1,2014-12-08\n4,1,2014-12-09\n"
    )
    history = values(
        open_history(spark, f"{tmp_path}/sales.csv.gz"), "row_id", "sale_date"
    )
    assert [date for _, date in history] == [day(1), day(2)]
    assert values(open_stores(spark, f"{tmp_path}/stores.csv"), "store", "promo2") == [
        (1, 1)
    ]
    assert values(open_future(spark, f"{tmp_path}/days.csv"), "sale_date") == [
        (day(9),)
    ]
