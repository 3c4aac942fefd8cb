"""Tests for the daily job. All CSV files are synthetic, including the malformed lines."""

from unittest.mock import patch

import pytest

from tests.comparison import assert_same_table, run_sql, values
from tests.options import SMALL_MODEL_SETTINGS
from tests.sample_data import day, make_df, make_timestamp, report, write_tables
from tillcast.cli import main
from tillcast.locations import open_future, open_stores
from tillcast.plans import ingest
from tillcast.plans.daily import DELIVERY_LAYOUTS, DailyTables, run_daily_forecast
from tillcast.queries import ingest_sql, inputs
from tillcast.queries.common_sql import LAG_EXPRS, CLEANING_PREDICATE
from tillcast.queries.corrections_sql import MERGE_DAY_UPDATES_SQL
from tillcast.queries.scoring import daily_forecast_run
from tillcast.schemas import CSV_FILES, DAY_UPDATES, FUTURE_DAYS, STORE_DAYS, STORES
from tillcast.sources.deliveries import read_lines_from_bodies
from tillcast.sources.tables import read_table

FORECAST_INPUTS_SQL = f"""
WITH reports AS (
    SELECT * FROM ({MERGE_DAY_UPDATES_SQL})
    UNION ALL BY NAME SELECT * FROM ({ingest_sql.LOAD_HISTORY_FILES_SQL}) WHERE accepted
),
requested AS (
    SELECT future_id, store, sale_date FROM (
        SELECT * FROM future_days
        UNION ALL BY NAME
        SELECT loaded.*, arrived_at
        FROM ({ingest_sql.LOAD_FUTURE_FILES_SQL}) loaded JOIN csv_files USING (file_id)
        WHERE accepted
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY future_id ORDER BY arrived_at DESC NULLS LAST, file_id DESC, line_no DESC)
),
delivered_stores AS ({ingest_sql.LOAD_STORE_FILES_SQL}),
listed AS (
    SELECT store, store_type FROM stores ANTI JOIN delivered_stores USING (store)
    UNION ALL SELECT store, store_type FROM delivered_stores
),
lagged AS (
    SELECT future_id, store, sale_date, {LAG_EXPRS} FROM (
        SELECT * REPLACE (CASE WHEN sales > 40000 THEN 0 ELSE sales END AS sales)
        FROM (SELECT * FROM reports WHERE {CLEANING_PREDICATE})
        UNION ALL BY NAME SELECT * FROM requested
    )
    WINDOW in_store AS (PARTITION BY store
        ORDER BY sale_date, future_id NULLS FIRST, row_id NULLS LAST, file_id, line_no)
)
SELECT future_id, store, sale_date, store_type, lag1, lag7, rolling_7
FROM lagged LEFT JOIN listed USING (store) WHERE future_id IS NOT NULL
"""

INITIAL_LAYOUTS = {"history": STORE_DAYS, "stores": STORES, "future": FUTURE_DAYS}
# This ID would collide with the first line of the first file if CSV lines were assigned row IDs.
LARGE_ID = 2**32 + 1
TABLES = {
    "store_days": [report(LARGE_ID, 1, 1, 500)],
    "stores": [{"store": 1, "store_type": "a"}],
    "future_days": [{**report(0, 1, 2, None), "future_id": 1}],
    "day_updates": [
        {**report(LARGE_ID, 1, 1, 600), "update_id": 1, "updated_at": make_timestamp(2)}
    ],
}
SALES_HEADER = "Store,Date,Sales,Customers\n"
FILES = [
    {
        "file_id": file_id,
        "kind": kind,
        "file_name": "a.csv",
        "arrived_at": make_timestamp(arrival_day),
        "body": body,
    }
    for file_id, kind, arrival_day, body in [
        (1, "history", 9, f"{SALES_HEADER}1,2014-12-01,700,9\n1,2014-12-01,lots,9"),
        (2, "history", 3, f"{SALES_HEADER}1,2014-12-01,1100,9"),
        (3, "stores", 9, "Store,StoreType\n1,c"),
        (4, "stores", 3, "Store,StoreType\n1,b"),
        (5, "future", 3, "Id,Store,Date\n2,77,2014-12-03"),
    ]
]
EXPECTED = [
    (1, 1, day(2), "c", 1100.0, None, 800.0),
    (2, 77, day(3), None, None, None, None),
]


def delivered(spark, *file_ids):
    files = [file for file in FILES if file["file_id"] in file_ids]
    return {
        kind: read_lines_from_bodies(make_df(spark, CSV_FILES, matching_files), spec)
        for kind, spec in DELIVERY_LAYOUTS.items()
        if (matching_files := [file for file in files if file["kind"] == kind])
    }


def read_initial_tables(spark, input_dir):
    return {
        kind: read_table(spark, input_dir, spec)
        for kind, spec in INITIAL_LAYOUTS.items()
    }


def test_forecasts_all_requested_days_from_updated_tables(spark, data_dir, tmp_path):
    forecasts = daily_forecast_run(spark, data_dir, SMALL_MODEL_SETTINGS, str(tmp_path))
    assert_same_table(
        forecasts.drop("prediction"), run_sql(FORECAST_INPUTS_SQL, data_dir)
    )
    tables = DailyTables(spark, str(tmp_path))
    exported = spark.read.csv(
        f"{tables.forecasts().find().path}/csv",
        "future_id bigint, prediction double",
        header=True,
    )
    assert_same_table(exported, forecasts.select("future_id", "prediction"))
    by_open_status = (
        exported.join(tables.future(), "future_id").toPandas().groupby("is_open")
    )
    medians = by_open_status["prediction"].median()
    assert medians[0] < medians[1] / 5


def test_dirty_data_with_large_input_code_paths(
    spark, run, messy_dir, tmp_path, as_if_large
):
    lines = {
        kind: inputs.read_delivered_lines(spark, messy_dir, kind)
        for kind in DELIVERY_LAYOUTS
    }
    initial_tables = read_initial_tables(spark, messy_dir)
    updates = read_table(spark, messy_dir, DAY_UPDATES)
    forecasts = run_daily_forecast(
        DailyTables(spark, str(tmp_path)), run, initial_tables, lines, updates
    )
    assert_same_table(
        forecasts.drop("prediction"), run_sql(FORECAST_INPUTS_SQL, messy_dir)
    )


def test_rerun_after_failure_loads_data_exactly_once(spark, run, tmp_path):
    input_dir = write_tables(tmp_path, TABLES)
    tables = DailyTables(spark, f"{tmp_path}/daily")
    with pytest.raises(ValueError, match="holds no history yet"):
        tables.take_in({}, {})
    with patch.object(ingest, "apply_loads", side_effect=OSError), pytest.raises(
        OSError
    ):
        run_daily_forecast(
            tables, run, read_initial_tables(spark, input_dir), delivered(spark, 2, 3)
        )
    assert not list(tables.forecasts().newest_first())
    assert ("file-2-line-1", 1100) in values(tables.history(), "report_id", "sales")

    updates = read_table(spark, input_dir, DAY_UPDATES)
    forecasts = run_daily_forecast(
        tables, run, {}, delivered(spark, 1, 2, 4, 5), updates
    )
    assert values(forecasts.drop("prediction")) == EXPECTED
    assert values(tables.history(), "report_id", "sales") == [
        ("file-1-line-1", 700),
        ("file-2-line-1", 1100),
        (f"row-{LARGE_ID}", 600),
    ]
    assert values(tables.loads("history").read("quarantine"), "line", "reason") == [
        ("1,2014-12-01,lots,9", "Sales is not a valid int")
    ]
    assert values(open_future(spark, f"{tables.root}/future"), "future_id") == [
        (1,),
        (2,),
    ]


def test_daily_command_ingests_new_inbox_files(spark, run, tmp_path):
    write_tables(tmp_path, TABLES)
    command = f"daily --runs {run.root} --inbox {tmp_path}/inbox --table {tmp_path}/daily".split()
    init_args = [
        f"--{kind}={tmp_path}/{spec.name}.parquet"
        for kind, spec in INITIAL_LAYOUTS.items()
    ]
    assert main([*command, *init_args]) == 1
    (tmp_path / "inbox/history").mkdir(parents=True)
    assert main([*command, *init_args]) == 0
    (tmp_path / "inbox/history/a.csv").write_text(FILES[1]["body"])
    assert main([*command, f"--updates={tmp_path}/day_updates.parquet"]) == 0
    outputs = DailyTables(spark, f"{tmp_path}/daily").forecasts().newest_first()
    assert [
        values(spark.read.parquet(f"{out.path}/table"), "rolling_7") for out in outputs
    ] == [
        [(850.0,)],
        [(500.0,)],
    ]
    assert values(open_stores(spark, f"{tmp_path}/daily/stores"), "store_type") == [
        ("a",)
    ]
