"""End-to-end CLI tests in which jobs share data only through files."""

import json

import pandas as pd
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_table, values
from tillcast.cli import main
from tillcast.locations import open_history
from tillcast.plans import corrections
from tillcast.plans.training import load_run
from tillcast.schemas import CSV_HEADERS, FILE_LAYOUTS
from tillcast.streaming.history import (
    DailyTotals,
    LatestReports,
    NextDayInputs,
    open_cleaned_reports,
)
from tillcast.streaming.scoring import FilePredictions, UploadPredictions

SETTINGS = {
    "cleaning": {"customers_below": 3000},
    "search": {
        "method": "grid",
        "folds": 1,
        "space": {"trees": [1], "max_depth": [1, 3]},
    },
}


@pytest.fixture
def tillcast(spark, tmp_path, data_dir):
    """Return a CLI runner that expands ``~`` to ``tmp_path`` and ``@`` to ``data_dir``."""

    def run_command(command):
        placeholders = str.maketrans({"~": str(tmp_path), "@": data_dir})
        return main([arg.translate(placeholders) for arg in command.split()])

    return run_command


def export_csv(table_path, kind, output_dir):
    columns = FILE_LAYOUTS[kind].columns
    pdf = (
        pq.read_table(table_path).select(columns).to_pandas(types_mapper=pd.ArrowDtype)
    )
    output_dir.mkdir()
    csv_text = (
        pdf.rename(columns=CSV_HEADERS).to_csv(index=False).replace(",nan", ",NaN")
    )
    (output_dir / f"{kind}.csv").write_text(csv_text, encoding="utf-8")
    return len(pdf)


def row_count(path):
    return pq.read_table(path).num_rows


def test_csv_to_forecast_end_to_end(spark, tillcast, data_dir, tmp_path, capsys):
    (tmp_path / "settings.json").write_text(json.dumps(SETTINGS))
    n_reports = export_csv(
        f"{data_dir}/store_days.parquet", "history", tmp_path / "sales"
    )
    export_csv(f"{data_dir}/stores.parquet", "stores", tmp_path / "shops")
    n_days = export_csv(f"{data_dir}/future_days.parquet", "future", tmp_path / "days")
    n_requests = export_csv(
        f"{data_dir}/upload_rows.parquet", "scoring", tmp_path / "inbox"
    )
    table_args = "--history ~/history --stores ~/stores"

    for command in (
        "load history --files ~/sales --table ~/history",
        "load history --files ~/sales --table ~/history",
        "load stores --files ~/shops --table ~/stores",
        f"--settings ~/settings.json train {table_args} --runs ~/runs --name weekly",
        "runs --runs ~/runs",
        "search-scores --runs ~/runs",
        "evaluate --runs ~/runs --out ~/errors",
        "backtest --runs ~/runs --stores ~/stores",
        "explain --runs ~/runs --name weekly --out ~/reasons",
        "score --runs ~/runs --files ~/inbox --out ~/scored",
        "preview --runs ~/runs --files ~/inbox",
        "preview --runs ~/runs --files ~/inbox/scoring.csv --out ~/previews",
        "stream-files --runs ~/runs --arriving ~/inbox --table ~/streamed",
        f"forecast --runs ~/runs --future ~/days {table_args} --out ~/forecast",
    ):
        assert tillcast(command) == 0, command

    assert open_history(spark, f"{tmp_path}/history").count() == n_reports
    run = load_run(spark, f"{tmp_path}/runs")
    assert (run.name, run.parameters["max_depth"]) == ("weekly", 3)
    assert run.settings.cleaning.customers_below == 3000
    assert "naive_rmse" in capsys.readouterr().out
    assert row_count(tmp_path / "errors/predictions") == run.split.holdout.row_count
    assert row_count(tmp_path / "reasons/attributions") == run.split.holdout.row_count
    assert row_count(tmp_path / "previews") == 20
    scored = spark.read.parquet(f"{tmp_path}/scored/table")
    assert values(scored, "line_no") == list(zip(range(1, n_requests + 1)))
    assert_same_table(FilePredictions(spark, f"{tmp_path}/streamed").read(), scored)
    exported = pyarrow.concat_tables(
        map(pyarrow.csv.read_csv, tmp_path.glob("forecast/csv/*.csv"))
    )
    assert (exported.column_names, len(exported)) == (
        ["future_id", "prediction"],
        n_days,
    )


def test_preparation_jobs_write_output_tables(tillcast, data_dir, tmp_path):
    table_args = "--history @/store_days.parquet --stores @/stores.parquet"
    for command in (
        f"check {table_args} --out ~/quality",
        f"store-history {table_args} --store 2 --out ~/store",
        f"missingness {table_args} --out ~/matrix",
        "clean --history @/store_days.parquet --out ~/cleaned",
        f"prepare {table_args} --out ~/features",
        f"prepare {table_args} --future @/future_days.parquet --out ~/horizon",
        f"split {table_args} --splits ~/splits",
        "encode --splits ~/splits --out ~/encoded",
        "query busiest_days --data @ --out ~/busiest",
    ):
        assert tillcast(command) == 0, command
    n_cleaned = row_count(tmp_path / "cleaned")
    assert (
        row_count(tmp_path / "features")
        == row_count(tmp_path / "encoded/rows")
        == n_cleaned
    )
    assert row_count(tmp_path / "horizon") == row_count(
        f"{data_dir}/future_days.parquet"
    )
    assert pq.read_table(tmp_path / "matrix").column_names[:2] == [
        "store",
        "2013-01-01",
    ]
    assert row_count(tmp_path / "busiest") == 20
    assert row_count(tmp_path / "quality/failures") == 8
    audit = pq.read_table(tmp_path / "quality/cleaning_audit").to_pandas()
    assert audit["unchanged_rows"].sum() + audit["zeroed_rows"].sum() == n_cleaned
    assert set(pq.read_table(tmp_path / "store")["store"].to_pylist()) == {2}


def test_experiments_run_with_custom_settings(tillcast, messy_dir, tmp_path, capsys):
    (tmp_path / "settings.json").write_text(json.dumps(SETTINGS))
    table_args = (
        f"--history {messy_dir}/store_days.parquet --stores {messy_dir}/stores.parquet"
    )
    stump_args = '--parameters {"trees":1,"max_depth":1}'
    for command, expected_output in {
        f"split {table_args} --splits ~/splits": "",
        "demo-forest --splits ~/splits": "naive_rmse",
        f"boosting-curve --splits ~/splits {stump_args}": "valid_rmse",
        f"blend --splits ~/splits --out ~/blend {stump_args}": "weight",
        f"ablate {table_args} --out ~/ablation {stump_args}": "no_closed_days",
        f"query grid_search_scores --data {messy_dir} --folder ~/search": "mean_r2",
    }.items():
        assert tillcast(f"--settings ~/settings.json {command}") == 0, command
        assert expected_output in capsys.readouterr().out
    assert row_count(tmp_path / "ablation/scores") == 5


def test_merged_history_can_be_used_as_input(spark, tillcast, tmp_path):
    merge_cmd = (
        "merge --table ~/history --updates @/day_updates.parquet --features ~/features"
    )
    merge_cmd += " --span 100"
    assert tillcast(merge_cmd) == 1
    assert (
        tillcast(f"{merge_cmd} --history @/store_days.parquet")
        == tillcast(merge_cmd)
        == 0
    )
    rebuilt = corrections.lag_features(open_history(spark, f"{tmp_path}/history"))
    assert_same_table(
        corrections.open_features_table(spark, f"{tmp_path}/features").read(), rebuilt
    )


def test_streaming_jobs_process_available_data_and_stop(spark, tillcast, run, tmp_path):
    report_args = "--arriving @/store_days.parquet"
    upload_args = "--arriving @/upload_rows.parquet --uploads @/uploads.parquet"
    for command in (
        f"stream-clean {report_args} --stores @/stores.parquet --table ~/CleanHistory",
        f"stream-totals {report_args} --table ~/DailyTotals --span 100",
        f"stream-latest {report_args} --table ~/LatestReports --span 100",
        f"stream-next-day {report_args} --table ~/NextDayInputs --span 100",
        f"stream-uploads {upload_args} --runs {run.root} --table ~/UploadPredictions",
    ):
        assert tillcast(command) == 0, command
    cleaned = open_cleaned_reports(spark, f"{tmp_path}/CleanHistory").read("cleaned")
    assert (
        open_history(spark, f"{tmp_path}/CleanHistory").count() == cleaned.count() > 0
    )
    for sink_cls in (DailyTotals, LatestReports, NextDayInputs, UploadPredictions):
        assert not sink_cls(spark, f"{tmp_path}/{sink_cls.__name__}").read().isEmpty()


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("evaluate --runs ~/nothing", "no finished model under"),
        ("query busy_days --data @", "busiest_days"),
        ("query busiest_days --data @ --folder ~", "takes no folder"),
        (
            "clean --history @/stores.parquet --out ~/cleaned",
            "lacks required columns: row_id",
        ),
        ("clean --history @/store_days.parquet --out ~", "already exists"),
    ],
)
def test_invalid_usage_prints_error_and_exits_nonzero(
    tillcast, capsys, command, complaint
):
    assert tillcast(command) == 1
    assert complaint in capsys.readouterr().err
