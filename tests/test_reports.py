"""Tests for the output files and optional features of the reporting jobs."""

import pyarrow.parquet as pq

from tests.comparison import assert_same_table, run_sql, values
from tests.sample_data import day, make_df, report
from tillcast.operators.features import with_lag_inputs
from tillcast.plans import exploration, overview, quality
from tillcast.plans.profile_report import write_profile_report
from tillcast.queries import inputs, profiling, profiling_sql
from tillcast.schemas import STORE_DAYS, STORES


def test_profile_report_tables_match_reference_sql(spark, messy_dir, tmp_path):
    write_profile_report(
        *inputs.read_validated_tables(spark, messy_dir), f"{tmp_path}/report"
    )
    duplicates_sql = profiling_sql.DUPLICATE_COUNTS_SQL
    sql_overrides = {
        "headline": profiling_sql.PROFILE_REPORT_SQL,
        "duplicate_counts": f"FROM ({duplicates_sql}) WHERE table_name <> 'future_days'",
    }
    table_paths = list((tmp_path / "report").iterdir())
    assert len(table_paths) == 14
    for path in table_paths:
        sql = sql_overrides.get(path.name) or getattr(
            profiling_sql, f"{path.name.upper()}_SQL"
        )
        assert_same_table(pq.read_table(path), run_sql(sql, messy_dir))


def test_export_is_globally_sorted_in_filename_order(
    spark, messy_dir, as_if_large, tmp_path
):
    overview.export_sorted(inputs.history(spark, messy_dir), str(tmp_path))
    files = sorted(tmp_path.glob("history/*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 8
    assert list(rows[0]) == [*STORE_DAYS.columns, "sort_position"]
    assert [row["sort_position"] for row in rows] == list(range(1, len(rows) + 1))
    assert pq.read_table(tmp_path / "preview").to_pylist() == rows[:5]


def test_invalid_rows_are_written_with_failed_checks(spark, tmp_path):
    reports = [
        report(1, 1, 1, 500),
        report(2, 1, 1, 500, is_open=0),
        report(3, 9, 2, None),
    ]
    history = make_df(spark, STORE_DAYS, reports)
    stores = make_df(spark, STORES, [{"store": 1}])
    quality.run_quality_checks(history, stores, f"{tmp_path}/failing")
    assert values(
        spark.read.parquet(f"{tmp_path}/failing"), "row_id", "failed_checks"
    ) == [
        (2, ["closed_with_sales", "repeated_day"]),
        (3, ["null_measure", "unknown_store"]),
    ]


def test_store_history_filters_to_requested_store(spark, messy_dir):
    history_df = profiling.suspect_store_history(spark, messy_dir, store=4)
    assert values(history_df) == [("requested", 5000, 4, day(3), 700, 100, 7.0)]


def test_store_history_is_empty_for_unknown_store(spark):
    history = make_df(spark, STORE_DAYS, [report(1, 7, 1, 500)])
    assert exploration.get_store_histories(
        history, make_df(spark, STORES, [{"store": 1}]), 7
    ).isEmpty()


def test_sample_is_stratified_equally_by_store_type(spark, data_dir):
    sample_df = profiling.store_type_sample(spark, data_dir).dropDuplicates(["row_id"])
    eligible_df = inputs.reports(spark, data_dir).dropna(subset=["sales", "store_type"])
    assert values(sample_df.groupBy("store_type", "type_rows").count()) == [
        (store_type, n, min(n, 1000))
        for store_type, n in values(eligible_df.groupBy("store_type").count())
    ]


def test_missingness_matrix_has_one_column_per_date(spark):
    reports = [report(1, 1, 1, 500), report(2, 1, 1, None), report(3, 2, 2, None)]
    matrix = exploration.missingness_matrix(
        make_df(spark, STORE_DAYS, reports), [day(1), day(2)]
    )
    assert matrix.columns == ["store", "2014-12-01", "2014-12-02"]
    assert values(matrix) == [(1, 0, None), (2, None, 1)]


def test_training_features_have_no_target_leakage(spark, data_dir):
    audit_df = quality.leakage_audit(with_lag_inputs(inputs.cleaned(spark, data_dir)))
    assert values(audit_df, "leaks") == [(False,)] * 21
