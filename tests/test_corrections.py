from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_table, run_sql, values
from tests.sample_data import day, make_df, make_timestamp, report
from tillcast.plans import corrections
from tillcast.queries import inputs
from tillcast.queries.corrections_sql import MERGE_DAY_UPDATES_SQL
from tillcast.schemas import DAY_UPDATES, STORE_DAYS
from tillcast.sources.tables import read_table


@pytest.fixture
def history(spark, messy_dir, tmp_path):
    table = corrections.open_history_table(spark, f"{tmp_path}/history", span=30)
    table.replace(corrections.as_originals(inputs.history(spark, messy_dir)))
    return table


@pytest.fixture
def batches(spark, messy_dir):
    """Split the updates into two overlapping batches, with the higher IDs first."""
    updates = read_table(spark, messy_dir, DAY_UPDATES)
    return [
        updates.where(F.col("update_id") >= 50),
        updates.where(F.col("update_id") < 70),
    ]


def test_batched_merge_matches_single_merge_and_is_idempotent(
    history, batches, messy_dir
):
    for batch in batches:
        corrections.merge_updates(history, batch)
    assert_same_table(
        history.read().drop("version_at"), run_sql(MERGE_DAY_UPDATES_SQL, messy_dir)
    )
    version = history.version
    corrections.merge_updates(history, batches[0])
    assert history.version == version


def test_date_change_moves_report_without_rewriting_other_partitions(spark, tmp_path):
    reports = [report(1, 1, 1, 500), report(2, 1, 40, 600), report(3, 1, 70, 700)]
    table = corrections.open_history_table(spark, str(tmp_path))
    table.replace(corrections.as_originals(make_df(spark, STORE_DAYS, reports)))
    january_files = table.read({str(day(40))}).inputFiles()
    date_update = {
        **report(1, 1, 71, None),
        "update_id": 9,
        "updated_at": make_timestamp(1),
    }
    corrections.merge_updates(table, make_df(spark, DAY_UPDATES, [date_update]))
    affected_df = table.read({str(day(number)) for number in (1, 70, 71)})
    assert values(affected_df, "row_id", "sales", "origin") == [
        (1, None, "updated"),
        (3, 700, "original"),
    ]
    assert table.read({str(day(40))}).inputFiles() == january_files


def test_merge_logs_changed_rows_without_exposing_uncommitted_values(spark, tmp_path):
    def make_correction(row_id):
        update = {
            **report(row_id, 1, row_id, 900),
            "update_id": row_id,
            "updated_at": make_timestamp(9),
        }
        return make_df(spark, DAY_UPDATES, [update])

    table = corrections.open_history_table(spark, str(tmp_path))
    reports = [report(n, 1, n, 500) for n in (1, 2, 3)]
    table.replace(corrections.as_originals(make_df(spark, STORE_DAYS, reports)))
    corrections.merge_updates(table, make_correction(1))
    change_log = spark.read.parquet(
        f"{tmp_path}/changed-reports", recursiveFileLookup=True
    )
    assert values(change_log, "row_id", "sales") == [(1, 900)]

    with patch.object(table, "replace", side_effect=OSError), pytest.raises(OSError):
        corrections.merge_updates(table, make_correction(2))
    corrections.merge_updates(table, make_correction(3))
    assert values(corrections.changed_reports(table, 2), "row_id", "sales") == [
        (2, 500),
        (3, 900),
    ]
    assert values(corrections.changed_reports(table, 0), "row_id", "sales") == [
        (1, 900),
        (3, 900),
    ]


def test_incremental_refresh_matches_full_rebuild_after_missed_merges(
    spark, history, batches, tmp_path
):
    features = corrections.open_features_table(spark, f"{tmp_path}/features", span=30)
    corrections.sync_features(features, history)
    for batch in batches:
        corrections.merge_updates(history, batch)
    corrections.sync_features(features, history)
    assert_same_table(features.read(), corrections.lag_features(history.read()))

    version = features.version
    assert corrections.refresh_features(features, history.read()).isEmpty()
    assert features.version == version


def test_backdated_update_recomputes_and_rewrites_only_lag_window(
    spark, tmp_path, monkeypatch
):
    reports = [
        report(100 * store + n, store, n, 500 + n)
        for store in (1, 2)
        for n in range(30)
    ]
    features = corrections.open_features_table(spark, str(tmp_path))
    features.replace(corrections.lag_features(make_df(spark, STORE_DAYS, reports)))
    original_files = set(features.read().inputFiles())
    reports[10] = report(110, 1, 10, 9000)
    rebuilt = corrections.lag_features(make_df(spark, STORE_DAYS, reports))

    recomputed_ids = []
    original_with_lag_inputs = corrections.with_lag_inputs

    def spy_with_lag_inputs(df, settings):
        recomputed_ids.extend(values(df, "row_id"))
        return original_with_lag_inputs(df, settings)

    monkeypatch.setattr(corrections, "with_lag_inputs", spy_with_lag_inputs)
    corrections.refresh_features(features, make_df(spark, STORE_DAYS, [reports[10]]))
    assert recomputed_ids == list(zip(range(103, 118)))
    replaced = original_files - set(features.read().inputFiles())
    assert {file.split("/")[-2][-10:] for file in replaced} == {
        str(day(n)) for n in range(10, 18)
    }
    assert_same_table(features.read(), rebuilt)


def test_refresh_without_broadcast_joins_avoids_full_table_shuffle(
    spark, tmp_path, set_option
):
    def get_shuffle_counts():
        spark_context = spark._jsc.sc()
        spark_context.listenerBus().waitUntilEmpty()
        status_store = spark_context.statusStore()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = status_store.stageList(None, False, False, no_quantiles, None).take(
            200
        )
        recent_stages = (stages.apply(i) for i in range(stages.size()))
        return {stage.stageId(): stage.shuffleWriteRecords() for stage in recent_stages}

    reports = [
        report(1000 * store + n, store, n, 500 + n)
        for store in range(20)
        for n in range(300)
    ]
    features = corrections.open_features_table(spark, str(tmp_path), span=128)
    features.replace(corrections.lag_features(make_df(spark, STORE_DAYS, reports)))
    reports[::300] = [
        {**row, "sale_date": day(150), "sales": 9000} for row in reports[::300]
    ]
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    last_setup_stage = max(get_shuffle_counts())
    corrections.refresh_features(features, make_df(spark, STORE_DAYS, reports[::300]))
    n_shuffled = sum(
        n for stage, n in get_shuffle_counts().items() if stage > last_setup_stage
    )
    assert n_shuffled < len(reports)
    assert_same_table(
        features.read(), corrections.lag_features(make_df(spark, STORE_DAYS, reports))
    )
