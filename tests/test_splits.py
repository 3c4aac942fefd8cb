import re

import pyarrow.parquet as pq
import pytest

from tests.comparison import get_physical_plan, values
from tests.sample_data import day, make_df, report
from tillcast.operators.splits import Period, require_folds
from tillcast.plans.holdout import HOLDOUT, TRAIN, Split, load_split, save_split
from tillcast.schemas import MODEL_INPUTS, STORE_DAYS, STORES
from tillcast.settings import Settings
from tillcast.sources.commits import CommitLog


def period(num_dates):
    return Period(tuple(day(n) for n in range(1, num_dates + 1)), (2,) * num_dates)


@pytest.fixture
def tables(spark):
    reports = [
        report(10 * store + n, store, n, 900) for store in (1, 2) for n in range(1, 11)
    ]
    return make_df(spark, STORE_DAYS, reports), make_df(spark, STORES, [{"store": 1}])


@pytest.mark.parametrize(
    ("dates", "share", "training"), [(10, 0.2, 8), (90, 0.3, 62), (1, 0.2, 0)]
)
def test_split_rounds_training_date_count_down(dates, share, training):
    assert [len(subset) for subset in period(dates).split(share)] == [
        training,
        dates - training,
    ]


def test_expanding_folds_exclude_trailing_dates():
    result = [
        (
            fold.fit.first,
            fold.fit.last,
            fold.valid.first,
            fold.valid.last,
            fold.fit.row_count,
        )
        for fold in period(10).expanding_folds(3)
    ]
    assert result == [
        (day(1), day(n), day(n + 1), day(n + 2), 2 * n) for n in (2, 4, 6)
    ]


def test_too_few_dates_give_no_folds():
    assert period(3).expanding_folds(3) == []
    with pytest.raises(ValueError, match="too few"):
        require_folds(period(3), 3)


def test_fold_selects_training_and_validation_rows(tables):
    history, _ = tables
    fold = Period.of(history).expanding_folds(4)[1]
    assert fold.fit.select(history).count() == fold.fit.row_count == 8
    assert values(fold.valid.select(history), "row_id") == [(15,), (16,), (25,), (26,)]


def test_load_split_returns_named_or_latest_and_ignores_uncommitted(
    spark, tables, tmp_path
):
    root = str(tmp_path)
    first_split_name = save_split(*tables, root)
    save_split(*tables, root, Settings(holdout_share=0.5), "halves")
    Split.write(*tables, CommitLog(spark, root).draft(), Settings(holdout_share=0.7))

    assert re.match(r"\d{8}T\d{6}Z", first_split_name)
    assert load_split(spark, root).rows(HOLDOUT).count() == 10
    first_split = load_split(spark, root, first_split_name)
    assert (first_split.training.last, first_split.holdout.first) == (day(8), day(9))
    assert values(first_split.rows(TRAIN), "label") == [(30.0,)] * 16
    assert {*MODEL_INPUTS, "label", "sale_date"} <= set(first_split.rows().columns)
    assert re.search(
        r"PartitionFilters: .*= holdout", get_physical_plan(first_split.rows(HOLDOUT))
    )


def test_load_split_raises_if_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no finished split named 'june'"):
        load_split(spark, str(tmp_path), "june")


def test_save_split_rejects_empty_training_set(tables, tmp_path):
    with pytest.raises(ValueError, match="leaves a side empty"):
        save_split(*tables, str(tmp_path), Settings(holdout_share=0.95))


def test_split_dictionary_encodes_categorical_but_not_continuous_columns(
    tables, tmp_path
):
    Split.write(*tables, str(tmp_path), Settings())
    (path,) = tmp_path.glob(f"rows/split_name={TRAIN}/*.parquet")
    columns = pq.read_metadata(path).row_group(0).to_dict()["columns"]
    dict_encoded = {
        c["path_in_schema"] for c in columns if "DICTIONARY" in str(c["encodings"])
    }
    assert "state_holiday" in dict_encoded
    assert not dict_encoded & {"row_id", "sales", "label", "lag1", "rolling_7", "diff1"}
