import math

import pytest

from tests.comparison import get_physical_plan, values
from tillcast.operators.cleaning import cast_category, clean, with_cleaning_outcome
from tillcast.queries import inputs
from tillcast.settings import CleaningRules
from tillcast.sources.tables import create_small_dataframe

EXPECTED_OUTCOMES = {
    (0, 0): "kept",
    (-1, -3): "kept",
    (6, 1): "kept",
    (403, 50): "kept",
    (40000, 6999): "kept",
    (-2, 1): "dropped_sales",
    (7, 1): "dropped_sales",
    (402, 7000): "dropped_sales",
    (None, 10): "dropped_sales",
    (50000, 7000): "dropped_customers",
    (500, None): "dropped_customers",
    (40001, 6998): "zeroed",
}


@pytest.fixture
def rows(spark):
    return create_small_dataframe(spark, EXPECTED_OUTCOMES, "sales int, customers int")


def test_first_matching_rule_determines_outcome(rows):
    actual = {
        (row.sales, row.customers): row.outcome
        for row in with_cleaning_outcome(rows).collect()
    }
    assert actual == EXPECTED_OUTCOMES


def test_cleaning_replaces_high_sales_and_is_idempotent(rows):
    valid_rows = [
        row for row, outcome in EXPECTED_OUTCOMES.items() if outcome == "kept"
    ]
    assert (
        values(clean(rows))
        == values(clean(clean(rows)))
        == sorted([*valid_rows, (0, 6998)])
    )


@pytest.mark.parametrize(
    ("rules", "survivor"),
    [
        (CleaningRules(filter_sales=False), (7, 1)),
        (CleaningRules(filter_customers=False), (500, None)),
        (CleaningRules(replace_sales=False), (40001, 6998)),
        (CleaningRules(replacement=40000), (40000, 6998)),
        (CleaningRules(customers_below=7001), (0, 7000)),
    ],
)
def test_each_rule_is_configurable(rows, rules, survivor):
    assert survivor in values(clean(rows, rules))
    assert survivor not in values(clean(rows))


def test_rule_is_skipped_when_column_is_missing(rows):
    assert clean(rows.drop("customers")).count() == 8
    assert clean(rows.drop("sales")).count() == 9


@pytest.mark.parametrize("edge", [2, 100, 999])
def test_log_sales_bounds_are_inclusive(spark, edge):
    boundary_df = create_small_dataframe(
        spark, zip([edge - 1, edge, edge + 1]), "sales int"
    )
    at_most = CleaningRules(log_sales_at_most=math.log1p(edge), log_sales_at_least=None)
    at_least = CleaningRules(
        log_sales_at_most=None, log_sales_at_least=math.log1p(edge)
    )
    assert values(clean(boundary_df, at_most)) == [(edge - 1,), (edge,)]
    assert values(clean(boundary_df, at_least)) == [(edge,), (edge + 1,)]


def test_nan_is_dropped_like_null(spark):
    rows = [(math.nan, 1.0), (500.0, math.nan), (500.5, 1.0)]
    assert values(
        clean(create_small_dataframe(spark, rows, "sales double, customers double"))
    ) == [(500.5, 1)]


def test_numeric_and_null_holidays_are_cast_to_string(spark):
    holidays = create_small_dataframe(spark, [(0,), (None,)], "holiday int")
    assert values(cast_category(holidays, "holiday")) == [("0",), ("nan",)]


def test_both_filters_are_pushed_down_to_parquet_scan(spark, data_dir):
    plan = get_physical_plan(inputs.cleaned(spark, data_dir))
    (pushed_filters,) = (
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert "GreaterThan(sales,402)" in pushed_filters
    assert "LessThan(customers,7000)" in pushed_filters
