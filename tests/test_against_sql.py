"""Check that every query with a reference SQL statement matches DuckDB's result for it."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.comparison import assert_same_table, get_physical_plan, run_sql
from tests.options import paths_of_large_inputs, session_options
from tests.sample_data import write_tables
from tillcast.queries.catalog import QUERY_MODULES, find_query

STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for module in QUERY_MODULES
    if find_spec(f"{module.__name__}_sql")
    for name, statement in vars(import_module(f"{module.__name__}_sql")).items()
    if name.endswith("_SQL")
}

# Queries that return rows even for empty tables, or whose setup could fail on empty input.
EMPTY_INPUT_CASES = [
    "baseline_fold_selection",
    "closed_day_sales",
    "column_profile",
    "correlation_matrix",
    "describe_columns",
    "duplicate_counts",
    "encode_statistical_recipe",
    "expanding_folds",
    "feature_leakage_audit",
    "fold_fill_values",
    "history_quality_checks",
    "join_coverage",
    "load_store_files",
    "missingness_grid",
    "missingness_matrix",
    "refresh_features",
    "suspect_store_history",
    "upload_input_drift",
]


def check(spark, name, folder):
    result = find_query(name)(spark, folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
    assert_same_table(result, run_sql(STATEMENTS[name], folder))


def run_checks(spark, request, folder):
    """Run the selected cases that use this fixture concurrently; return futures by query name."""
    cases = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = [case.callspec.params["name"] for case in cases]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, spark, name, folder) for name in query_names}


@pytest.fixture(scope="module")
def shared_checks(spark, request, data_dir):
    return run_checks(spark, request, data_dir)


@pytest.fixture(scope="module")
def odd_checks(spark, request, messy_dir):
    non_utc_options = {"spark.sql.session.timeZone": "Pacific/Auckland"}
    with paths_of_large_inputs(spark), session_options(spark, non_utc_options):
        return run_checks(spark, request, messy_dir)


@pytest.fixture(scope="module")
def empty_checks(spark, request, tmp_path_factory):
    return run_checks(
        spark, request, write_tables(tmp_path_factory.mktemp("empty"), {})
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_shared_tables(shared_checks, name):
    shared_checks[name].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_dirty_data_with_large_input_code_paths(odd_checks, name):
    odd_checks[name].result()


@pytest.mark.parametrize("name", EMPTY_INPUT_CASES)
def test_matches_sql_on_empty_tables(empty_checks, name):
    empty_checks[name].result()
