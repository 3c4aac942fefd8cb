from tests.comparison import get_physical_plan, values
from tests.sample_data import day, make_df, report
from tillcast.plans.exploration import missingness_matrix
from tillcast.schemas import STORE_DAYS


def test_long_date_range_is_pivoted_without_per_date_aggregates(spark):
    store1_flags = [(0, 1, None)[i % 3] for i in range(130)]
    sales = {
        i: None if flag else 500
        for i, flag in enumerate(store1_flags)
        if flag is not None
    }
    rows = [report(i, 1, i, amount) for i, amount in sales.items()]
    rows += [report(200, 2, 63, None), report(201, 2, 63, 0), report(202, 2, 64, None)]
    matrix = missingness_matrix(
        make_df(spark, STORE_DAYS, rows), list(map(day, range(130)))
    )
    assert matrix.dtypes[1:] == [(str(day(i)), "int") for i in range(130)]
    assert values(matrix) == [(1, *store1_flags), (2, *[None] * 63, 0, 1, *[None] * 65)]
    assert "pivotfirst" not in get_physical_plan(matrix)
