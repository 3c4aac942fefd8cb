import numpy as np
import pytest

from tests.comparison import values
from tests.sample_data import day, make_df, report
from tillcast.plans.unreported import estimate_unreported_sales, fit_date_factors
from tillcast.queries import inputs
from tillcast.schemas import STORE_DAYS


def safe_ratio(numerator, denominator):
    return np.divide(
        numerator, denominator, out=np.zeros(len(numerator)), where=numerator > 0
    )


def test_imputation_recovers_missing_multiplicative_sales(spark):
    store_factors = {1: 10, 2: 30, 3: 0, 4: 7}
    date_factors = {1: 5, 2: 9, 3: 0, 5: 4, 6: 2}
    unreported = {(2, 2), (2, 3), (3, 2), (4, 1), (4, 5)}
    rows = [
        (store, day_number, store_factor * date_factor)
        for store, store_factor in store_factors.items()
        for day_number, date_factor in date_factors.items()
        if (store, day_number) not in unreported
    ]
    rows += [(2, 2, None), (2, 3, -40), (1, 1, 0)]
    history = make_df(
        spark, STORE_DAYS, (report(i, *row) for i, row in enumerate(rows))
    )
    assert values(estimate_unreported_sales(history)) == [
        (day(1), 200, 0, 0),
        (day(2), 153, 2, pytest.approx(270)),
        (day(3), 0, 1, 0),
        (day(5), 160, 1, pytest.approx(28)),
        (day(6), 94, 0, 0),
    ]


def test_fit_converges_when_only_adjacent_stores_share_dates(spark):
    def compute_sales(store, day_number):
        return (store + 1) * (100 + 3 * day_number)

    keys = [
        (store, 3 * store + offset) for store in range(25) for offset in (0, 1, 3, 5)
    ]
    reports = (report(i, *key, compute_sales(*key)) for i, key in enumerate(keys))
    estimates = estimate_unreported_sales(make_df(spark, STORE_DAYS, reports))
    assert dict(values(estimates, "sale_date", "estimated_sales"))[
        day(32)
    ] == pytest.approx(compute_sales(10, 32))


def test_estimates_match_iterative_proportional_fitting(spark, data_dir):
    history = inputs.history(spark, data_dir)
    pdf = history.where("sales >= 0").toArrow().to_pandas()
    sales = pdf.pivot_table("sales", "store", "sale_date", "sum").to_numpy(float)
    observed = ~np.isnan(sales)
    date_factors = np.ones(sales.shape[1])
    for _ in range(2000):
        store_factors = safe_ratio(np.nansum(sales, axis=1), observed @ date_factors)
        date_factors = safe_ratio(np.nansum(sales, axis=0), store_factors @ observed)
    cumulative_counts = observed.cumsum(axis=1)
    gap_mask = (
        ~observed
        & (cumulative_counts > 0)
        & (cumulative_counts < cumulative_counts[:, -1:])
    )
    _, _, gap_counts, estimates = zip(
        *values(estimate_unreported_sales(history)), strict=True
    )
    assert list(gap_counts) == gap_mask.sum(axis=0).tolist()
    np.testing.assert_allclose(
        estimates, date_factors * (store_factors @ gap_mask), rtol=1e-6
    )


def test_empty_input_returns_no_rows(spark):
    assert values(estimate_unreported_sales(make_df(spark, STORE_DAYS, []))) == []


@pytest.mark.parametrize("seed", range(60))
def test_fit_converges_on_sparse_panels_with_zeros_and_outliers(seed):
    rng = np.random.default_rng(seed)
    num_stores, num_dates = rng.integers(1, 30, 2)
    observed = rng.random((num_stores, num_dates)) < rng.choice([0.08, 0.2, 0.9])
    if seed < 6:
        observed = np.eye(20 + 10 * seed, dtype=bool) | np.eye(
            20 + 10 * seed, k=1, dtype=bool
        )
    amounts = [900, 1000, 1100] if seed < 6 else [0, 0, 1, 500, 4000, 2**31]
    sales = observed * rng.choice(amounts, observed.shape).astype(float)

    def sum_store_factors(factors, shifts=1):
        store_weights = safe_ratio(sales.sum(axis=1), (observed @ factors) ** 2)
        return store_weights * (observed @ (factors * shifts)) @ observed

    factors = fit_date_factors(sales.sum(axis=0), sum_store_factors, tolerance=1e-7)
    np.testing.assert_allclose(
        factors * sum_store_factors(factors), sales.sum(axis=0), rtol=1e-6
    )
