import math

from tests.comparison import get_physical_plan
from tests.sample_data import day, make_df
from tillcast.models.recipes import compute_numeric_fill_values
from tillcast.operators import tallies
from tillcast.operators.splits import Period
from tillcast.schemas import TableSpec

LAGGED = TableSpec("lagged", ("sale_date", "lag1", "lag7"))


def test_fill_values_are_exact_without_unpivoting(spark, set_option, monkeypatch):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    monkeypatch.setattr(tallies, "BATCHES_PER_TALLY", 1)
    lags = [3.0, -0.0, math.nan, 3.0, 0.0, None, math.inf, math.inf, math.inf]
    rows = ({"sale_date": day(i), "lag1": lag} for i, lag in enumerate(lags))
    df = make_df(spark, LAGGED, rows).coalesce(2)
    period = Period.of(df)
    fills_df = compute_numeric_fill_values(
        df, [period[:4], period[:6], period, period[:0]], [], ["lag1", "lag7"]
    )
    assert "Expand" not in get_physical_plan(fills_df)
    result = (
        fills_df.orderBy("input_name", "period")
        .select("missing_rows", "fill_value")
        .collect()
    )
    assert result[:4] == [(1, 3), (2, 0), (2, math.inf), (0, 0)]
    assert result[4:] == [(4, 0), (6, 0), (9, 0), (0, 0)]
