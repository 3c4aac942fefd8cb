"""Reference SQL for the naive baseline forecasts and their error metrics."""

from tillcast.queries.common_sql import DATES_CTE, STORE_WINDOW, CLEANED_CTE, LAG_EXPRS

_FORECASTS_CTE = f"""
forecasts AS (
    SELECT is_train, part, sales AS actual, unnest([1, 2, 3, 4]) AS listed_at,
        unnest(['lag1', 'lag7', 'rolling_3', 'rolling_7']) AS baseline,
        unnest([coalesce(lag1, 0), coalesce(lag7, 0), coalesce(rolling_3, 0),
            coalesce(rolling_7, 0)]) AS prediction
    FROM (
        SELECT sale_date, sales, {LAG_EXPRS}
        FROM (SELECT * REPLACE (greatest(sales, 0) AS sales) FROM kept) {STORE_WINDOW}
    ) JOIN dates USING (sale_date)
)"""

_MSE = "avg(pow(actual - prediction, 2))"

_R2 = f"""
CASE WHEN min(actual) < max(actual) THEN 1 - {_MSE} / var_pop(actual)
     ELSE ({_MSE} = 0)::DOUBLE END"""

BASELINE_METRICS_SQL = f"""
WITH {CLEANED_CTE}, {DATES_CTE}, {_FORECASTS_CTE}
SELECT baseline, count(*) AS holdout_rows, round({_MSE}, 2) AS mse,
    round(sqrt({_MSE}), 2) AS rmse, {_R2} AS r2
FROM forecasts WHERE NOT is_train GROUP BY baseline
"""

BASELINE_FOLD_SELECTION_SQL = f"""
WITH {CLEANED_CTE}, {DATES_CTE}, {_FORECASTS_CTE},
scores AS (
    SELECT baseline, listed_at, part::INT AS fold, {_R2} AS r2
    FROM (
        SELECT * REPLACE (sqrt(actual) AS actual, sqrt(prediction) AS prediction) FROM forecasts
    )
    WHERE part BETWEEN 1 AND 3 GROUP BY ALL
)
SELECT baseline, fold, r2, mean_r2, rank() OVER (ORDER BY mean_r2 DESC, listed_at) = 1 AS is_best
FROM (SELECT *, avg(r2) OVER (PARTITION BY baseline) AS mean_r2 FROM scores)
"""

RECURSIVE_MEAN_FORECAST_SQL = f"""
WITH RECURSIVE {CLEANED_CTE},
series AS (
    SELECT store, list(day_sales ORDER BY sale_date DESC)[:7] AS recent
    FROM (SELECT store, sale_date, avg(sales) AS day_sales FROM kept WHERE is_open = 1 GROUP BY ALL)
    GROUP BY store
),
horizon AS (
    SELECT store, sale_date, bool_and(coalesce(is_open = 0, false)) AS closed,
        (row_number() OVER (PARTITION BY store ORDER BY sale_date))::INT AS step
    FROM future_days GROUP BY store, sale_date
),
walk AS (
    SELECT store, sale_date, 0 AS step, NULL::DOUBLE AS forecast, recent
    FROM horizon LEFT JOIN series USING (store) WHERE step = 1
    UNION ALL
    SELECT h.store, h.sale_date, h.step, CASE WHEN closed THEN 0 ELSE list_avg(recent) END,
        CASE WHEN closed OR recent IS NULL THEN recent
             ELSE list_prepend(list_avg(recent), recent)[:7] END
    FROM walk w JOIN horizon h ON h.store = w.store AND h.step = w.step + 1
)
SELECT store, sale_date, step, forecast FROM walk WHERE step > 0
"""
