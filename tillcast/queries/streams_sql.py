"""SQL equivalents of the streaming jobs' output once all input has been processed."""

from tillcast.queries.common_sql import CLEANED_CTE, OUTCOME_EXPR

STREAM_CLEAN_HISTORY_SQL = f"""
SELECT row_id, store, sale_date, outcome,
    CASE WHEN outcome = 'zeroed' THEN 0 ELSE sales END AS sales,
    coalesce(state_holiday, 'nan') AS state_holiday, store_type, assortment
FROM (SELECT *, {OUTCOME_EXPR} AS outcome FROM store_days) LEFT JOIN stores USING (store)
"""

STREAM_DAILY_TOTALS_SQL = """
SELECT sale_date, count(*) AS row_count, count(DISTINCT store) AS reporting_stores,
    coalesce(sum(sales), 0)::BIGINT AS total_sales,
    coalesce(sum(customers), 0)::BIGINT AS total_customers,
    count(*) FILTER (make_timestamp(epoch_us(received_at))::DATE - sale_date > 1) AS late_rows
FROM store_days GROUP BY sale_date
"""

STREAM_LATEST_REPORTS_SQL = """
SELECT store, sale_date, row_id, sales, customers, is_open,
    count(*) OVER (PARTITION BY store, sale_date) AS report_count
FROM store_days
QUALIFY row_number() OVER (PARTITION BY store, sale_date ORDER BY received_at DESC, row_id DESC) = 1
"""

STREAM_NEXT_DAY_FEATURES_SQL = f"""
WITH {CLEANED_CTE}
SELECT store, count(*) AS row_count, max(sale_date) AS last_date,
    max(amount) FILTER (back = 1) AS lag1, max(amount) FILTER (back = 7) AS lag7,
    avg(amount) FILTER (back <= 3) AS rolling_3, avg(amount) FILTER (back <= 7) AS rolling_7,
    lag1 - max(amount) FILTER (back = 2) AS diff1, lag1 - max(amount) FILTER (back = 8) AS diff7
FROM (
    SELECT store, sale_date, sales::DOUBLE AS amount,
        row_number() OVER (PARTITION BY store ORDER BY sale_date DESC, row_id DESC) AS back
    FROM kept
)
GROUP BY store
"""
