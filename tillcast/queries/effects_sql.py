"""Reference SQL for the analyses of sales drivers."""

from tillcast.queries.common_sql import CLEANED_CTE, REPORTS_CTE, STORE_INPUT_EXPRS

LIKE_FOR_LIKE_SALES_SQL = """
WITH figures AS (
    SELECT *, date_trunc('month', sale_date)::DATE AS month_start
    FROM store_days WHERE sales IS NOT NULL
),
steady AS (
    SELECT store FROM figures GROUP BY store
    HAVING count(DISTINCT month_start) = (SELECT count(DISTINCT month_start) FROM figures)
)
SELECT month_start, count(DISTINCT store) AS reporting_stores,
    count(DISTINCT (store, sale_date)) AS reported_days, sum(sales)::BIGINT AS total_sales,
    total_sales::DOUBLE / reported_days AS sales_per_reported_day,
    (SELECT count(*) FROM steady) AS steady_stores,
    coalesce(sum(sales) FILTER (store IN (SELECT store FROM steady)), 0)::BIGINT AS steady_sales
FROM figures GROUP BY month_start
"""

PROMO_UPLIFT_SQL = f"""
WITH {CLEANED_CTE},
open_days AS (
    SELECT *, avg(sales) FILTER (promo = 0) OVER (PARTITION BY store, isodow(sale_date)) AS usual
    FROM kept WHERE is_open = 1
)
SELECT store, count(*) AS promo_rows, sum(sales)::BIGINT AS promo_sales,
    sum(usual) AS expected_sales, promo_sales / nullif(expected_sales, 0) AS uplift
FROM open_days WHERE promo = 1 AND usual IS NOT NULL GROUP BY store
"""

PROMO2_BEFORE_AFTER_SQL = f"""
WITH {REPORTS_CTE},
phased AS (
    SELECT *, CASE WHEN promo2 = 0 THEN 'never'
                   WHEN promo2 = 1 AND promo_open < 0 THEN 'before'
                   WHEN promo2 = 1 AND promo_open >= 0 THEN 'during' END AS phase
    FROM (
        SELECT store, sales, ratio, {STORE_INPUT_EXPRS} FROM reports
        WHERE is_open = 1 AND sales > 0 AND customers > 0
    )
)
SELECT store_type, phase, count(DISTINCT store) AS store_count, count(*) AS row_count,
    avg(sales) AS mean_sales, avg(ratio) AS mean_ratio
FROM phased WHERE store_type IS NOT NULL AND phase IS NOT NULL GROUP BY ALL
"""

COMPETITOR_OPENING_EFFECT_SQL = f"""
WITH {REPORTS_CTE},
nearby AS (
    SELECT *, avg(sales) FILTER (competition_open < 0) OVER (PARTITION BY store) AS base
    FROM (SELECT store, sales, {STORE_INPUT_EXPRS} FROM reports WHERE is_open = 1 AND sales > 0)
    WHERE competition_open BETWEEN -12 AND 12
)
SELECT competition_open::INT AS competition_open, count(*) AS store_count,
    avg(mean_sales / base) AS mean_index
FROM (SELECT store, competition_open, base, avg(sales) AS mean_sales FROM nearby GROUP BY ALL)
WHERE base IS NOT NULL GROUP BY ALL
"""

CALENDAR_EFFECTS_SQL = """
SELECT factor, category, count(*) AS row_count, avg(sales_index) AS mean_index
FROM (
    UNPIVOT (
        SELECT sales / avg(sales) OVER (PARTITION BY store) AS sales_index,
            isodow(sale_date)::VARCHAR AS weekday, month(sale_date)::VARCHAR AS month,
            state_holiday, school_holiday::VARCHAR AS school_holiday
        FROM store_days WHERE is_open = 1 AND sales > 0
    ) ON weekday, month, state_holiday, school_holiday INTO NAME factor VALUE category
)
GROUP BY ALL
"""
