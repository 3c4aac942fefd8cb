"""Common table expressions and fragments shared by the reference SQL queries."""

REPORTS_CTE = """
reports AS (
    SELECT *,
        CASE WHEN sales IS NULL OR customers IS NULL OR (sales = 0 AND customers = 0) THEN 0::DOUBLE
             WHEN customers = 0 THEN sign(sales) * 'infinity'::DOUBLE
             ELSE sales::DOUBLE / customers END AS ratio,
        CASE WHEN sales >= 0 THEN ln(1 + sales::DOUBLE) END AS log_sales,
        sale_date > DATE '2014-07-01' AND sale_date < DATE '2015-01-01' AS in_decline
    FROM store_days JOIN stores USING (store)
)"""

CLEANING_PREDICATE = "(sales BETWEEN -1 AND 6 OR sales >= 403) AND customers < 7000"

OUTCOME_EXPR = """
CASE WHEN sales IS NULL OR sales < -1 OR sales BETWEEN 7 AND 402 THEN 'dropped_sales'
     WHEN customers IS NULL OR customers >= 7000 THEN 'dropped_customers'
     WHEN sales > 40000 THEN 'zeroed'
     ELSE 'kept' END"""

CLEANED_CTE = f"""
kept AS (
    SELECT * EXCLUDE (received_at) REPLACE (
        CASE WHEN sales > 40000 THEN 0 ELSE sales END AS sales,
        coalesce(state_holiday, 'nan') AS state_holiday)
    FROM (SELECT * FROM store_days WHERE {CLEANING_PREDICATE})
)"""

STORE_WINDOW = "WINDOW in_store AS (PARTITION BY store ORDER BY sale_date, row_id)"

LAG_EXPRS = """
    (lag(sales, 1) OVER in_store)::DOUBLE AS lag1,
    (lag(sales, 7) OVER in_store)::DOUBLE AS lag7,
    avg(sales::DOUBLE) OVER (in_store ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_3,
    avg(sales::DOUBLE) OVER (in_store ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7"""

DISTANCE_EXPR = """
    CASE WHEN NOT isnan(competition_distance) THEN competition_distance END
        AS competition_distance"""

STORE_INPUT_EXPRS = f"""
    store_type, assortment, {DISTANCE_EXPR},
    promo2, promo2_since_week, promo2_since_year, promo_interval,
    year(sale_date)::INT AS sale_year,
    month(sale_date)::INT AS sale_month,
    week(sale_date)::INT AS week_of_year,
    (12 * (year(sale_date) - competition_since_year) + month(sale_date)
        - competition_since_month)::DOUBLE AS competition_open,
    12 * (year(sale_date) - promo2_since_year)
        + (week(sale_date) - promo2_since_week)::DOUBLE / 4 AS promo_open"""

FEATURES_CTE = f"""
features AS (
    SELECT *, sales - lag1 AS diff1, sales - lag7 AS diff7
    FROM (
        SELECT row_id, sale_date, sales, store, day_of_week, is_open, promo, state_holiday,
            school_holiday, {STORE_INPUT_EXPRS}, {LAG_EXPRS}
        FROM kept LEFT JOIN stores USING (store) {STORE_WINDOW}
    )
)"""

# One row per date in the cleaned history; ``part`` is its zero-based quarter of the training dates.
DATES_CTE = """
dates AS (
    SELECT sale_date, day_no < training_dates AS is_train,
        day_no // nullif(training_dates // 4, 0) AS part
    FROM (
        SELECT sale_date, row_number() OVER (ORDER BY sale_date) - 1 AS day_no,
            count(*) OVER () * 4 // 5 AS training_dates
        FROM (SELECT DISTINCT sale_date FROM kept)
    )
)"""
