"""SQL equivalents of the individual preprocessing and profiling steps."""

from tillcast.queries.common_sql import DISTANCE_EXPR, STORE_INPUT_EXPRS

_SELECT_MEASURES = "SELECT row_id, store, sale_date, sales, customers FROM store_days"
_DECLINE_PERIOD_PREDICATE = (
    "sale_date > DATE '2014-07-01' AND sale_date < DATE '2015-01-01'"
)

FILTER_LOG_RANGES_SQL = f"""
{_SELECT_MEASURES}
WHERE CASE WHEN sales >= 0 THEN ln(1 + sales::DOUBLE) <= 2 OR ln(1 + sales::DOUBLE) >= 6
           ELSE sales = -1 END
"""

FILTER_UPPER_BOUND_SQL = f"{_SELECT_MEASURES} WHERE customers < 7000"

REPLACE_ABOVE_SQL = f"""
SELECT * REPLACE (CASE WHEN sales > 40000 THEN 0 ELSE sales END AS sales) FROM ({_SELECT_MEASURES})
"""

CAST_CATEGORY_SQL = (
    "SELECT row_id, coalesce(state_holiday, 'nan') AS state_holiday FROM store_days"
)

FILTER_PERIOD_SQL = f"{_SELECT_MEASURES} WHERE {_DECLINE_PERIOD_PREDICATE}"

ANTI_JOIN_PERIOD_SQL = f"{_SELECT_MEASURES} WHERE NOT ({_DECLINE_PERIOD_PREDICATE})"

SEMI_JOIN_DATES_SQL = (
    f"{_SELECT_MEASURES} WHERE sale_date IN (SELECT sale_date FROM day_updates)"
)

JOIN_STORES_SQL = f"""
SELECT row_id, d.store, sale_date,
    s.* EXCLUDE (store) REPLACE ({DISTANCE_EXPR})
FROM store_days d LEFT JOIN stores s ON d.store = s.store
"""

CALENDAR_FEATURES_SQL = f"""
SELECT row_id, store, sale_date, sale_year, sale_month, week_of_year, competition_open, promo_open
FROM (
    SELECT row_id, store, sale_date, {STORE_INPUT_EXPRS} FROM store_days LEFT JOIN stores USING (store)
)
"""

DERIVED_MEASURES_SQL = """
SELECT row_id,
    CASE WHEN customers = 0 AND sales <> 0 THEN sign(sales) * 'infinity'::DOUBLE
         ELSE coalesce(sales::DOUBLE / nullif(customers, 0), 0) END AS ratio,
    CASE WHEN sales >= 0 THEN ln(1 + sales::DOUBLE) END AS log_sales,
    sqrt(actual) AS label, actual AS restored_sales
FROM (SELECT *, CASE WHEN sales < 0 THEN 0 ELSE sales END::DOUBLE AS actual FROM store_days)
"""

UNION_HISTORY_FUTURE_SQL = """
SELECT * EXCLUDE (received_at), false AS is_future FROM store_days
UNION ALL BY NAME
SELECT *, true AS is_future FROM future_days
"""

SELECT_NUMERIC_SQL = (
    "SELECT * EXCLUDE (sale_date, state_holiday, received_at) FROM store_days"
)

DISTINCT_COUNT_SQL = "SELECT count(DISTINCT store) AS distinct_values FROM store_days"

HEAD_ROWS_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY store, sale_date, row_id))::INT AS place
FROM ({_SELECT_MEASURES}) QUALIFY place <= 5
"""
