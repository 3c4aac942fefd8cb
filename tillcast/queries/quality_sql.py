"""SQL equivalents of the data quality checks."""

from itertools import combinations

from tillcast.queries.common_sql import FEATURES_CTE, CLEANED_CTE, OUTCOME_EXPR
from tillcast.schemas import LAG_INPUTS

_FAILURE_CONDITIONS = {
    "null_measure": "sales IS NULL OR customers IS NULL",
    "negative_measure": "sales < 0 OR customers < 0",
    "closed_with_sales": "is_open = 0 AND sales > 0",
    "sales_without_customers": "sales > 0 AND customers = 0",
    "wrong_weekday": "day_of_week IS DISTINCT FROM isodow(sale_date)",
    "bad_flag": "(is_open IN (0, 1) AND promo IN (0, 1) AND school_holiday IN (0, 1)) IS NOT TRUE",
    "unknown_store": "store NOT IN (SELECT store FROM stores)",
    "repeated_day": "row_id NOT IN (SELECT min(row_id) FROM store_days GROUP BY store, sale_date)",
}

HISTORY_QUALITY_CHECKS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS failing_rows,
        count(DISTINCT store) AS failing_stores
    FROM store_days WHERE {condition}"""
    for name, condition in _FAILURE_CONDITIONS.items()
)

CLEANING_AUDIT_SQL = f"""
SELECT store, count(*) AS row_count,
    count(*) FILTER (outcome = 'dropped_sales') AS dropped_by_sales,
    count(*) FILTER (outcome = 'dropped_customers') AS dropped_by_customers,
    count(*) FILTER (outcome = 'zeroed') AS zeroed_rows,
    count(*) FILTER (outcome = 'kept') AS unchanged_rows,
    coalesce(sum(sales), 0)::BIGINT AS sales_before,
    coalesce(sum(sales) FILTER (outcome = 'kept'), 0)::BIGINT AS sales_after
FROM (SELECT *, {OUTCOME_EXPR} AS outcome FROM store_days) GROUP BY store
"""

REPORTING_GAPS_SQL = """
SELECT *, (gap_end - gap_start + 1)::INT AS gap_days,
    count(*) OVER (PARTITION BY gap_start, gap_end) AS stores_sharing
FROM (
    SELECT store, sale_date + 1 AS gap_start,
        lead(sale_date) OVER (PARTITION BY store ORDER BY sale_date) - 1 AS gap_end
    FROM store_days WHERE sales IS NOT NULL
)
WHERE gap_start <= gap_end
"""

STORE_RATIO_OUTLIERS_SQL = """
SELECT *, (ratio - store_mean) / store_std AS z_score FROM (
    SELECT row_id, store, sale_date, ratio,
        avg(ratio) OVER own AS store_mean, stddev_samp(ratio) OVER own AS store_std
    FROM (
        SELECT *, sales::DOUBLE / customers AS ratio FROM store_days
        WHERE sales > 0 AND customers > 0
    )
    WINDOW own AS (PARTITION BY store)
    QUALIFY min(ratio) OVER own < max(ratio) OVER own
)
WHERE abs(z_score) > 3
"""

FEATURE_LEAKAGE_AUDIT_SQL = f"WITH {CLEANED_CTE}, {FEATURES_CTE} " + " UNION ALL ".join(
    f"""SELECT '{term}' AS term, count({term}) AS row_count,
        count(*) FILTER (abs({term} - sales) <= 0.001) AS matching_rows,
        nullif(corr({term}, sales), 'nan'::DOUBLE) AS correlation,
        row_count > 0 AND matching_rows = row_count AS leaks
    FROM features"""
    for term in (*LAG_INPUTS, *map("+".join, combinations(LAG_INPUTS, 2)))
)
