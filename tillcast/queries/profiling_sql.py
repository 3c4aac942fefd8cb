"""SQL equivalents of the profiling queries."""

from tillcast.queries.common_sql import REPORTS_CTE
from tillcast.schemas import (
    COLUMN_TYPES,
    STORE_ATTRIBUTES,
    STORE_DAYS,
    STORES,
    TableSpec,
)

_DATASETS = {
    "store_days": ("store_days", STORE_DAYS.columns),
    "stores": ("stores", STORES.columns),
    "joined": (
        "store_days JOIN stores USING (store)",
        (*STORE_DAYS.columns, *STORE_ATTRIBUTES),
    ),
}

_SUMMARY = """
    count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
    quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3,
    max(v) AS max_value"""


def _finite_or_null_sql(value: str) -> str:
    return f"CASE WHEN isfinite(({value})::DOUBLE) THEN ({value})::DOUBLE END"


def _numbers(spec: TableSpec) -> list[str]:
    numeric_columns = [
        name
        for name in spec.columns
        if COLUMN_TYPES[name] in ("int", "bigint", "double")
    ]
    return [name for name in numeric_columns if name != "row_id"]


def _count_non_missing_sql(name: str) -> str:
    is_double = COLUMN_TYPES[name] == "double"
    return f"count(*) FILTER (NOT isnan({name}))" if is_double else f"count({name})"


def _histograms_sql(group: str, measures: dict[str, tuple[str, int]]) -> str:
    unpivot_sql = " UNION ALL ".join(
        f"SELECT store, '{name}' AS measure, {num_bins} AS bins, {_finite_or_null_sql(expr)} AS v FROM reports"
        for name, (expr, num_bins) in measures.items()
    )
    return f"""
    WITH {REPORTS_CTE},
    measured AS (SELECT * FROM ({unpivot_sql}) WHERE v IS NOT NULL),
    ranges AS (
        SELECT {group}, bins,
            min(v) - CASE WHEN min(v) = max(v) THEN 0.5 ELSE 0 END AS lo,
            max(v) + CASE WHEN min(v) = max(v) THEN 0.5 ELSE 0 END AS hi
        FROM measured GROUP BY ALL
    ),
    counts AS (
        SELECT {group}, least(floor(bins * (v - lo) / (hi - lo)), bins - 1) AS bin_no, count(*) AS n
        FROM measured JOIN ranges USING ({group}, bins) GROUP BY ALL
    )
    SELECT {group}, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / bins AS bin_low,
        lo + (bin_no + 1) * (hi - lo) / bins AS bin_high, coalesce(n, 0) AS row_count
    FROM (SELECT *, unnest(range(bins)) AS bin_no FROM ranges)
    LEFT JOIN counts USING ({group}, bin_no)
    """


PROFILE_REPORT_SQL = f"""
WITH {REPORTS_CTE}
SELECT (SELECT count(*) FROM store_days) AS history_rows,
    (SELECT count(*) FROM stores) AS store_rows,
    count(*) AS joined_rows, min(sale_date) AS first_date, max(sale_date) AS last_date,
    count(*) - count(sales) AS null_sales_rows, count(*) FILTER (sales = 0) AS zero_sales_rows,
    coalesce(sum(sales), 0)::BIGINT AS total_sales, count(*) FILTER (ratio > 20) AS extreme_rows,
    count(DISTINCT store) * count(DISTINCT sale_date) - count(DISTINCT (store, sale_date))
        AS absent_store_days
FROM reports
"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, '{name}' AS column_name, '{COLUMN_TYPES[name]}' AS data_type,
        count(*) AS row_count, {len(columns)} AS column_count, {_count_non_missing_sql(name)} AS present_count,
        count(*) - {_count_non_missing_sql(name)} AS missing_count
    FROM {source}"""
    for dataset, (source, columns) in _DATASETS.items()
    for name in columns
)

DUPLICATE_COUNTS_SQL = """
SELECT *, row_count - distinct_rows AS duplicate_rows FROM (
    SELECT 'store_days' AS table_name, (SELECT count(*) FROM store_days) AS row_count,
        count(*) AS distinct_rows
    FROM (SELECT DISTINCT * EXCLUDE (row_id, received_at) FROM store_days)
    UNION ALL
    SELECT 'stores', (SELECT count(*) FROM stores), count(*) FROM (SELECT DISTINCT * FROM stores)
    UNION ALL
    SELECT 'future_days', (SELECT count(*) FROM future_days), count(*)
    FROM (SELECT DISTINCT * EXCLUDE (future_id) FROM future_days)
)
"""

DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    [
        *(
            f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, {_SUMMARY}
            FROM (SELECT {_finite_or_null_sql(name)} AS v FROM {table.name})"""
            for table in (STORE_DAYS, STORES)
            for name in _numbers(table)
        ),
        f"""SELECT 'store_days', 'sale_date', * REPLACE (NULL AS std_value) FROM (
            SELECT {_SUMMARY}
            FROM (SELECT (sale_date - DATE '1970-01-01')::DOUBLE AS v FROM store_days))""",
    ]
)

JOIN_COVERAGE_SQL = """
SELECT count(row_id) AS history_rows, count(row_id) FILTER (s.store IS NOT NULL) AS matched_rows,
    count(DISTINCT d.store) AS history_stores, count(DISTINCT s.store) AS listed_stores,
    count(DISTINCT d.store) FILTER (s.store IS NOT NULL) AS matched_stores,
    count(DISTINCT d.store) FILTER (s.store IS NULL) AS unknown_stores,
    count(DISTINCT s.store) FILTER (d.store IS NULL) AS idle_stores
FROM store_days d FULL JOIN stores s ON d.store = s.store
"""

SORTED_HISTORY_EXPORT_SQL = """
SELECT row_id, row_number() OVER (ORDER BY store, sale_date, row_id) AS sort_position,
    store, sale_date, sales, customers
FROM store_days
"""

STORES_WITHOUT_DISTANCE_SQL = """
SELECT * EXCLUDE (competition_distance) FROM stores
WHERE competition_distance IS NULL OR isnan(competition_distance)
"""

HOLIDAY_VALUE_COUNTS_SQL = f"""
WITH {REPORTS_CTE}
SELECT column_name, category, count(*) AS row_count,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category))::INT
        AS frequency_rank
FROM (
    UNPIVOT (SELECT state_holiday, school_holiday::VARCHAR AS school_holiday FROM reports)
    ON state_holiday, school_holiday INTO NAME column_name VALUE category
)
GROUP BY column_name, category
"""

MEASURE_HISTOGRAMS_SQL = _histograms_sql(
    "measure",
    {
        "sales": ("sales", 40),
        "log_sales": ("log_sales", 40),
        "customers": ("customers", 40),
        "ratio": ("ratio", 40),
        "extreme_ratio": ("CASE WHEN ratio > 20 THEN ratio END", 10),
    },
)

STORE_HISTOGRAMS_SQL = _histograms_sql(
    "store, measure", {"customers": ("customers", 40), "ratio": ("ratio", 10)}
)

DAILY_TOTALS_SQL = f"""
WITH {REPORTS_CTE}
SELECT sale_date, count(*) AS row_count, coalesce(sum(sales), 0)::BIGINT AS total_sales,
    coalesce(sum(log_sales), 0) AS total_log_sales,
    coalesce(sum(ratio) FILTER (isfinite(ratio)), 0) AS total_ratio,
    count(*) FILTER (isinf(ratio)) AS infinite_ratios, in_decline
FROM reports GROUP BY sale_date, in_decline
"""

PROMO_INTENSITY_SQL = f"""
WITH {REPORTS_CTE}
SELECT *, 100 * (promo_rows + promo2_rows)::DOUBLE / row_count AS intensity FROM (
    SELECT CASE WHEN in_decline THEN 'declining' ELSE 'stable' END AS period_name,
        count(*) AS row_count, count(*) FILTER (promo = 1) AS promo_rows,
        count(*) FILTER (promo2 = 1) AS promo2_rows
    FROM reports GROUP BY ALL
)
"""

MISSINGNESS_GRID_SQL = f"""
WITH {REPORTS_CTE},
grid AS (
    SELECT store, unnest((SELECT list(DISTINCT sale_date) FROM reports)) AS sale_date
    FROM (SELECT DISTINCT store FROM reports)
)
SELECT store, sale_date, count(row_id) AS row_count,
    CASE WHEN count(sales) > 0 THEN 0 WHEN count(row_id) > 0 THEN 1 END AS sales_missing
FROM grid LEFT JOIN reports USING (store, sale_date) GROUP BY store, sale_date
"""

MISSINGNESS_MATRIX_SQL = f"""
SELECT store, min(sale_date) AS first_date, max(sale_date) AS last_date,
    string_agg(coalesce(sales_missing::VARCHAR, '.'), '' ORDER BY sale_date) AS cells
FROM ({MISSINGNESS_GRID_SQL}) GROUP BY store
"""

SEASONAL_PROFILE_SQL = f"""
WITH {REPORTS_CTE}
SELECT store_type, promo, promo2, week(sale_date)::INT AS week_of_year, count(*) AS row_count,
    avg(sales) AS mean_sales, avg(ratio) FILTER (isfinite(ratio)) AS mean_ratio
FROM reports WHERE store_type IS NOT NULL AND promo IS NOT NULL AND promo2 IS NOT NULL
GROUP BY ALL
"""

CLOSED_DAY_SALES_SQL = f"""
WITH {REPORTS_CTE}
SELECT count(*) AS closed_rows, count(*) FILTER (sales <> 0) AS rows_with_sales,
    coalesce(sum(sales), 0)::BIGINT AS total_sales
FROM reports WHERE is_open = 0
"""

SUNDAY_STORES_SQL = f"""
WITH {REPORTS_CTE}
SELECT store, count(DISTINCT sale_date) FILTER (is_open = 1 AND day_of_week = 7) AS open_sundays,
    count(*) FILTER (is_open = 0) = 0 AS never_closed
FROM reports GROUP BY store HAVING open_sundays > 0
"""

STORE_SUMMARIES_SQL = f"WITH {REPORTS_CTE} " + " UNION ALL ".join(
    f"""SELECT store, '{name}' AS measure, {_SUMMARY}
    FROM (SELECT store, {_finite_or_null_sql(name)} AS v FROM reports) GROUP BY store"""
    for name in ("sales", "customers", "ratio")
)

EXTREME_RATIO_ROWS_SQL = f"""
WITH {REPORTS_CTE}
SELECT row_id, store, sale_date, store_type, sales, customers, ratio FROM reports WHERE ratio > 20
"""

EXTREME_RATIO_STORES_SQL = f"""
WITH {REPORTS_CTE}
SELECT *, rank() OVER (ORDER BY extreme_rows DESC) AS store_rank FROM (
    SELECT store, count(*) FILTER (ratio > 20) AS extreme_rows, count(*) AS row_count
    FROM reports GROUP BY store HAVING extreme_rows > 0
)
"""

STORE_TYPE_DISTRIBUTION_SQL = f"""
WITH {REPORTS_CTE}
SELECT store_type, count(*) AS row_count, min(sales) AS min_sales,
    quantile_cont(sales::DOUBLE, 0.25) AS q1, quantile_cont(sales::DOUBLE, 0.5) AS q2,
    quantile_cont(sales::DOUBLE, 0.75) AS q3, max(sales) AS max_sales
FROM reports WHERE sales IS NOT NULL AND store_type IS NOT NULL GROUP BY store_type
"""

_VARIABLES = {name: name for name in (*_numbers(STORE_DAYS), *_numbers(STORES))} | {
    "sale_year": "year(sale_date)",
    "sale_month": "month(sale_date)",
    "week_of_year": "week(sale_date)",
    "ratio": "ratio",
    "log_sales": "log_sales",
    "sales_missing": "(sales IS NULL)::INT",
}

CORRELATION_MATRIX_SQL = f"""
WITH {REPORTS_CTE},
variables AS MATERIALIZED (
    SELECT {", ".join(f"{_finite_or_null_sql(expr)} AS {name}" for name, expr in _VARIABLES.items())}
    FROM reports
)
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_rows,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM variables WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for i, a in enumerate(_VARIABLES)
    for b in list(_VARIABLES)[:i]
)

BUSIEST_DAYS_SQL = f"""
WITH {REPORTS_CTE}
SELECT (row_number() OVER (ORDER BY customers DESC NULLS LAST, store, sale_date, row_id))::INT
        AS place,
    row_id, store, sale_date, store_type, customers, sales
FROM reports QUALIFY place <= 20
"""

SUSPECT_STORE_HISTORY_SQL = f"""
WITH {REPORTS_CTE},
suspects AS (
    (SELECT 'most_customers' AS reason, store FROM reports WHERE customers IS NOT NULL
        ORDER BY customers DESC, store LIMIT 1)
    UNION ALL
    (SELECT 'most_extreme_ratios', store FROM reports WHERE ratio > 20
        GROUP BY store ORDER BY count(*) DESC, store LIMIT 1)
)
SELECT reason, row_id, store, sale_date, sales, customers, ratio
FROM reports JOIN suspects USING (store)
"""
