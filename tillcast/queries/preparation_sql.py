"""Reference SQL for data cleaning, feature engineering, splitting and encoding."""

from tillcast.queries.common_sql import (
    DATES_CTE,
    FEATURES_CTE,
    STORE_WINDOW,
    CLEANED_CTE,
    LAG_EXPRS,
    STORE_INPUT_EXPRS,
)
from tillcast.schemas import (
    IMPUTED_INPUTS,
    LAG_INPUTS,
    NUMERIC_INPUTS,
    ONE_HOT_INPUTS,
    ORDINAL_INPUTS,
    TEXT_INPUTS,
)

CLEAN_HISTORY_SQL = f"WITH {CLEANED_CTE} SELECT * FROM kept"

PREPARE_TRAINING_FEATURES_SQL = (
    f"WITH {CLEANED_CTE}, {FEATURES_CTE} SELECT * FROM features"
)

PREPARE_HORIZON_FEATURES_SQL = f"""
WITH series AS (
    SELECT row_id, store, sale_date, sales FROM store_days
    UNION ALL BY NAME
    SELECT * FROM future_days
)
SELECT future_id, sale_date, store, day_of_week, is_open, promo,
    coalesce(state_holiday, 'nan') AS state_holiday, school_holiday, {STORE_INPUT_EXPRS}, {LAG_EXPRS},
    NULL::DOUBLE AS diff1, NULL::DOUBLE AS diff7
FROM series LEFT JOIN stores USING (store)
WINDOW in_store AS (PARTITION BY store ORDER BY sale_date, row_id NULLS LAST, future_id)
QUALIFY future_id IS NOT NULL
"""

CROSS_STORE_ROLLING_MEANS_SQL = f"""
WITH {CLEANED_CTE}
SELECT row_id, store, sale_date, lag1,
    avg(lag1) OVER (everything ROWS 2 PRECEDING) AS across_3,
    avg(lag1) OVER (everything ROWS 6 PRECEDING) AS across_7,
    rolling_3 AS within_3, rolling_7 AS within_7
FROM (SELECT row_id, store, sale_date, {LAG_EXPRS} FROM kept {STORE_WINDOW})
WINDOW everything AS (ORDER BY store, sale_date, row_id)
"""

CALENDAR_LAG_FEATURES_SQL = f"""
WITH {CLEANED_CTE},
days AS (SELECT store, sale_date, sum(sales)::BIGINT AS day_sales FROM kept GROUP BY ALL)
SELECT d.*, a.day_sales AS lag_7d, b.day_sales AS lag_14d, c.day_sales AS lag_28d,
    y.day_sales AS lag_364d,
    (count(*) OVER recent)::INT AS days_28d,
    avg(d.day_sales) OVER recent AS mean_28d,
    stddev_samp(d.day_sales) OVER recent AS std_28d
FROM days d
LEFT JOIN days a ON a.store = d.store AND a.sale_date = d.sale_date - 7
LEFT JOIN days b ON b.store = d.store AND b.sale_date = d.sale_date - 14
LEFT JOIN days c ON c.store = d.store AND c.sale_date = d.sale_date - 28
LEFT JOIN days y ON y.store = d.store AND y.sale_date = d.sale_date - 364
WINDOW recent AS (PARTITION BY d.store ORDER BY d.sale_date
    RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

SAVE_HOLDOUT_SPLIT_SQL = f"""
WITH {CLEANED_CTE}, {DATES_CTE}
SELECT row_id, store, sale_date, CASE WHEN is_train THEN 'train' ELSE 'holdout' END AS split_name,
    sqrt(greatest(sales, 0)) AS label, store_type,
    (lag(sales) OVER in_store)::DOUBLE AS lag1,
    (lag(sales) OVER in_store - lag(sales, 2) OVER in_store)::DOUBLE AS diff1,
    (lag(sales) OVER in_store - lag(sales, 8) OVER in_store)::DOUBLE AS diff7
FROM kept JOIN dates USING (sale_date) LEFT JOIN stores USING (store) {STORE_WINDOW}
"""

EXPANDING_FOLDS_SQL = f"""
WITH {CLEANED_CTE}, {DATES_CTE}
SELECT fold,
    min(sale_date) AS fit_first, max(sale_date) FILTER (part < fold) AS fit_last,
    min(sale_date) FILTER (part = fold) AS valid_first, max(sale_date) AS valid_last,
    count(*) FILTER (part < fold) AS fit_rows, count(*) FILTER (part = fold) AS valid_rows,
    (sum(sales) FILTER (part = fold))::BIGINT AS valid_sales
FROM kept JOIN dates USING (sale_date) JOIN (VALUES (1), (2), (3)) folds(fold) ON part <= fold
GROUP BY fold
"""

_NUMERIC_VALUES_SUBQUERY = " UNION ALL ".join(
    f"SELECT sale_date, '{name}' AS input_name, {name}::DOUBLE AS amount FROM features"
    for name in (*IMPUTED_INPUTS, *LAG_INPUTS)
)

FOLD_FILL_VALUES_SQL = f"""
WITH {CLEANED_CTE}, {DATES_CTE}, {FEATURES_CTE},
fitting AS (
    SELECT fold, input_name, amount, count(*) OVER (PARTITION BY fold, input_name, amount) AS alike
    FROM ({_NUMERIC_VALUES_SUBQUERY}) JOIN dates USING (sale_date)
    JOIN (VALUES (1), (2), (3)) folds(fold) ON part < fold
)
SELECT fold, input_name, count(alike) - count(amount) AS missing_rows,
    coalesce(CASE WHEN input_name IN {IMPUTED_INPUTS} THEN median(amount)
        ELSE first(amount ORDER BY alike DESC, amount) FILTER (amount IS NOT NULL) END, 0)
        AS fill_value
FROM (
    SELECT fold, unnest({[*IMPUTED_INPUTS, *LAG_INPUTS]}) AS input_name
    FROM (VALUES (1), (2), (3)) folds(fold)
)
LEFT JOIN fitting USING (fold, input_name) GROUP BY fold, input_name
"""

_CATEGORIES_CTE = f"""
categories AS (
    UNPIVOT (
        SELECT is_train, state_holiday, coalesce(promo_interval, 'None') AS promo_interval,
            store_type, assortment
        FROM kept JOIN dates USING (sale_date) LEFT JOIN stores USING (store)
    ) ON {", ".join(TEXT_INPUTS)} INTO NAME input_name VALUE category
)"""

CATEGORY_VOCABULARY_SQL = f"""
WITH {CLEANED_CTE}, {DATES_CTE}, {_CATEGORIES_CTE}
SELECT input_name, category,
    CASE WHEN train_rows = 0 THEN -1 ELSE
        row_number() OVER (PARTITION BY input_name, train_rows = 0 ORDER BY category) - 1
    END::INT AS code,
    train_rows, holdout_rows
FROM (
    SELECT input_name, category, count(*) FILTER (is_train) AS train_rows,
        count(*) FILTER (NOT is_train) AS holdout_rows
    FROM categories GROUP BY ALL
)
"""

UNSEEN_UPLOAD_CATEGORIES_SQL = f"""
WITH {CLEANED_CTE}, {DATES_CTE}, {_CATEGORIES_CTE}
SELECT input_name, category, count(*) AS row_count, count(DISTINCT upload_id) AS upload_count
FROM (UNPIVOT upload_rows ON {", ".join(TEXT_INPUTS)} INTO NAME input_name VALUE category)
ANTI JOIN (SELECT * FROM categories WHERE is_train) USING (input_name, category)
GROUP BY ALL
"""


def _median_sql(name: str) -> str:
    return f"coalesce((SELECT median({name}::DOUBLE) FROM sided WHERE is_train), 0)"


def _mode_sql(name: str) -> str:
    fallback = "'None'" if name in TEXT_INPUTS else "0"
    return f"""coalesce((
        SELECT {name} FROM sided WHERE is_train AND {name} IS NOT NULL
        GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1), {fallback})"""


def _encoded_rows_sql(fills: dict[str, str]) -> str:
    imputed_exprs = ", ".join(
        f"coalesce({name}, {fill}) AS {name}" for name, fill in fills.items()
    )
    vocabulary_exprs = ", ".join(
        f"coalesce(list_sort(list_distinct(list({name}))), []) AS known_{name}"
        for name in TEXT_INPUTS
    )
    columns = [
        *(f"{name}::DOUBLE AS {name}" for name in IMPUTED_INPUTS),
        *(
            f"array_to_string(list_transform(known_{name}, lambda one: (one = {name})::INT), '') "
            f"AS {name}_bits"
            for name in ONE_HOT_INPUTS
        ),
        *(
            f"(coalesce(list_position(known_{name}, {name}), 0) - 1)::INT AS {name}_code"
            for name in ORDINAL_INPUTS
        ),
        *LAG_INPUTS,
    ]
    return f"""
    WITH {CLEANED_CTE}, {DATES_CTE}, {FEATURES_CTE},
    sided AS MATERIALIZED (SELECT * FROM features JOIN dates USING (sale_date)),
    filled AS (SELECT * REPLACE ({imputed_exprs}) FROM sided),
    learned AS (SELECT {vocabulary_exprs} FROM filled WHERE is_train)
    SELECT row_id, is_train, {", ".join(columns)} FROM filled, learned
    """


ENCODE_DEFAULT_RECIPE_SQL = _encoded_rows_sql(
    dict.fromkeys(IMPUTED_INPUTS, "0")
    | dict.fromkeys(ONE_HOT_INPUTS, "'None'")
    | {name: _mode_sql(name) for name in LAG_INPUTS}
)

ENCODE_STATISTICAL_RECIPE_SQL = _encoded_rows_sql(
    {name: _median_sql(name) for name in IMPUTED_INPUTS}
    | {name: _mode_sql(name) for name in (*TEXT_INPUTS, *LAG_INPUTS)}
)

_INPUT_VALUES_SUBQUERY = " UNION ALL ".join(
    f"SELECT is_upload, '{name}' AS input_name, "
    f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS amount FROM both_sides"
    for name in NUMERIC_INPUTS
)

UPLOAD_INPUT_DRIFT_SQL = f"""
WITH {CLEANED_CTE}, {FEATURES_CTE}, {DATES_CTE},
both_sides AS MATERIALIZED (
    SELECT false AS is_upload, * REPLACE (
        lag(diff1) OVER in_store AS diff1, lag(diff7) OVER in_store AS diff7)
    FROM features JOIN dates USING (sale_date) WHERE is_train {STORE_WINDOW}
    UNION ALL BY NAME
    SELECT true AS is_upload, * FROM upload_rows
),
placed AS (
    SELECT *,
        min(amount) FILTER (NOT is_upload) OVER whole AS low,
        max(amount) FILTER (NOT is_upload) OVER whole AS high,
        count(amount) FILTER (NOT is_upload) OVER up_to
            / nullif(count(amount) FILTER (NOT is_upload) OVER whole, 0) AS train_share,
        count(amount) FILTER (is_upload) OVER up_to
            / nullif(count(amount) FILTER (is_upload) OVER whole, 0) AS upload_share
    FROM ({_INPUT_VALUES_SUBQUERY})
    WINDOW whole AS (PARTITION BY input_name), up_to AS (PARTITION BY input_name ORDER BY amount)
)
SELECT input_name,
    avg((amount IS NULL)::INT) FILTER (NOT is_upload) AS train_missing_share,
    avg((amount IS NULL)::INT) FILTER (is_upload) AS upload_missing_share,
    min(low) AS train_min, max(high) AS train_max,
    count(*) FILTER (is_upload AND amount NOT BETWEEN low AND high) AS outside_rows,
    max(abs(train_share - upload_share)) AS ks_distance
FROM (SELECT unnest({list(NUMERIC_INPUTS)}) AS input_name) LEFT JOIN placed USING (input_name)
GROUP BY input_name
"""
