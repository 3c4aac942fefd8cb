"""Reference SQL for the merged history and the resulting feature changes."""

from tillcast.queries.common_sql import STORE_WINDOW, LAG_EXPRS, CLEANING_PREDICATE
from tillcast.schemas import REPORT_COLUMNS

_MERGED_CTE = """
merged AS (
    SELECT * FROM (SELECT * FROM store_days UNION ALL BY NAME SELECT * FROM day_updates)
    QUALIFY row_number() OVER (PARTITION BY row_id
        ORDER BY coalesce(updated_at, received_at) DESC, update_id DESC NULLS LAST) = 1
)"""


def _lag_features_sql(table_name: str) -> str:
    return f"""
    SELECT *, {LAG_EXPRS} FROM (
        SELECT row_id, store, sale_date, CASE WHEN sales > 40000 THEN 0 ELSE sales END AS sales
        FROM (SELECT * FROM {table_name} WHERE {CLEANING_PREDICATE})
    ) {STORE_WINDOW}"""


MERGE_DAY_UPDATES_SQL = f"""
WITH {_MERGED_CTE}
SELECT row_id, {", ".join(REPORT_COLUMNS)},
    CASE WHEN update_id IS NULL THEN 'original'
         WHEN row_id IN (SELECT row_id FROM store_days) THEN 'updated'
         ELSE 'inserted' END AS origin,
    update_id
FROM merged
"""

REFRESH_FEATURES_SQL = f"""
WITH {_MERGED_CTE},
earlier AS ({_lag_features_sql("store_days")}),
later AS ({_lag_features_sql("merged")})
SELECT row_id,
    CASE WHEN row_id IN (SELECT row_id FROM earlier) THEN 'changed' ELSE 'added' END AS change_kind,
    * EXCLUDE (row_id)
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL BY NAME
SELECT row_id, 'removed' AS change_kind FROM earlier ANTI JOIN later USING (row_id)
"""
